"""Match query text to catalogue movies, and look up titles by movie id."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.functions.matching import closest_titles, rules_out_unread, spans_to_read
from reelwise.functions.text import character_ngrams, has_text, strip_whitespace
from reelwise.operators.crowded_lists import listed_tiles
from reelwise.operators.joins import (
    salted_join,
    repartition_for_parallelism,
    union_by_name,
)
from reelwise.operators.length_bands import banded_tiles
from reelwise.operators.ranking import LIST_LENGTH, top_k_per_group
from reelwise.operators.sampling import highest_likely_count
from reelwise.operators.tiles import map_tiles, tile_grid
from reelwise.sources.files import materialize, observed

# Minimum similarity ratio for a title to count as a match.
MATCH_CUTOFF = 0.6

# Queries and titles per tile in the exact search. Titles are shuffled and preprocessed once per block of queries.
BLOCK_ROWS = (4096, 32_768)

# Sizes of the indexed n-grams. An n-gram in more than CROWDED_TITLES titles is frequent, and is split by the longer
# n-grams that contain it.
GRAM_SIZES = (3, 6, 12)
CROWDED_TITLES = 48

# When selecting frequent n-grams for a query, assume a title also matches this many characters in shorter fragments.
SCRAP_CHARACTERS = 6

# Tolerated number of queries whose best title those n-grams miss, as a fraction of the matched queries, and the
# sample size used to estimate it.
MISSED_SHARE = 0.03
SAMPLE_SIZE = 100

_MATCHES = "cleaned string, ratio double, title string, movie_id long"
_MATCH_COLUMNS = ["cleaned", "ratio", "title", "movie_id"]
_PROBED = pa.schema(
    [
        *zip(_MATCH_COLUMNS, [pa.string(), pa.float64(), pa.string(), pa.int64()]),
        ("is_settled", pa.bool_()),
        ("wanted", pa.list_(pa.int64())),
    ]
)


def clean_requests(requests: DataFrame) -> DataFrame:
    """Add ``cleaned``: the ``query_text`` with leading and trailing whitespace removed."""
    return requests.withColumn("cleaned", strip_whitespace("query_text"))


def distinct_titles(movies: DataFrame) -> DataFrame:
    """Return each distinct non-empty title with its lowest ``movie_id`` and its movie count."""
    return (
        movies.where(has_text("title"))
        .groupBy("title")
        .agg(F.min("movie_id").alias("movie_id"), count("*").alias("n_movies"))
    )


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's ``title`` as stored, or null for ids that are not in the catalogue."""
    return salted_join(df, movies.select("movie_id", "title"), "movie_id", "left")


def join_titles_or_drop(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, dropping rows whose movie is unknown or untitled."""
    return salted_join(
        df, movies.where(has_text("title")).select("movie_id", "title"), "movie_id"
    )


def valid_predictions(predictions: DataFrame) -> DataFrame:
    """Drop the rows whose ``estimate`` is null or NaN."""
    return predictions.dropna(subset=["estimate"])


def top_titles_per_user(
    predictions: DataFrame, movies: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` valid estimates among movies that have a title."""
    titled = join_titles_or_drop(
        valid_predictions(predictions).where("user_id IS NOT NULL"), movies
    )
    ranked = top_k_per_group(titled, ["user_id"], [desc("estimate"), "movie_id"], n)
    return ranked.select("user_id", "rank", "movie_id", "title", "estimate")


def lookup_titles(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``cleaned``, plus the lowest ``movie_id`` and the count (``n_movies``) of movies with exactly that title."""
    titles = distinct_titles(movies).withColumnRenamed("title", "cleaned")
    return salted_join(clean_requests(requests), titles, "cleaned", "left").fillna(
        0, "n_movies"
    )


def match_titles(
    requests: DataFrame,
    movies: DataFrame,
    cutoff: float = MATCH_CUTOFF,
    titles: DataFrame | None = None,
) -> DataFrame:
    """Add ``cleaned``, plus the ``movie_id``, ``title`` and ``ratio`` of the closest title, or nulls if none matches.

    The search is exact. Ties are broken by title descending, then by lowest id. A ratio of 0.6 is possible without
    any common substring longer than one character, so an index could miss matches: misspelled queries are
    compared with all titles of a compatible length. For full query logs use :func:`approx_match_titles`.
    When matching many batches, pass the catalogue's materialized :func:`distinct_titles` as ``titles``.
    """
    return _resolve_titles(
        requests, movies if titles is None else titles, partial(_screen, cutoff=cutoff)
    )


def approx_match_titles(
    requests: DataFrame,
    movies: DataFrame,
    cutoff: float = MATCH_CUTOFF,
    missed_share: float = MISSED_SHARE,
) -> DataFrame:
    """Like :func:`match_titles`, but first compare each query with the titles that share a rare n-gram with it.

    A query is resolved if that finds a match which other titles are unlikely to beat. The rest are compared with
    titles that share one of the least common of their frequent n-grams. A sample of them is validated by exact search,
    and all of them fall back to it unless the estimated misses are at most ``missed_share`` of the matched queries.
    Queries short enough to match on small fragments alone always use exact search. All returned ratios are exact.
    """
    return _resolve_titles(
        requests,
        movies,
        partial(_probe_index, cutoff=cutoff, missed_share=missed_share),
    )


def _resolve_titles(
    requests: DataFrame, movies: DataFrame, search_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Match each distinct query once: by equality if possible, and otherwise with ``search_fn``."""
    cleaned = clean_requests(requests)
    queries = cleaned.selectExpr("cleaned AS title", "false AS is_title")
    combined = union_by_name(
        [queries, movies.selectExpr("title", "movie_id", "true AS is_title")]
    ).where(has_text("title"))
    agg_exprs = (
        "min(movie_id) AS movie_id",
        "bool_or(is_title) AS is_title",
        "bool_or(NOT is_title) AS is_typed",
    )
    distinct_texts, counts = observed(
        combined.groupBy("title").agg(*map(expr, agg_exprs)),
        n_titles=count_if("is_title"),
    )

    titles = distinct_texts.where("is_title")
    unmatched = distinct_texts.where("NOT is_title").selectExpr("title AS cleaned")
    exact_matches = titles.where("is_typed").selectExpr(
        "title AS cleaned", "1D AS ratio", "title", "movie_id"
    )
    fuzzy_matches = search_fn(
        unmatched,
        titles.select("title", "movie_id"),
        (counts.n_rows - counts.n_titles, counts.n_titles),
    )
    matches = materialize(exact_matches.unionByName(fuzzy_matches))
    return salted_join(cleaned, matches, "cleaned", "left").select(
        *cleaned.columns, "movie_id", "title", "ratio"
    )


def _screen(
    texts: DataFrame, titles: DataFrame, sizes: tuple[int, int], cutoff: float | Column
) -> DataFrame:
    """Find each query's best title at or above its ``cutoff`` by exact search. The result has the ``_MATCHES`` schema."""
    sides = texts.select(
        "cleaned", lit(cutoff).cast("double").alias("floor")
    ), titles.select("title", "movie_id")
    if sizes[1] <= BLOCK_ROWS[1]:
        return map_tiles(
            *tile_grid(*sides, BLOCK_ROWS, sizes, widen=False),
            _match_titles_in_tile,
            _MATCHES,
        )
    return _select_best_match(
        map_tiles(*banded_tiles(*sides, BLOCK_ROWS), _match_titles_in_tile, _MATCHES)
    )


def _select_best_match(*found: DataFrame) -> DataFrame:
    matches = union_by_name(df.select(*_MATCH_COLUMNS) for df in found)
    return top_k_per_group(
        matches, ["cleaned"], [desc("ratio"), desc("title")], 1
    ).drop("rank")


def _match_titles_in_tile(texts: pa.Table, titles: pa.Table) -> pa.Table:
    movie_id_by_title = dict(
        zip(titles["title"].to_pylist(), titles["movie_id"].to_pylist())
    )
    matches = closest_titles(
        texts["cleaned"].to_pylist(), list(movie_id_by_title), texts["floor"].to_numpy()
    )
    return pa.table(
        dict(
            zip(
                _MATCH_COLUMNS,
                zip(*((*match, movie_id_by_title[match[2]]) for match in matches)),
            )
        )
    )


def _probe_index(
    texts: DataFrame,
    titles: DataFrame,
    sizes: tuple[int, int],
    cutoff: float,
    missed_share: float,
) -> DataFrame:
    """Match queries using an n-gram index, falling back to :func:`_screen` for those it cannot resolve."""
    titles = titles.withColumn("title_key", xxhash64("title"))
    postings = materialize(
        _hashed_ngrams(titles, "title", "title_key")
        .select("gram", "title_key")
        .distinct()
    )
    frequent_grams = materialize(
        postings.groupBy("gram").count().where(f"count > {CROWDED_TITLES}")
    )
    candidates = _with_candidate_titles(texts, titles, postings, frequent_grams)
    scored, counts = observed(
        candidates.mapInArrow(
            partial(_score_candidate_titles, cutoff), from_arrow_schema(_PROBED)
        ),
        n_matched=count("title"),
        n_unsettled=count_if(~col("is_settled")),
        n_reading=count("wanted"),
    )
    results = [scored]
    threshold = coalesce("ratio", lit(cutoff))
    unresolved = scored.where("NOT is_settled")
    n_unresolved = counts.n_unsettled

    def is_miss_rate_acceptable(n_missed: int) -> bool:
        return (
            highest_likely_count(n_missed) * counts.n_reading / SAMPLE_SIZE
            <= missed_share * counts.n_matched
        )

    if counts.n_reading > SAMPLE_SIZE and is_miss_rate_acceptable(0):
        pending = scored.where("wanted IS NOT NULL")
        lookups = pending.select(
            "cleaned", threshold.alias("floor"), explode("wanted").alias("gram")
        )
        gram_matches = map_tiles(
            *listed_tiles(lookups, titles, postings, frequent_grams, BLOCK_ROWS),
            _match_titles_in_tile,
            _MATCHES,
        )
        results.append(materialize(_select_best_match(pending, gram_matches)))
        sample = materialize(
            results[-1].orderBy(xxhash64("cleaned")).limit(SAMPLE_SIZE)
        )
        improvement_cutoff = coalesce(col("ratio") + 1e-12, lit(cutoff))
        if is_miss_rate_acceptable(
            _screen(sample, titles, (SAMPLE_SIZE, sizes[1]), improvement_cutoff).count()
        ):
            unresolved = unresolved.where("wanted IS NULL")
            n_unresolved = n_unresolved - counts.n_reading
    return _select_best_match(
        *results, _screen(unresolved, titles, (n_unresolved, sizes[1]), threshold)
    ).where("title IS NOT NULL")


def _with_candidate_titles(
    texts: DataFrame, titles: DataFrame, postings: DataFrame, frequent_grams: DataFrame
) -> DataFrame:
    """Return each query with its ``spans`` and the ``titles`` and ``movie_ids`` that share a rare n-gram with it, or nulls.

    A span holds an n-gram's offset, size, title count (0 unless the n-gram is frequent) and hash.
    """
    queries = texts.withColumn("text_key", xxhash64("cleaned"))
    query_grams = materialize(
        salted_join(
            _hashed_ngrams(queries, "cleaned", "text_key"),
            frequent_grams,
            "gram",
            "left",
        )
    )
    rare_postings = materialize(
        salted_join(postings, frequent_grams, "gram", "left_anti")
    )
    pairs = (
        salted_join(query_grams.where("count IS NULL"), rare_postings, "gram")
        .select("text_key", "title_key")
        .distinct()
    )
    titled_pairs = salted_join(pairs, titles, "title_key")
    candidates = titled_pairs.groupBy("text_key").agg(
        expr("collect_list(struct(title, movie_id)) AS rivals")
    )
    spans = query_grams.groupBy("text_key").agg(
        expr("collect_list(array(place, size, nvl(count, 0), gram)) AS spans")
    )
    joined = (
        repartition_for_parallelism(queries, "text_key")
        .join(spans, "text_key")
        .join(candidates, "text_key", "left")
    )
    return joined.selectExpr(
        "cleaned", "rivals.title AS titles", "rivals.movie_id AS movie_ids", "spans"
    )


def _score_candidate_titles(
    cutoff: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's best candidate title, if any, and its next search step, using the ``_PROBED`` schema."""
    for batch in batches:
        rows, texts = [], batch["cleaned"].to_pylist()
        for text, titles, movie_ids, spans in zip(
            texts, batch["titles"], batch["movie_ids"], batch["spans"]
        ):
            titles = titles.as_py()
            ratio = None
            title = None
            movie_id = None
            for _, ratio, title in (
                closest_titles([text], titles, cutoff) if titles else ()
            ):
                movie_id = movie_ids[titles.index(title)].as_py()
            rows.append(
                (
                    text,
                    ratio,
                    title,
                    movie_id,
                    *_plan_next_probe(len(text), ratio, cutoff, spans.as_py()),
                )
            )
        if rows:
            yield pa.record_batch(dict(zip(_PROBED.names, zip(*rows))), _PROBED)


def _plan_next_probe(
    length: int, ratio: float | None, cutoff: float, spans: list[list[int]]
) -> tuple[bool, list[int] | None]:
    """Return whether a query's best ``ratio`` is final and, if not, the n-grams to look up or None for exact search."""
    most_frequent_first = sorted(spans, key=lambda span: (-span[2], span[0]))
    searched_spans = [
        range(offset, offset + size)
        for offset, size, n_titles, _ in spans
        if not n_titles
    ]
    # Larger frequent n-grams are made up of frequent n-grams of this size.
    unsearched_spans = {
        range(offset, offset + size): gram
        for offset, size, n_titles, gram in most_frequent_first
        if n_titles and size == GRAM_SIZES[1]
    }
    if ratio is not None and rules_out_unread(
        length, ratio, searched_spans, unsearched_spans
    ):
        return True, None
    next_spans = spans_to_read(
        length, ratio or cutoff, unsearched_spans, SCRAP_CHARACTERS
    )
    return False, (
        None
        if next_spans is None
        else sorted({unsearched_spans[span] for span in next_spans})
    )


def _hashed_ngrams(df: DataFrame, text: str, key: str) -> DataFrame:
    """Explode ``text``, padded with a space at each end, into one hashed ``gram`` per ``size`` and offset (``place``)."""
    padded = concat(lit(" "), text, lit(" "))
    grams_by_size = (
        struct(lit(size).alias("size"), character_ngrams(padded, size).alias("grams"))
        for size in GRAM_SIZES
    )
    return (
        repartition_for_parallelism(df, key)
        .select(key, inline(array(*grams_by_size)))
        .select(key, "size", posexplode("grams").alias("place", "gram"))
        .withColumn("gram", xxhash64("gram"))
    )
