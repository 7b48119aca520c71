"""Movie similarity over genres and cast, treating each actor as an additional TF-IDF term.

Cosine similarity is the sum of a genre component and a cast component. Movies that share an actor are found by
joining the credits. For all other pairs only the genre component counts, and within a genre profile it is highest
for the movies with the smallest vector norms. A few candidates per profile are therefore enough for exact results.

In the all-pairs search, each role row carries its movie's full feature vector (the ``_CARD`` columns). A pair is
then scored in the task that joins it, and only the top pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
)

from reelwise.functions.scores import DECIMALS, highest, level
from reelwise.functions.text import GENRE_STOP_WORDS
from reelwise.operators import tfidf
from reelwise.operators.content import GenreModel
from reelwise.operators.joins import (
    fits_broadcast,
    salted_join,
    repartition_for_parallelism,
    union_by_name,
)
from reelwise.operators.ranking import LIST_LENGTH, top_k_per_group
from reelwise.operators.ratings import filter_to_catalogue
from reelwise.operators.term_search import find_nearest_groups
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize, observed

# The all-pairs search first reads FIRST_READ movies per actor, then buckets by vector norm in steps of BAND_RATIO.
FIRST_READ = 64
BAND_RATIO = 1.25

# Maximum number of actors in an inline feature vector. Pairs involving a larger cast are scored with joins.
MAX_CAST_ON_CARD = 256

_EDGE = ["seed_id", "movie_id"]
_CARD = ["terms", "weights", "cast_terms", "cast_weights"]
_AS_SEED = ["movie_id AS seed_id", *(f"{name} AS seed_{name}" for name in _CARD)]
_CAST_EDGE = [*_EDGE, "seed_weight * weight AS cast_part"]


@dataclass(frozen=True)
class CastModel:
    """A TF-IDF model fitted on a catalogue's genres and cast."""

    genres: GenreModel
    movies: DataFrame  # movie_id, profile_id, genre_length, length, and the unit vector's genre part: terms, weights
    roles: DataFrame  # movie_id, profile_id, genre_length, length, actor_id, df, weight

    @classmethod
    def fit(
        cls,
        movies: DataFrame,
        credits: DataFrame,
        stop_words: Sequence[str] = GENRE_STOP_WORDS,
    ) -> CastModel:
        """Fit genre and cast weights. Credits are deduplicated, and those outside the catalogue are ignored."""
        distinct_credits = credits.select("movie_id", "actor_id").dropna().distinct()
        genres, roles = run_concurrently(
            movies.sparkSession,
            lambda: GenreModel.fit(movies, stop_words),
            lambda: materialize(filter_to_catalogue(distinct_credits, movies)),
        )
        actor_idf = tfidf.with_idf(
            roles.groupBy("actor_id").agg(count("*").alias("df")), genres.n_movies
        )
        roles = salted_join(roles, materialize(actor_idf), "actor_id")
        cast_squared_norms = roles.groupBy("movie_id").agg(
            expr("sum(idf * idf) AS cast_square")
        )
        vectors = materialize(
            genres.movie_vectors.withColumnRenamed("length", "genre_length")
            .join(cast_squared_norms, "movie_id", "left")
            .withColumn(
                "length",
                expr("sqrt(genre_length * genre_length + coalesce(cast_square, 0))"),
            )
            .withColumn(
                "weights", expr("transform(weights, w -> w * genre_length / length)")
            )
            .select(
                "movie_id", "profile_id", "genre_length", "length", "terms", "weights"
            )
        )
        roles = salted_join(
            roles, vectors.drop("terms", "weights"), "movie_id"
        ).selectExpr(
            "movie_id",
            "profile_id",
            "genre_length",
            "length",
            "actor_id",
            "df",
            "idf / length AS weight",
        )
        return cls(genres, vectors, materialize(roles))

    def similar_movies(self, seeds: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
        """Return each seed's exact top ``n`` as ``(seed_id, rank, movie_id, similarity)``, padded with zero scores."""
        seed_profiles = materialize(self._seeds().join(seeds, "seed_id", "left_semi"))
        seed_roles = _as_seed_roles(self.roles).join(
            seed_profiles, "seed_id", "left_semi"
        )
        cast_candidates = salted_join(
            self.roles, materialize(seed_roles), "actor_id"
        ).selectExpr(*_CAST_EDGE)
        genre_candidates = salted_join(
            seed_profiles, self._by_genre(seed_profiles, n), "profile_id"
        ).select(*_EDGE)
        padding = seed_profiles.select(
            "seed_id", explode(self.genres.lowest_ids(n + 1)).alias("movie_id")
        )
        return self._rank(
            _sum_cast_scores([cast_candidates, genre_candidates, padding]), n
        )

    def all_neighbors(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return ``(seed_id, rank, movie_id, similarity)`` for every movie, with positive scores only.

        A self-join is quadratic in an actor's number of movies, so for prolific actors the first pass only considers
        the movies where they have the highest weight, overall and within the seed's genre profile. This gives each
        seed a score threshold, and the second pass prunes candidates that cannot reach it. The results are exact.
        """
        (features, has_oversized_casts), genre_neighbors = run_concurrently(
            self.roles.sparkSession,
            self._cards,
            lambda: self._by_genre(self._seeds(), n),
        )
        roles = materialize(
            salted_join(
                self.roles.filter("df > 1"), features.drop("profile_id"), "movie_id"
            )
        )
        # Repartition once so that both sides of the self-join reuse the same shuffle.
        regular_roles = repartition_for_parallelism(
            roles.filter(f"df <= {FIRST_READ}").select("movie_id", "actor_id", *_CARD),
            "actor_id",
        )
        prolific_roles = roles.filter(f"df > {FIRST_READ}")

        def join_candidates(
            seeds: DataFrame, candidates: DataFrame, *keys: str
        ) -> DataFrame:
            candidates = materialize(candidates.select("movie_id", *_CARD, *keys))
            seeds = seeds.selectExpr(*_AS_SEED, *keys)
            return salted_join(
                (
                    repartition_for_parallelism(seeds, "seed_id", *keys)
                    if fits_broadcast(candidates)
                    else seeds
                ),
                candidates,
                keys,
            )

        def join_top_roles(k: int, *keys: str) -> DataFrame:
            return join_candidates(
                prolific_roles,
                top_k_per_group(
                    prolific_roles, keys, [highest("weight"), "movie_id"], k
                ),
                *keys,
            )

        def score_candidates(pairs: DataFrame) -> DataFrame:
            """Return at least each seed's top ``n`` pairs with their similarity. May contain duplicates."""
            pairs = pairs.filter("seed_id <> movie_id")
            has_cast_vectors = expr(
                "seed_cast_terms IS NOT NULL AND cast_terms IS NOT NULL"
            )
            scored = _score_pairs(pairs.filter(has_cast_vectors))
            if not has_oversized_casts:
                return scored
            edges = materialize(
                pairs.filter(~has_cast_vectors).select(*_EDGE).distinct()
            )
            return scored.unionByName(
                self._rank(
                    _sum_cast_scores([edges, _cast_parts(edges, self.roles)]), n
                ).drop("rank")
            )

        candidate_sets = run_concurrently(
            self.roles.sparkSession,
            lambda: score_candidates(
                regular_roles.join(
                    regular_roles.selectExpr(*_AS_SEED, "actor_id").hint("merge"),
                    "actor_id",
                )
            ),
            lambda: score_candidates(join_top_roles(FIRST_READ, "actor_id")),
            lambda: score_candidates(join_top_roles(n + 1, "actor_id", "profile_id")),
            lambda: score_candidates(
                join_candidates(
                    features,
                    genre_neighbors.join(features.drop("profile_id"), "movie_id"),
                    "profile_id",
                )
            ),
        )
        first_pass = materialize(_top_n_distinct(union_by_name(candidate_sets), n))
        return _top_n_distinct(
            first_pass.drop("rank").unionByName(
                score_candidates(
                    _candidates_above_threshold(prolific_roles, first_pass, n)
                )
            ),
            n,
        )

    def _cards(self) -> tuple[DataFrame, bool]:
        """Return each movie's profile and feature vector, and whether any cast is oversized (null ``cast_terms``)."""
        shared_roles = self.roles.filter("df > 1")
        oversized_casts, metrics = observed(
            shared_roles.groupBy("movie_id")
            .count()
            .filter(f"count > {MAX_CAST_ON_CARD}")
        )
        casts = (
            repartition_for_parallelism(
                salted_join(shared_roles, oversized_casts, "movie_id", "left_anti"),
                "movie_id",
            )
            .groupBy("movie_id")
            .agg(expr("sort_array(collect_list(struct(actor_id, weight))) AS actors"))
        )
        features = (
            self.movies.join(casts, "movie_id", "left")
            .join(oversized_casts, "movie_id", "left")
            .withColumn(
                "cast_terms",
                expr("if(count IS NULL, nvl(actors.actor_id, array()), NULL)"),
            )
            .withColumn("cast_weights", expr("nvl(actors.weight, array())"))
        )
        return (
            materialize(features.select("movie_id", "profile_id", *_CARD)),
            metrics.n_rows > 0,
        )

    def _seeds(self) -> DataFrame:
        return self.movies.selectExpr("movie_id AS seed_id", "profile_id")

    def _by_genre(self, seeds: DataFrame, n: int) -> DataFrame:
        """Return the top ``n + 1`` movies for each seed's ``profile_id``, ranked by the genre component alone."""
        lowest_norm_movies = top_k_per_group(
            self.movies, ["profile_id"], [level("length"), "movie_id"], n + 1
        )
        targets = lowest_norm_movies.selectExpr(
            "movie_id AS group_id", "terms", "weights", "1L AS size"
        )
        probes = self.genres.profiles.join(
            seeds.select("profile_id").distinct(), "profile_id", "left_semi"
        ).selectExpr("profile_id AS probe_id", "terms", "weights", f"{n + 1} AS depth")
        sizes = (
            self.genres.n_profiles,
            min(self.genres.n_profiles * (n + 1), self.genres.n_movies),
        )
        candidates = (
            find_nearest_groups(probes, targets, sizes)
            .drop("take")
            .toDF("profile_id", "movie_id", "similarity")
        )
        ranked = top_k_per_group(
            candidates, ["profile_id"], [highest("similarity"), "movie_id"], n + 1
        )
        return materialize(ranked.select("profile_id", "movie_id"))

    def _rank(self, edges: DataFrame, n: int) -> DataFrame:
        """Add the genre component to each candidate's cast component and keep the top ``n`` per seed."""
        vectors = self.movies.select("movie_id", "terms", "weights")
        with_seed_vectors = salted_join(
            edges, vectors.toDF("seed_id", "seed_terms", "seed_weights"), "seed_id"
        )
        similarity = least(tfidf.dot_product("seed_", "") + col("cast_part"), lit(1.0))
        scored = salted_join(with_seed_vectors, vectors, "movie_id").select(
            *_EDGE, similarity.alias("similarity")
        )
        return _top_n(scored, n)


def _top_n(scored: DataFrame, n: int) -> DataFrame:
    ranked = top_k_per_group(
        scored, ["seed_id"], [highest("similarity"), "movie_id"], n
    )
    return ranked.select("seed_id", "rank", "movie_id", "similarity")


def _top_n_distinct(scored: DataFrame, n: int) -> DataFrame:
    """Like :func:`_top_n`, but deduplicates pairs. Duplicates share a rank, so no extra shuffle is needed."""
    rank = dense_rank().over(
        Window.partitionBy("seed_id").orderBy(highest("similarity"), "movie_id")
    )
    return (
        scored.select("seed_id", rank.alias("rank"), "movie_id", "similarity")
        .filter(f"rank <= {n}")
        .distinct()
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Score pairs that carry both feature vectors. If there is a ``floor`` column, drop pairs scoring below it."""
    similarity = least(
        tfidf.dot_product("seed_", "") + tfidf.dot_product("seed_cast_", "cast_"),
        lit(1.0),
    )
    if "floor" in pairs.columns:
        pairs = pairs.filter(similarity >= coalesce("floor", lit(0.0)))
    return pairs.select(*_EDGE, similarity.alias("similarity"))


def _candidates_above_threshold(
    roles: DataFrame, lists: DataFrame, n: int
) -> DataFrame:
    """Return a superset of the pairs that share only actors in ``roles`` and could still enter the seed's top ``n``.

    Given the rarest actor that two movies share, their similarity is bounded by assuming they also share all of the
    seed's more frequent actors and all of its genres. This upper bound decreases with the other movie's vector norm.
    If the seed has no more frequent actor, only the lowest-norm movies of each genre profile need to be considered.
    The output includes both feature vectors and the seed's score threshold, ``floor``.
    """
    frequency_window = Window.partitionBy("movie_id").orderBy(desc("df"), "actor_id")
    thresholds = lists.filter(f"rank = {n}").selectExpr(
        "seed_id", f"similarity - 2e-{DECIMALS} AS floor"
    )
    probes = roles.select(
        *map(expr, _AS_SEED),
        "actor_id",
        (row_number().over(frequency_window) == 1).alias("is_commonest"),
        F.sum(expr("weight * weight * length"))
        .over(frequency_window)
        .alias("cast_ceiling"),
        expr("genre_length / length AS genre_share"),
    ).join(thresholds, "seed_id", "left")

    lowest_norm_roles = top_k_per_group(
        roles, ["actor_id", "profile_id"], [level("length"), "movie_id"], n + 1
    )
    candidates = materialize(
        union_by_name([roles, lowest_norm_roles]).selectExpr(
            "movie_id",
            *_CARD,
            "actor_id",
            "genre_length",
            "length",
            "isnotnull(rank) AS is_commonest",
            f"floor(log({BAND_RATIO}, length)) AS band",
        )
    )
    actor_bounds = candidates.groupBy("actor_id").agg(
        F.min("band").alias("first"),
        F.max("band").alias("last"),
        F.max("genre_length").alias("genre_length"),
    )
    max_norm_expr = (
        "try_divide(cast_ceiling + genre_share * genre_length, greatest(floor, 0))"
    )
    banded_probes = (
        salted_join(probes, materialize(actor_bounds), "actor_id")
        .withColumn(
            "last", expr(f"least(last, floor(log({BAND_RATIO}, {max_norm_expr})))")
        )
        .filter("first <= last")
        .select(*probes.columns, explode(sequence("first", "last")).alias("band"))
    )
    pairs = salted_join(banded_probes, candidates, ["actor_id", "is_commonest", "band"])
    return pairs.filter(f"coalesce(length <= {max_norm_expr}, true)")


def _as_seed_roles(roles: DataFrame) -> DataFrame:
    return roles.selectExpr("movie_id AS seed_id", "actor_id", "weight AS seed_weight")


def _cast_parts(edges: DataFrame, roles: DataFrame) -> DataFrame:
    """Return a ``cast_part`` per edge and shared actor. Joins from the smaller cast, as the other may be very large."""
    cast_sizes = materialize(roles.groupBy("movie_id").count())
    with_seed_size = salted_join(
        edges.select(*_EDGE), cast_sizes.toDF("seed_id", "seed_size"), "seed_id"
    )
    oriented_edges = salted_join(
        with_seed_size, cast_sizes.toDF("movie_id", "size"), "movie_id"
    ).selectExpr(
        *_EDGE,
        "if(seed_size <= size, seed_id, movie_id) AS smaller",
        "if(seed_size <= size, movie_id, seed_id) AS larger",
    )
    weights = roles.select("movie_id", "actor_id", "weight")
    probes = salted_join(
        oriented_edges, weights.toDF("smaller", "actor_id", "seed_weight"), "smaller"
    )
    shared_actors = salted_join(
        probes, weights.toDF("larger", "actor_id", "weight"), ["larger", "actor_id"]
    )
    return shared_actors.selectExpr(*_CAST_EDGE)


def _sum_cast_scores(candidates: list[DataFrame]) -> DataFrame:
    """Union the candidates and sum ``cast_part`` per ``(seed_id, movie_id)``, excluding self-pairs."""
    edges = union_by_name(candidates).filter("seed_id <> movie_id")
    return edges.groupBy(*_EDGE).agg(expr("coalesce(sum(cast_part), 0) AS cast_part"))
