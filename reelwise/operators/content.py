"""Content-based recommender using the cosine similarity of TF-IDF genre vectors.

Movies with the same genres string share a *profile*. There are far fewer profiles than movies, so similarity
is computed between profiles, and each profile is expanded to only as many movies as the top-N result needs.
Ties are broken by the lowest ``movie_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, least, lit

from reelwise.functions.scores import highest
from reelwise.functions.text import GENRE_STOP_WORDS
from reelwise.operators import tfidf
from reelwise.operators.joins import salted_join, repartition_for_parallelism
from reelwise.operators.ranking import (
    LIST_LENGTH,
    explode_positions,
    top_k_per_group,
    with_position,
)
from reelwise.operators.term_search import find_nearest_groups
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize
from reelwise.sources.tables import publish_all, read_all_published


@dataclass(frozen=True)
class GenreModel:
    """A TF-IDF model fitted on a catalogue's genres. A profile's id is the lowest ``movie_id`` in it."""

    catalogue: DataFrame  # movie_id, genres
    profiles: DataFrame  # profile_id, genres, n_movies, terms, weights, length (before normalization), tf
    n_movies: int
    n_profiles: int

    @classmethod
    def fit(
        cls, movies: DataFrame, stop_words: Sequence[str] = GENRE_STOP_WORDS
    ) -> GenreModel:
        """Fit TF-IDF genre weights. Each movie counts as a document, including movies without terms."""
        catalogue = tfidf.fill_genres(movies).select("movie_id", "genres")
        profiles = materialize(_distinct_genre_profiles(catalogue))
        n_movies, n_profiles = _sizes(profiles)
        counts = tfidf.term_counts(
            profiles, profiles.columns, stop_words, keep_empty=True
        )
        counts_with_idf = counts.join(
            _build_vocabulary(counts, n_movies), "term", "left"
        )
        raw_weights = counts_with_idf.selectExpr(*counts.columns, "tf * idf AS weight")
        return cls(
            catalogue,
            materialize(tfidf.build_unit_vectors(raw_weights, *profiles.columns)),
            n_movies,
            n_profiles,
        )

    def save(self, path: str) -> None:
        """Publish the model as the latest version at ``path``."""
        publish_all({"catalogue": self.catalogue, "profiles": self.profiles}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenreModel:
        tables = read_all_published(spark, path)
        return cls(tables["catalogue"], tables["profiles"], *_sizes(tables["profiles"]))

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The fitted vocabulary as ``(term, df, idf)``."""
        return _build_vocabulary(
            self.profiles.selectExpr("explode(terms) AS term", "n_movies"),
            self.n_movies,
        )

    @cached_property
    def weights(self) -> DataFrame:
        """The profile vectors in long format: ``(profile_id, term, weight)``."""
        return tfidf.explode_vectors(self.profiles, "profile_id")

    @cached_property
    def movie_vectors(self) -> DataFrame:
        """Every ``movie_id`` joined with the columns of its profile."""
        return salted_join(self.catalogue, self.profiles, "genres")

    @cached_property
    def members(self) -> DataFrame:
        """The movie-to-profile mapping: ``(movie_id, profile_id)``."""
        return materialize(
            self.movie_vectors.select("movie_id", "profile_id"), lasting=True
        )

    def size(self) -> DataFrame:
        """Return a single row with the movie and term counts."""
        return self.vocabulary.selectExpr(
            f"{self.n_movies}L AS n_movies", "count(*) AS n_terms"
        )

    def movie_weights(self) -> DataFrame:
        """Return every movie's unit vector as ``(movie_id, term, tf, weight)``."""
        return self.movie_vectors.selectExpr(
            "movie_id", "inline(arrays_zip(terms, tf, weights)) AS (term, tf, weight)"
        )

    def profile_similarity(self, seed_profiles: DataFrame) -> DataFrame:
        """Return ``(seed_profile_id, profile_id, similarity)`` for each seed profile and all that share a term."""
        seed_weights = self.weights.join(
            seed_profiles.select("profile_id"), "profile_id", "left_semi"
        ).selectExpr("profile_id AS seed_profile_id", "term", "weight AS seed_weight")
        return (
            salted_join(
                repartition_for_parallelism(self.weights, "profile_id"),
                seed_weights,
                "term",
            )
            .groupBy("seed_profile_id", "profile_id")
            .agg(expr("least(sum(seed_weight * weight), 1D) AS similarity"))
        )

    def string_similarity(self) -> DataFrame:
        """Return the full similarity matrix in sparse form: one row per pair of genres strings that share a term."""
        genre_strings = self.profiles.select("profile_id", "genres", "n_movies")
        return (
            self.profile_similarity(self.profiles)
            .join(
                genre_strings.toDF("profile_id", "genres_b", "n_movies_b"), "profile_id"
            )
            .join(
                genre_strings.toDF("seed_profile_id", "genres_a", "n_movies_a"),
                "seed_profile_id",
            )
            .filter("genres_a <= genres_b")
            .select("genres_a", "genres_b", "similarity", "n_movies_a", "n_movies_b")
        )

    def seed_profiles(self, seeds: DataFrame | None = None) -> DataFrame:
        """Return ``(seed_id, profile_id)`` for the ``seeds`` in the catalogue, or for all movies if omitted."""
        all_seeds = self.members.withColumnRenamed("movie_id", "seed_id")
        return (
            all_seeds
            if seeds is None
            else all_seeds.join(
                seeds.select("seed_id").distinct(), "seed_id", "left_semi"
            )
        )

    def profiles_like(self, seeds: DataFrame) -> DataFrame:
        """Materialize ``(seed_id, profile_id, similarity)`` for each seed and every profile sharing a term with it."""
        seed_profiles = materialize(self.seed_profiles(seeds))
        scores = self.profile_similarity(seed_profiles).join(
            seed_profiles.withColumnRenamed("profile_id", "seed_profile_id"),
            "seed_profile_id",
        )
        return materialize(scores.select("seed_id", "profile_id", "similarity"))

    def similarity_to(self, seeds: DataFrame) -> DataFrame:
        """Return ``(seed_id, movie_id, similarity)`` for each seed and every movie sharing a term with it."""
        edges = salted_join(
            repartition_for_parallelism(self.members, "movie_id"),
            self.profiles_like(seeds),
            "profile_id",
        )
        return edges.select("seed_id", "movie_id", "similarity")

    def with_similarity(self, pairs: DataFrame) -> DataFrame:
        """Add the ``similarity`` of each row's ``seed_id`` and ``movie_id``. Both must be in the catalogue."""
        vectors = materialize(self.movie_vectors.select("movie_id", "terms", "weights"))
        seed_vectors = vectors.toDF("seed_id", "seed_terms", "seed_weights")
        joined = salted_join(
            salted_join(pairs, seed_vectors, "seed_id"), vectors, "movie_id"
        )
        return joined.select(
            *pairs.columns,
            least(tfidf.dot_product("seed_", ""), lit(1.0)).alias("similarity"),
        )

    def similar_movies(
        self,
        seeds: DataFrame | None = None,
        n: int = LIST_LENGTH,
        skip_first: bool = False,
    ) -> DataFrame:
        """Return the top ``n`` ``(seed_id, rank, movie_id, similarity)`` rows per seed, by default for every movie.

        Short lists are padded with zero scores. The seed is excluded from its own list. With ``skip_first``, the
        top-ranked movie is excluded instead, which differs from the seed when a lower id has the same genres.
        """
        seed_profiles = self.seed_profiles(seeds)
        query_profiles = (
            self.profiles
            if seeds is None
            else self.profiles.join(seed_profiles, "profile_id", "left_semi")
        )
        probes = query_profiles.selectExpr("profile_id AS probe_id", "terms", "weights")
        padding = probes.select(
            "probe_id", explode(self.lowest_ids(n + 1)).alias("movie_id")
        )
        candidates = pad_with_zero_scores(
            self._closest_few(probes, self.n_profiles, n + 1), padding, "probe_id"
        )
        neighbor_lists = (
            top_k_per_group(
                candidates, ["probe_id"], [highest("similarity"), "movie_id"], n + 1
            )
            .groupBy(col("probe_id").alias("profile_id"))
            .agg(
                expr(
                    "sort_array(collect_list(struct(rank, movie_id, similarity))) AS entries"
                )
            )
        )
        entry_filter = "entry.rank > 1" if skip_first else "entry.movie_id <> seed_id"
        return (
            salted_join(
                repartition_for_parallelism(seed_profiles, "seed_id"),
                materialize(neighbor_lists),
                "profile_id",
            )
            .selectExpr(
                "seed_id",
                f"posexplode(slice(filter(entries, entry -> {entry_filter}), 1, {n}))",
            )
            .selectExpr("seed_id", "pos + 1 AS rank", "col.movie_id", "col.similarity")
        )

    def place_new_movies(
        self, new_movies: DataFrame, n: int = LIST_LENGTH
    ) -> DataFrame:
        """Return the ``n`` most similar catalogue movies for each new movie. Out-of-vocabulary terms are ignored."""
        new_genres = tfidf.fill_genres(new_movies).selectExpr(
            "movie_id AS new_movie_id", "genres"
        )
        new_profiles = materialize(
            new_genres.groupBy("genres").agg(F.min("new_movie_id").alias("probe_id"))
        )
        counts_with_idf = tfidf.term_counts(new_profiles, ["probe_id"], ()).join(
            self.vocabulary, "term"
        )
        probes = tfidf.build_unit_vectors(
            counts_with_idf.selectExpr("probe_id", "term", "tf * idf AS weight"),
            "probe_id",
        )
        candidates = self._closest_few(probes, new_profiles.count(), n)
        ranked = top_k_per_group(
            candidates, ["probe_id"], [highest("similarity"), "movie_id"], n
        )
        neighbors = salted_join(
            new_genres, materialize(ranked.join(new_profiles, "probe_id")), "genres"
        )
        return neighbors.select("new_movie_id", "rank", "movie_id", "similarity")

    def closest_movies(self, probes: DataFrame) -> DataFrame:
        """Return ``(probe_id, movie_id, similarity)`` for at least each probe's top ``depth`` positive-scoring movies.

        Expects ``(probe_id, terms, weights, depth)``, where ``depth`` may be as large as the catalogue. If the probes
        also have a ``floor`` column, movies scoring below it are filtered out.
        """
        materialized_probes, members = run_concurrently(
            probes.sparkSession,
            lambda: materialize(probes),
            lambda: self._numbered_members,
        )
        nearest_profiles = self._closest_profiles(
            materialized_probes.drop("floor"), materialized_probes.count()
        )
        if "floor" in materialized_probes.columns:
            thresholds = materialized_probes.select("probe_id", "floor")
            nearest_profiles = (
                nearest_profiles.join(thresholds, "probe_id")
                .filter("similarity >= floor")
                .drop("floor")
            )
        neighbors = salted_join(
            explode_positions(nearest_profiles, "take"),
            members,
            ["profile_id", "position"],
        )
        return neighbors.select("probe_id", "movie_id", "similarity")

    def lowest_ids(self, n: int) -> Column:
        """Return an array column of the catalogue's ``n`` lowest ids, the only ones that can pad a short list."""
        return (
            self.catalogue.orderBy("movie_id")
            .limit(n)
            .agg(collect_list("movie_id"))
            .scalar()
        )

    @cached_property
    def _numbered_members(self) -> DataFrame:
        return materialize(
            with_position(self.members, ["movie_id"], ["profile_id"]), lasting=True
        )

    def _closest_few(self, probes: DataFrame, n_probes: int, depth: int) -> DataFrame:
        """Like :meth:`closest_movies` for a small fixed depth, which needs only the first movies of each profile."""
        nearest_profiles = self._closest_profiles(
            probes.withColumn("depth", lit(depth)), n_probes
        )
        top_members = top_k_per_group(self.members, ["profile_id"], ["movie_id"], depth)
        return (
            nearest_profiles.join(top_members, "profile_id")
            .filter("rank <= take")
            .select("probe_id", "movie_id", "similarity")
        )

    def _closest_profiles(self, probes: DataFrame, n_probes: int) -> DataFrame:
        groups = self.profiles.selectExpr(
            "profile_id AS group_id", "terms", "weights", "n_movies AS size"
        )
        nearest_groups = find_nearest_groups(
            probes, groups, (n_probes, self.n_profiles)
        )
        return nearest_groups.withColumnRenamed("group_id", "profile_id")


def fit_vocabulary(
    movies: DataFrame, stop_words: Sequence[str] = GENRE_STOP_WORDS
) -> DataFrame:
    """Return a catalogue's ``(term, df, idf)`` without fitting the rest of the model."""
    return _build_vocabulary(
        tfidf.term_counts(_distinct_genre_profiles(movies), ["n_movies"], stop_words),
        movies.count(),
    )


def pad_with_zero_scores(
    candidates: DataFrame, padding: DataFrame, group_key: str
) -> DataFrame:
    """Add the movies in ``padding`` with a ``similarity`` of zero, unless they are already candidates."""
    combined = candidates.unionByName(padding.withColumn("similarity", lit(0.0)))
    return combined.groupBy(group_key, "movie_id").agg(
        F.max("similarity").alias("similarity")
    )


def _distinct_genre_profiles(movies: DataFrame) -> DataFrame:
    return movies.groupBy("genres").agg(
        F.min("movie_id").alias("profile_id"), count("*").alias("n_movies")
    )


def _sizes(profiles: DataFrame) -> tuple[int, int]:
    return profiles.selectExpr("coalesce(sum(n_movies), 0)", "count(*)").first()


def _build_vocabulary(counts: DataFrame, n_movies: int) -> DataFrame:
    return tfidf.with_idf(
        counts.groupBy("term").agg(F.sum("n_movies").alias("df")), n_movies
    )
