"""Fit and save the user-neighbour recommender once, then reuse it for batch inference.

The saved model is self-contained: inference reads neither the source ratings nor the catalogue, and never modifies it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from reelwise.operators.joins import union_by_name
from reelwise.operators.neighbor_search import RaterIndex
from reelwise.operators.ranking import LIST_LENGTH
from reelwise.operators.ratings import USER_MOVIE_KEYS, Split, rated_pairs
from reelwise.operators.recommend import NeighborRecommender
from reelwise.operators.requests import ProxyUserIndex, resolve_seed_movies
from reelwise.operators.titles import distinct_titles
from reelwise.operators.user_neighbors import DEFAULT_NUM_NEIGHBORS, NeighborModel
from reelwise.session import run_concurrently
from reelwise.sources.files import frees_working_tables, list_names, materialize
from reelwise.sources.tables import Table, publish_all, single_row


def training_fingerprint(
    ratings: DataFrame, movies: DataFrame, split: Split = Split()
) -> str:
    """Return a human-readable fingerprint of the training data and split.

    The fingerprint changes when any row is modified, added or duplicated, but does not depend on row order.
    """

    def fingerprint_table(name: str, df: DataFrame) -> str:
        # xxhash64 skips nulls, so hash each column's null flag as well.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20)")
        row_count, digest = df.agg(count("*"), F.sum(row_hash)).first()
        return f"{row_count} {name} with digest {int(digest or 0) % 2**64:x}"

    fingerprints = run_concurrently(
        ratings.sparkSession,
        lambda: fingerprint_table(
            "ratings", ratings.select(*USER_MOVIE_KEYS, "rating", "rated_at")
        ),
        lambda: fingerprint_table("movies", movies.select("movie_id", "title")),
    )
    return f"{' and '.join(fingerprints)}, under {split}"


@frees_working_tables
def fit_and_save(
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    split: Split = Split(),
) -> str:
    """Fit the model on raw ratings, publish it as the latest version at ``path``, and return its fingerprint."""
    index, proxy_users, rated, titles, fingerprint = run_concurrently(
        ratings.sparkSession,
        lambda: RaterIndex.of(split.apply(ratings)[0]),
        lambda: ProxyUserIndex.of(ratings, movies),
        lambda: materialize(rated_pairs(ratings)),
        lambda: materialize(distinct_titles(movies)),
        lambda: training_fingerprint(ratings, movies, split),
    )
    catalogue = movies.select("movie_id", "title")
    tables = {
        **index.tables(),
        "stand_ins": proxy_users.stand_ins,
        "rated": rated,
        "titles": titles,
        "catalogue": catalogue,
    }
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    manifest = {
        "origin": fingerprint,
        "k": k,
        "figures": index.figures(),
        "sizes": _sizes(tables),
        "schemas": schemas,
    }
    publish_all(
        {
            **tables,
            "manifest": single_row(
                ratings.sparkSession, {"json": json.dumps(manifest)}
            ),
        },
        path,
    )
    return fingerprint


@dataclass(frozen=True)
class SavedNeighborModel:
    """A loaded model, with the ``titles`` and ``fans`` lookups that resolve a requested title to a proxy user."""

    recommender: NeighborRecommender
    titles: DataFrame
    fans: ProxyUserIndex

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, origin: str | None = None
    ) -> SavedNeighborModel:
        """Load the latest committed version.

        Raises ``ValueError`` if the model is incomplete, or if ``origin`` is given and differs from its training
        fingerprint.
        """
        model_dir = Table(spark, path).folder()
        table_names = list_names(spark, model_dir)
        manifest_row = (
            "manifest" in table_names
            and spark.read.schema("json string")
            .parquet(f"{model_dir}/manifest")
            .first()
        )
        if not manifest_row:
            raise ValueError(f"The model at {path} is incomplete: it has no manifest")
        manifest = json.loads(manifest_row.json)
        if origin not in (None, manifest["origin"]):
            raise ValueError(
                f"The model at {path} was fitted on {manifest['origin']}, not on {origin}"
            )

        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in manifest["schemas"].items()
            if name in table_names
        }
        tables = {
            name: spark.read.schema(schema).parquet(f"{model_dir}/{name}")
            for name, schema in schemas.items()
        }
        if incomplete_tables := sorted(
            name for name, _ in manifest["sizes"].items() - _sizes(tables).items()
        ):
            raise ValueError(
                f"The model at {path} is incomplete: rows are missing from {', '.join(incomplete_tables)}"
            )
        model = NeighborModel(RaterIndex.restore(tables, manifest["figures"]))
        recommender = NeighborRecommender(
            model, tables["rated"], tables["catalogue"], manifest["k"], ("actual_k",)
        )
        return cls(
            recommender,
            tables["titles"],
            ProxyUserIndex(tables["stand_ins"], tables["rated"]),
        )


@frees_working_tables
def answer_titles(
    model_path: str,
    requests: DataFrame,
    output: str,
    n: int = LIST_LENGTH,
    origin: str | None = None,
) -> dict[str, DataFrame]:
    """Answer each title request with the recommendations for a proxy user who liked that movie.

    Publishes and returns the ``lists`` and the ``unanswered`` requests with their reasons.
    """
    model = SavedNeighborModel.load(requests.sparkSession, model_path, origin)
    resolved_requests = model.fans.for_seeds(
        resolve_seed_movies(requests, model.recommender.movies, model.titles)
    )
    results = model.recommender.for_requests(resolved_requests, n)
    unanswered = results.filter("status <> 'ok'").select("request_id", "status")
    return publish_all(
        {
            "lists": results.filter("status = 'ok'").drop("status"),
            "unanswered": unanswered,
        },
        output,
    )


@frees_working_tables
def answer_users(
    model_path: str,
    users: DataFrame,
    output: str,
    n: int = LIST_LENGTH,
    origin: str | None = None,
) -> dict[str, DataFrame]:
    """Publish and return the ``lists`` for a batch of users, and the ``unanswered`` users with no recommendations."""
    recommender = SavedNeighborModel.load(
        users.sparkSession, model_path, origin
    ).recommender
    lists = recommender.for_users(users, n).withColumn(
        "title", expr("nullif(title, '')")
    )
    unanswered = (
        users.select("user_id").dropna().distinct().join(lists, "user_id", "left_anti")
    )
    return publish_all(
        {
            "lists": lists,
            "unanswered": unanswered.withColumn("status", lit("no_predictions")),
        },
        output,
    )


def _sizes(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single job."""
    name_dfs = [df.select(lit(name).alias("name")) for name, df in tables.items()]
    return dict.fromkeys(tables, 0) | dict(
        union_by_name(name_dfs).groupBy("name").count().collect() if name_dfs else []
    )
