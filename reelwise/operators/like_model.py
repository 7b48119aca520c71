"""Logistic regression that predicts whether a user likes a movie from rating behaviour, genres and cast.

The features are damped means of the training ratings. Training uses leave-one-out encoding: each rating is
excluded from its own features, which avoids target leakage and matches how unseen pairs are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, struct

from reelwise.functions.scores import is_like
from reelwise.functions.text import genre_labels
from reelwise.operators.joins import repartition_by_row_count, salted_join
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize
from reelwise.sources.tables import publish_all, read_all_published, single_row

# Number of zero-valued pseudo-observations added to each mean to shrink it towards zero.
DAMPING = 3

FEATURES = ["movie_bias", "user_bias", "genre_affinity", "genre_bias", "cast_bias"]


@dataclass(frozen=True)
class LikeModel:
    """Per-movie and per-user feature aggregates, and the fitted regression weights."""

    movies: DataFrame  # movie_id, movie_total, movie_n, labels, genre_bias, cast_bias
    users: DataFrame  # user_id, user_total, user_n, tastes: a map from genre to (taste_total, taste_n)
    mean: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train: DataFrame, catalogue: DataFrame, credits: DataFrame
    ) -> LikeModel:
        """Fit the model on materialized current ratings. If there are none, it always predicts 0.5."""
        n_ratings, global_mean = train.selectExpr(
            "count(*)", "coalesce(avg(rating), 0)"
        ).first()
        movie_features = _build_movie_features(train, catalogue, credits, global_mean)
        residuals = _with_movie_features(
            train, movie_features, global_mean, leave_out=True
        )
        user_features = _build_user_features(residuals, n_ratings)
        weights = dict.fromkeys(["intercept", *FEATURES], 0.0)
        if n_ratings:
            label = is_like().cast("double").alias("label")
            examples = materialize(
                _with_user_features(residuals, user_features, leave_out=True).select(
                    label, *FEATURES
                )
            )
            assembled = VectorAssembler(
                inputCols=FEATURES, outputCol="features"
            ).transform(examples)
            lr_model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(
                assembled
            )
            weights = dict(
                zip(
                    weights,
                    [lr_model.intercept, *lr_model.coefficients.toArray().tolist()],
                )
            )
        return cls(movie_features, user_features, global_mean, weights)

    def save(self, path: str) -> None:
        """Publish the model as the latest version at ``path``."""
        weights = single_row(
            self.users.sparkSession, {"mean": self.mean, **self.weights}
        )
        publish_all(
            {"movies": self.movies, "users": self.users, "weights": weights}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LikeModel:
        tables = read_all_published(spark, path)
        weights = tables["weights"].first().asDict()
        return cls(tables["movies"], tables["users"], weights.pop("mean"), weights)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``probability`` column to user-movie pairs. Unknown users and movies get neutral features."""
        features = _with_user_features(
            _with_movie_features(pairs, self.movies, self.mean), self.users
        )
        margin = sum(
            (col(name) * self.weights[name] for name in FEATURES),
            lit(self.weights["intercept"]),
        )
        return features.select(
            *pairs.columns, (1 / (1 + exp(-margin))).alias("probability")
        )


def _with_movie_features(
    df: DataFrame,
    movie_features: DataFrame,
    global_mean: float,
    leave_out: bool = False,
) -> DataFrame:
    """Add the movie features. With ``leave_out``, subtract each row's own rating from the movie aggregates.

    ``residual`` is then the rating's contribution to its user's aggregates; otherwise it is zero.
    """
    n_excluded, deviation_sql = (
        (1, f"(rating - {global_mean}D)") if leave_out else (0, "0D")
    )
    return salted_join(df, movie_features, "movie_id", "left").selectExpr(
        *df.columns,
        "coalesce(labels, array()) AS labels",
        "coalesce(genre_bias, 0) AS genre_bias",
        "coalesce(cast_bias, 0) AS cast_bias",
        f"coalesce((movie_total - {deviation_sql}) / (movie_n - {n_excluded} + {DAMPING}), 0) AS movie_bias",
        f"{deviation_sql} - {n_excluded} * movie_bias AS residual",
    )


def _with_user_features(
    df: DataFrame, user_features: DataFrame, leave_out: bool = False
) -> DataFrame:
    """Add ``user_bias`` and ``genre_affinity``, how far above their baseline the user rates the movie's genres."""
    n_excluded = int(leave_out)
    bias_sql = (
        f"coalesce((user_total - residual) / (user_n - {n_excluded} + {DAMPING}), 0)"
    )
    count_sql = f"(tastes[genre].taste_n - {n_excluded})"
    affinity_sql = f"(tastes[genre].taste_total - residual - {count_sql} * user_bias) / ({count_sql} + {DAMPING})"
    affinity_sum_sql = f"aggregate(labels, 0D, (so_far, genre) -> so_far + coalesce({affinity_sql}, 0))"
    return (
        salted_join(df, user_features, "user_id", "left")
        .withColumn("user_bias", expr(bias_sql))
        .withColumn(
            "genre_affinity", expr(f"{affinity_sum_sql} / greatest(size(labels), 1)")
        )
    )


def _total_and_count(value_sql: str, prefix: str) -> list[Column]:
    return [
        expr(f"sum({value_sql}) AS {prefix}_total"),
        expr(f"count(*) AS {prefix}_n"),
    ]


def _build_user_features(residuals: DataFrame, n_ratings: int) -> DataFrame:
    # Genre labels are never empty, so the empty string is a safe sentinel for a user's overall totals.
    genre_residuals = residuals.selectExpr(
        "user_id", "explode(array_append(labels, '')) AS genre", "residual"
    )
    return materialize(
        repartition_by_row_count(genre_residuals, n_ratings, "user_id", "genre")
        .groupBy("user_id", "genre")
        .agg(struct(*_total_and_count("residual", "taste")).alias("sums"))
        .groupBy("user_id")
        .agg(expr("map_from_entries(collect_list(struct(genre, sums))) AS tastes"))
        .selectExpr(
            "user_id",
            "tastes[''].taste_total AS user_total",
            "tastes[''].taste_n AS user_n",
            "tastes",
        )
    )


def _build_movie_features(
    train: DataFrame, catalogue: DataFrame, credits: DataFrame, global_mean: float
) -> DataFrame:
    movie_totals = materialize(
        train.groupBy("movie_id").agg(
            *_total_and_count(f"rating - {global_mean}D", "movie")
        )
    )
    movie_genres = catalogue.select("movie_id", genre_labels().alias("labels"))

    def compute_group_bias(memberships: DataFrame, output_col: str) -> DataFrame:
        """For each movie, average the damped mean bias of the other movies in each of its groups."""
        biases = movie_totals.selectExpr(
            "movie_id", f"movie_total / (movie_n + {DAMPING}) AS bias", "1 AS is_rated"
        )
        member_biases = salted_join(memberships, biases, "movie_id", "left").fillna(
            0, ["bias", "is_rated"]
        )
        group_totals = member_biases.groupBy("peers").agg(
            F.sum("bias").alias("total"), F.sum("is_rated").alias("n")
        )
        return (
            salted_join(member_biases, materialize(group_totals), "peers")
            .groupBy("movie_id")
            .agg(
                expr(
                    f"avg((total - bias) / (n - is_rated + {DAMPING})) AS {output_col}"
                )
            )
        )

    genre_bias, cast_bias = run_concurrently(
        train.sparkSession,
        lambda: compute_group_bias(
            movie_genres.selectExpr("movie_id", "explode(labels) AS peers"),
            "genre_bias",
        ),
        lambda: compute_group_bias(
            credits.selectExpr("movie_id", "actor_id AS peers").dropna().distinct(),
            "cast_bias",
        ),
    )
    return materialize(
        movie_totals.join(movie_genres, "movie_id", "full")
        .join(genre_bias, "movie_id", "left")
        .join(cast_bias, "movie_id", "left")
    )
