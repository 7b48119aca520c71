"""Column expressions for ratings and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    greatest,
    least,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_RATING = 4.0

# Random seed for all splits and models, and the percentage of ratings held out for testing.
SEED = 42
TEST_PERCENT = 20

# Floating-point sums are order-dependent, so scores count as tied when they agree to this many decimals.
DECIMALS = 9


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col_name) < float("inf"), col(col_name))


def is_valid_rating(col_name: str = "rating") -> Column:
    """Check whether a rating is within the rating scale. NaN is invalid."""
    return col(col_name).between(MIN_RATING, MAX_RATING)


def is_like(col_name: str = "rating", min_rating: float = LIKE_RATING) -> Column:
    """Check whether a rating is at least ``min_rating``. NaN is excluded because Spark orders it above infinity."""
    return col(col_name).between(min_rating, float("inf"))


def clip_to_scale(estimate: Column) -> Column:
    """Clip a non-null estimate to the rating scale."""
    return least(greatest(estimate, lit(MIN_RATING)), lit(MAX_RATING))


def level(col_name: str, decimals: int = DECIMALS) -> Column:
    """Quantize a score to a whole number so that ties compare equal, avoiding the cost of decimal rounding."""
    return expr(f"rint(`{col_name}` * 1e{decimals})")


def highest(col_name: str, decimals: int = DECIMALS) -> Column:
    """Return a descending sort key on the quantized score, so that the next sort key breaks ties."""
    return level(col_name, decimals).desc()


def is_at_least(col_name: str, threshold: float) -> Column:
    """Check whether a score is at least ``threshold`` after quantizing both."""
    return level(col_name) >= round(threshold * 10**DECIMALS)


def is_held_out(
    *id_cols: str, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> Column:
    """Check whether a row is in the test set. The split hashes the row's ids, so it is stable as the data grows."""
    digest = md5(concat_ws(":", lit(seed), *id_cols))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % 100 < test_percent


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")
