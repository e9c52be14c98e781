"""Statistical expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    md5,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum that is sensitive to duplicate counts."""
    return md5(total(xxhash64(*columns).cast("decimal(28)")).cast("string"))


def best(value_col: str, score_col: str) -> Column:
    """Aggregate to the ``value_col`` value with the highest ``score_col``, breaking ties by smallest value."""
    return expr(f"min(struct(-`{score_col}`, `{value_col}`)).`{value_col}`")


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform pseudorandom number in (0, 1] that depends only on ``seed`` and ``key_columns``.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) + 1) / 2.0**53


def phi_coefficient(n: str, n_x: str, n_y: str, n_both: str) -> Column:
    """Compute the Pearson correlation of two binary variables from counts, or null if either is constant.

    The arguments are column names for the total count and the counts with x, with y and with both. The four
    contingency table cells are computed as integers and multiplied as doubles to avoid overflow.
    """
    n, x, y, both = (f"`{name}`" for name in (n, n_x, n_y, n_both))
    return expr(f"""try_divide(
            double({both}) * ({n} - {x} - {y} + {both}) - double({x} - {both}) * ({y} - {both}),
            sqrt(double({x}) * ({n} - {x}) * {y} * ({n} - {y})))""")
