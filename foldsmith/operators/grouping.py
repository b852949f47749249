"""Grouped operations that are robust to data skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import column
from foldsmith.runtime import materialise

BROADCAST_GROUPS = 500_000
SALT_BUCKETS = 4096
IDS_PER_SALT_BITS = 14

Reducer = Callable[[Column | str], Column]


def with_group_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    id_column: str,
    values: Mapping[str, tuple[Reducer, Column | str]],
    having: str = "true",
) -> DataFrame:
    """Join each group's aggregates onto its rows; ``values`` maps a name to ``(F.min | F.max | F.sum, input)``.

    Only groups whose aggregates satisfy ``having`` are kept, and keys may be null. If few groups remain, their
    aggregates are broadcast to avoid shuffling the rows. Otherwise the join is salted by blocks of consecutive
    ids: a small group stays in one bucket, while a hot key is spread over up to ``SALT_BUCKETS`` buckets.
    """
    agg_exprs = [
        reducer(value).alias(name) for name, (reducer, value) in values.items()
    ]
    group_cols = [column(key) for key in keys]
    aggregates = materialise(frame.groupBy(*group_cols).agg(*agg_exprs).where(having))
    if aggregates.count() <= BROADCAST_GROUPS:
        return null_safe_join(frame, F.broadcast(aggregates), keys)

    salt = F.pmod(
        F.xxhash64(F.shiftright(column(id_column), IDS_PER_SALT_BITS)),
        F.lit(SALT_BUCKETS),
    )
    salted = frame.withColumn("_salt", salt)
    salted_aggregates = null_safe_join(
        salted.select(*group_cols, "_salt").distinct(), aggregates, keys
    )
    return null_safe_join(salted, salted_aggregates, [*keys, "_salt"]).drop("_salt")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames on ``keys``, treating null keys as equal."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), join_conditions or F.lit(True)
    ).drop(*aliases.values())


def latest(
    frame: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, using partial aggregation before the shuffle."""
    value_cols = [name for name in frame.columns if name not in keys]
    latest_rows = frame.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_newest")
    )
    return latest_rows.select(*keys, "_newest.*")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)
