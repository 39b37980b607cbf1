"""A skew-resistant join that keeps partitions balanced with or without adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    outer: bool = False,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, using an inner join or, if ``outer`` is set, a left outer join.

    ``lookup`` must have one fixed-size row per key, with a ``count`` column giving that key's frequency in ``df``.
    The first join key must be a hash (long or binary). The ``hot_keys`` most frequent keys are resolved by a broadcast
    join, and their rows are salted for the shuffle. No other key can exceed ``1 / hot_keys`` of the counted rows.
    """
    hash_key, *other_keys = keys
    packed = lookup.select(
        *keys,
        F.struct(*(name for name in lookup.columns if name not in keys)).alias(
            "_match"
        ),
    )
    hot_lookup = (
        packed.orderBy(F.desc("_match.count"), *keys)
        .limit(hot_keys)
        .withColumnRenamed("_match", "_hot")
    )
    with_hot_matches = df.join(F.broadcast(hot_lookup), list(keys), "left")

    salt = F.xxhash64(*df.columns).cast("string").cast(df.schema[hash_key].dataType)
    salted = with_hot_matches.withColumn(
        "_route", F.when(F.col("_hot").isNull(), F.col(hash_key)).otherwise(salt)
    )
    joined = salted.join(
        packed.withColumnRenamed(hash_key, "_route").hint("shuffle_hash"),
        ["_route", *other_keys],
        "left",
    )
    matched = joined.select(*df.columns, F.coalesce("_hot", "_match").alias("_match"))
    return matched.filter(F.lit(outer) | F.col("_match").isNotNull()).select(
        *df.columns, "_match.*"
    )
