"""Message validation against the record schema and the model's known categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.messages.codec import decode_messages
from cardiolake.operators.categories import category_values, commonest_values
from cardiolake.operators.layout import with_column_once
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.schema import CATEGORICAL_FIELDS, FIELDS
from cardiolake.sources import files
from cardiolake.sources.scratch import checkpoint
from cardiolake.sources.tables import overwrite_writer


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages and add ``bad_fields`` and ``reason``, which is null for a complete record."""
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.size("mistyped_fields") > 0, "mistyped")
        .when(F.size("bad_fields") > 0, "incomplete")
    )
    bad_fields = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in FIELDS))
    )
    decoded = decode_messages(messages).withColumn("bad_fields", bad_fields)
    return decoded.withColumn("reason", reason).drop("readable", "mistyped_fields")


def sort_messages(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return two tables: complete records with typed fields, and quarantined messages with raw payloads.

    A single write produces the ``verdict=complete`` and ``verdict=quarantined`` partitions under ``path``, so
    each message is decoded once and lands in exactly one of them.
    """
    spark = messages.sparkSession
    validated = validate_messages(messages)
    is_complete = F.col("reason").isNull()
    routed = validated.withColumns(
        {
            "verdict": F.when(is_complete, "complete").otherwise("quarantined"),
            "payload": F.when(~is_complete, F.col("payload")),
            **{name: F.when(is_complete, F.col(name)) for name in FIELDS},
        }
    )
    overwrite_writer(routed, path).parquet(path, partitionBy="verdict")

    def read_partition(verdict: str, *drop_cols: str) -> DataFrame:
        partition_path = f"{path}/verdict={verdict}"
        files.make_folder(spark, partition_path)
        return spark.read.schema(validated.drop(*drop_cols).schema).parquet(
            partition_path
        )

    return read_partition(
        "complete", "payload", "reason", "bad_fields"
    ), read_partition("quarantined", *FIELDS)


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count readable messages where each declared field or extra top-level key is present, absent, null or mistyped."""
    # Append a null sentinel key per message so the same aggregation also counts all readable messages.
    entry = F.inline(F.array_append(_deduplicate_key_entries(), None)).alias(
        "field_name", "is_null"
    )
    shapes = with_column_once(
        _payload_shapes(messages), "by_key", _sorted_key_entries()
    )
    entries = shapes.select("device_id", "mistyped_fields", "count", entry)

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    agg_exprs = {
        "present": F.sum("count"),
        "null_values": count_messages_if(F.col("is_null")),
        "mistyped": count_messages_if(
            F.array_contains("mistyped_fields", F.col("field_name"))
        ),
    }
    per_device = entries.groupBy("field_name", "device_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    declared_fields = create_local_dataframe(
        messages.sparkSession, "field_name string", ([name] for name in FIELDS)
    )
    per_field = checkpoint(
        per_device.unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in agg_exprs),
            F.count("device_id").alias("devices"),
        )
    )
    return per_field.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        F.col("field_name").isin(*FIELDS).alias("declared"),
        "present",
        (per_field.agg(F.max("present")).scalar() - F.col("present")).alias("absent"),
        "null_values",
        "mistyped",
        "devices",
    )


def find_unseen_categories(messages: DataFrame, study: DataFrame) -> DataFrame:
    """Find categorical values absent from the study, with message and device counts and first and last arrival times.

    The study's most frequent values are filtered out during the scan. Only the remaining values are shuffled and
    anti-joined against the study's full vocabulary.
    """
    common = commonest_values(study)
    uncommon = {
        name: F.when(~F.col(name).isin(common[name]), F.col(name))
        for name in CATEGORICAL_FIELDS
    }
    join_keys = ["field_name", "category"]
    category_stats = (
        category_values(
            decode_messages(messages, CATEGORICAL_FIELDS).withColumns(uncommon),
            keep=["device_id", "received_at"],
        )
        .filter(F.col("category").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("device_id").alias("devices"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return category_stats.join(
        category_values(study).distinct(), join_keys, "left_anti"
    )


def _payload_shapes(messages: DataFrame) -> DataFrame:
    """Count readable messages per device and payload shape (``keys``, ``nulls`` and ``mistyped_fields``).

    A complete record with exactly twelve colons cannot contain extra keys, so key parsing is skipped for it.
    """
    text = F.col("payload").cast("string")
    colon_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(":")))
    needs_reparse = F.greatest(
        colon_count != len(FIELDS), *(F.col(name).isNull() for name in FIELDS)
    )
    readable = decode_messages(messages).filter("readable")
    parsed = with_column_once(
        readable,
        "sent",
        F.from_json(F.when(needs_reparse, text), "map<string, string>"),
    )
    shape_cols = {
        "keys": F.map_keys("sent"),
        "nulls": F.transform(F.map_values("sent"), lambda value: value.isNull()),
    }
    default_shape = {
        "keys": F.lit(list(FIELDS)),
        "nulls": F.array_repeat(F.lit(False), len(FIELDS)),
    }
    counts = (
        parsed.withColumns(shape_cols)
        .groupBy("device_id", *shape_cols, "mistyped_fields")
        .count()
    )
    return counts.withColumns(
        {name: F.coalesce(name, value) for name, value in default_shape.items()}
    )


def _sorted_key_entries() -> Column:
    """Pair a payload shape's keys with their null flags, sorted by key and then by original position."""
    entries = F.arrays_zip("keys", "nulls")
    sortable = F.transform(
        entries,
        lambda entry, index: F.struct(entry["keys"], index, entry.alias("entry")),
    )
    return F.sort_array(sortable)["entry"]


def _deduplicate_key_entries() -> Column:
    """Deduplicate the entries of ``by_key``, keeping the last occurrence of each key."""
    return F.filter(
        "by_key",
        lambda entry, index: ~entry["keys"].eqNullSafe(
            F.get("by_key", index + 1)["keys"]
        ),
    )
