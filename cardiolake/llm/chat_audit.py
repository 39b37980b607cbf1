"""Checksums for validating formatted conversations against their source turns."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardiolake.llm.chat_template import ChatTemplate, masked_text
from cardiolake.llm.tasks import ship_library_to_workers

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS = 1_000


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of ``format_conversations`` output, using only its text and loss spans.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each role and each text.
    ``loss_sha256`` hashes the ``loss_chars`` code points selected by the loss mask. Hashing is order-sensitive, so all
    parts of a conversation are streamed sequentially through a single task.
    """
    ship_library_to_workers()
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    parsed_parts = sorted_parts.select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        masked_text(template).alias("masked"),
        F.length("formatted").alias("length"),
    )
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        digests = (
            {"conv_id": conv_id, **_digest(conv_parts)}
            for conv_id, conv_parts in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return parsed_parts.mapInArrow(digest_partition, schema)


def _digest(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["masked"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["masked"])
        formatted_chars += part["length"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
