"""Byte-level BPE encoding and decoding with a given table of merge ranks. Neither requires a shuffle.

Token ids and offsets are stored as binary columns of little-endian unsigned 32-bit integers, the format that training
data loaders memory-map. Use ``unpack`` to convert such a column to an array.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.llm import arrays
from cardiolake.llm.documents import readable_text
from cardiolake.llm.pair_merging import MAX_TOKENS, CachedMerger
from cardiolake.llm.pretokenizer import find_piece_bounds
from cardiolake.llm.tasks import pieces, ship_library_to_workers
from cardiolake.llm.texts import Texts

_PACKED_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to merge ranks. A token's rank is its id, and lower ranks merge first."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len({rank for rank in self.ranks.values() if 0 <= rank < MAX_TOKENS}) < len(
            self.ranks
        ):
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {MAX_TOKENS}"
            )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a rank file, where each line holds a Base64-encoded token, a space and its rank."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``token_ends`` (exclusive end byte offsets).

    Special tokens are not recognized and are encoded as ordinary text. Null or empty text produces no tokens. Null
    and duplicate document ids are passed through, other columns are ignored, and text is never truncated. Empty
    input produces no rows.
    """
    ship_library_to_workers()
    codec = docs.sparkSession.sparkContext.broadcast(_Codec(vocabulary.ranks))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in pieces(batch["text"]):
                token_ids, token_ends = codec.value.encode(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "token_ids": token_ids,
                        "token_ends": token_ends,
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), readable_text().alias("text"))
    return texts.mapInArrow(
        encode_batches, "doc_id long, token_ids binary, token_ends binary"
    )


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``encode_texts`` output, returning ``doc_id``, ``token_ids``, the ``decoded`` bytes and ``aligned``.

    ``aligned`` is true if every token ends at its stored offset, which helps detect a vocabulary mismatch. It is null
    when ``token_ends`` is null. Null ``token_ids`` decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    ship_library_to_workers()
    codec = encoded.sparkSession.sparkContext.broadcast(_Codec(vocabulary.ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, packed in pieces(batch["token_ids"].fill_null(b"")):
                decoded, token_ends = codec.value.decode(
                    *_unpack_array(packed.data, packed.bounds)
                )
                chunk = batch[row_slice].append_column("decoded", decoded)
                yield chunk.append_column(
                    "aligned", pc.equal(token_ends, chunk["token_ends"])
                ).drop_columns("token_ends")

    tokens = encoded.select(F.col("doc_id").cast("long"), "token_ids", "token_ends")
    return tokens.mapInArrow(
        decode_batches, "doc_id long, token_ids binary, decoded binary, aligned boolean"
    )


def count_tokens(packed: Column | str) -> Column:
    """Return the number of token ids or offsets in each row of a packed column."""
    return (F.length(packed) / _PACKED_DTYPE.itemsize).cast("long")


def unpack(packed: Column | str) -> Column:
    """Convert a packed column of token ids or offsets to an array column. Nulls become empty arrays."""
    ship_library_to_workers()

    def unpack_batch(column: pa.Array) -> pa.Array:
        values, bounds = _unpack_array(*arrays.from_binary(column.fill_null(b"")))
        return arrays.as_lists(values.astype(np.int32), bounds)

    return F.arrow_udf(unpack_batch, "array<int>")(packed)


@dataclass(frozen=True)
class _Codec:
    """A per-worker BPE encoder and decoder. Its merge cache is reused across tasks."""

    ranks: dict[bytes, int]

    @cached_property
    def merge(self) -> CachedMerger:
        return CachedMerger(self.ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return pc.binary_length(self.tokens).fill_null(0).to_numpy()

    def encode(self, texts: Texts) -> tuple[pa.Array, pa.Array]:
        piece_bounds = find_piece_bounds(texts)
        indexed_pieces = arrays.as_binary(texts.data, piece_bounds).dictionary_encode()
        merged = self.merge(indexed_pieces.dictionary).take(indexed_pieces.indices)
        token_ids = merged.values.to_numpy()
        bounds = merged.offsets.to_numpy()[
            np.searchsorted(piece_bounds, texts.bounds)
        ].astype(np.int64)
        return _pack_array(token_ids, bounds), _pack_token_ends(
            arrays.sizes_to_bounds(self.sizes.take(token_ids)), bounds
        )

    def decode(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        if (
            token_ids.max(initial=0) >= len(self.tokens)
            or (tokens := self.tokens.take(token_ids)).null_count
        ):
            raise ValueError("a token id is not in the vocabulary")
        data, offsets = arrays.from_binary(tokens)
        return arrays.as_binary(data, offsets[bounds]).cast(
            pa.binary()
        ), _pack_token_ends(offsets, bounds)


def _pack_token_ends(offsets: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert batch-level token byte offsets to packed end offsets relative to the start of each text."""
    return _pack_array(
        offsets[1:] - np.repeat(offsets[bounds[:-1]], np.diff(bounds)), bounds
    )


def _pack_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return arrays.as_binary(
        values.astype(_PACKED_DTYPE).tobytes(), bounds * _PACKED_DTYPE.itemsize
    ).cast(pa.binary())


def _unpack_array(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(data, _PACKED_DTYPE), bounds // _PACKED_DTYPE.itemsize
