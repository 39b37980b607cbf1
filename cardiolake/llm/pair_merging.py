"""Vectorized byte-pair encoding (BPE) of pre-tokenized pieces, with a fixed-size cache.

Within a piece, the adjacent pair with the lowest rank is merged first, and ties go to the leftmost pair. A piece that
is already in the vocabulary skips merging.
"""

import heapq

import numpy as np
import pyarrow as pa

from cardiolake.llm import arrays

MAX_TOKENS = 2**21
CACHE_SLOTS = 2**19

# Sentinel for both "no token" and "no merge". Sorts after every valid rank.
_NO_MERGE = MAX_TOKENS
_SHORT_PIECE_BYTES = 64
_BATCH_PIECES = 2**15
_KEY_BYTES, _CACHED_IDS = 32, 12
# Row n pads a key of n bytes. 0xFF never occurs in UTF-8, so distinct pieces have distinct keys.
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    "<u8"
)
_KEY_FACTORS = arrays.mix64(
    np.arange(1, _KEY_BYTES // 8 + 1, dtype=np.uint64)
) | np.uint64(1)


def merge_pairs(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Return the token ids for one piece. A heap of candidate merges makes this O(n log n) for n bytes."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = token_ends[start]
        if not start < middle < end or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if (
            start > 0
            and (rank := get_rank(piece[prev_starts[start] : end])) is not None
        ):
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : token_ends[end]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, token_ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]


class PairMerger:
    """Encodes an array of non-empty pieces as an array of token id lists."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pair_ranks[_NO_MERGE << 32 | _NO_MERGE] = _NO_MERGE
        self._pairs, order = np.unique(
            np.fromiter(pair_ranks, np.int64), return_index=True
        )
        self._pair_ranks = np.fromiter(pair_ranks.values(), np.int32)[order]
        self._byte_ids = np.int32([ranks[bytes([byte])] for byte in range(256)])
        self._byte_pair_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        use_scalar = np.array(
            [
                len(piece) > _SHORT_PIECE_BYTES or piece in self._ranks
                for piece in piece_bytes
            ],
            bool,
        )
        scalar_ids = pa.array(
            [merge_pairs(self._ranks, piece) for piece in piece_bytes[use_scalar]],
            pa.list_(pa.int32()),
        )
        return _interleave(
            use_scalar,
            scalar_ids,
            self._merge_in_step(*arrays.from_binary(pieces.filter(~use_scalar))),
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_in_step(self, data: bytes, bounds: np.ndarray) -> pa.Array:
        """Apply one merge per piece on each pass. Each piece is a row holding a sentinel-terminated linked list."""
        values = np.frombuffer(data, np.uint8)
        rows = np.arange(len(bounds) - 1)
        width = np.diff(bounds).max(initial=0) + 1
        flat_indices = arrays.owners(bounds) * width + arrays.places(bounds)
        ids, ranks = np.full((2, len(rows) * width), _NO_MERGE, np.int32)
        ids[flat_indices] = self._byte_ids[values]
        ranks[flat_indices[:-1]] = self._byte_pair_ranks[values[:-1], values[1:]]
        ranks[flat_indices[bounds[1:] - 1]] = _NO_MERGE
        prev_idx = np.arange(-1, len(ids) - 1)
        next_idx = np.arange(1, len(ids) + 1)
        while len(rows):
            best = rows * width + ranks.reshape(-1, width).take(rows, axis=0).argmin(
                axis=1
            )
            can_merge = ranks[best] != _NO_MERGE
            rows, best = rows[can_merge], best[can_merge]
            removed = next_idx[best]
            successor = next_idx[removed]
            ids[best], ids[removed], ranks[removed] = ranks[best], _NO_MERGE, _NO_MERGE
            next_idx[best], prev_idx[successor] = successor, best
            left = np.concatenate((prev_idx[best], best))
            right = np.concatenate((best, successor))
            ranks[left] = self._rank_of(ids[left], ids[right])
        token_starts = np.flatnonzero(ids[flat_indices] != _NO_MERGE)
        return arrays.as_lists(
            ids[flat_indices[token_starts]], np.searchsorted(token_starts, bounds)
        )


class CachedMerger:
    """A ``PairMerger`` for UTF-8 pieces with a direct-mapped cache for short pieces, using 81 bytes per slot.

    Each piece hashes to one slot and evicts its previous entry. Hits are verified against the piece's bytes, so hash
    collisions only cost time and never change the token ids.
    """

    def __init__(self, ranks: dict[bytes, int], n_slots: int = CACHE_SLOTS) -> None:
        self._merge = PairMerger(ranks)
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), "<u8")
        self._ids = np.zeros((n_slots, _CACHED_IDS), np.int32)
        self._counts = np.zeros(n_slots, np.uint8)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        starts = range(0, max(len(pieces), 1), _BATCH_PIECES)
        return pa.concat_arrays(
            [self._look_up(pieces.slice(start, _BATCH_PIECES)) for start in starts]
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        data, bounds = arrays.from_binary(pieces)
        sizes = np.diff(bounds)
        windows = np.ndarray(
            (len(data) + 1, _KEY_BYTES // 8),
            "<u8",
            data + bytes(_KEY_BYTES),
            strides=(1, 8),
        )
        keys = windows[bounds[:-1]] | _KEY_PADDING.take(sizes, axis=0, mode="clip")
        fits_key = sizes <= _KEY_BYTES
        slots = (arrays.mix64(keys @ _KEY_FACTORS) % np.uint64(len(self._keys))).astype(
            np.int64
        )
        counts = self._counts[slots]
        is_hit = (
            fits_key
            & (counts > 0)
            & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        )

        cached_ids = self._ids.take(slots[is_hit], axis=0)[
            np.arange(_CACHED_IDS) < counts[is_hit, None]
        ]
        misses = np.flatnonzero(~is_hit)
        merged_ids = self._merge(pieces.take(misses))
        self._remember(slots[misses], keys[misses], fits_key[misses], merged_ids)
        return _interleave(
            is_hit,
            arrays.as_lists(cached_ids, arrays.sizes_to_bounds(counts[is_hit])),
            merged_ids,
        )

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        fits_key: np.ndarray,
        merged_ids: pa.Array,
    ) -> None:
        ids = merged_ids.values.to_numpy()
        bounds = merged_ids.offsets.to_numpy()
        counts = np.diff(bounds)
        cacheable = np.flatnonzero(fits_key & (counts <= _CACHED_IDS))
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[selected],
            counts[selected],
        )
        self._ids[target_slots] = ids.take(
            bounds[selected, None] + np.arange(_CACHED_IDS), mode="clip"
        )


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Interleave two arrays in order, taking from ``true_values`` where ``mask`` is set and ``false_values`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
