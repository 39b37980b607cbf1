"""Passage-level deduplication using sliding sentence spans.

Each sentence starts one span and ends one: the shortest runs of consecutive sentences that meet the length thresholds.
Spans are hashed and joined to their first occurrence in the corpus, and every sentence covered by a later occurrence
is removed. Generating spans in both directions makes this exact: a sentence is removed whenever it belongs to a long
enough run of sentences that has occurred before. Detection shuffles only hashes and offsets.

Transcripts and other unpunctuated texts would parse as a single sentence and match only in full. These run-on
sentences are split into clauses at content-defined boundaries (winnowing; Schleimer, Wilkerson and Aiken, 2003), so
a passage splits the same way regardless of its position. The clauses are then treated as sentences.

A long passage may also start or end mid-sentence, so every window of ``passage_words`` words is a candidate too. Few
windows need to be materialised. Identical windows have the same *anchor*, their minimum-hash shingle, and consecutive
windows that share an anchor form a *segment*. If an anchor is unique, none of its windows is a duplicate. If all its
segments have identical words, each is one span. Only segments of the remaining anchors are compared window by window.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.llm import arrays
from cardiolake.llm.documents import readable_text
from cardiolake.llm.hot_keys import skew_join
from cardiolake.llm.shingle_filter import ShingleFilter
from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts, Words
from cardiolake.session import session_settings
from cardiolake.sources.scratch import checkpoint

SENTENCE_MARKS = b".!?"
CLOSING_MARKS = b"\"')]"

# A 96-bit digest gives a 1 in 10,000 probability of any collision among four trillion spans.
_DIGEST_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
_KEYS_SCHEMA = "array<struct<shingle: long, wording: long>>"
_SPANS_SCHEMA = (
    "array<struct<high: long, low: int, start: int, end: int, again: boolean>>"
)
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum span sizes: ``sentences`` sentences and ``words`` words, or ``long_words`` words in fewer sentences.

    The first threshold preserves stock phrases and coincidental matches. The second catches single long sentences.

    Sentences over ``run_on_words`` words are split into clauses of at most ``clause_words``, except within a run of one
    repeated word. A passage of ``words + 3 * clause_words`` words in such sentences is then detected at any offset.

    A passage of at least ``passage_words`` words is matched from first word to last, regardless of punctuation.
    A run of one repeated word is a single occurrence of such a passage, not a duplicate of itself.
    """

    sentences: int = 3
    words: int = 30
    long_words: int = 40
    run_on_words: int = 50
    clause_words: int = 7
    passage_words: int = 51

    def __post_init__(self) -> None:
        min_threshold = min(
            self.sentences, self.words, self.long_words, self.passage_words
        )
        if min_threshold < 1 or not 0 < self.clause_words <= self.run_on_words:
            raise ValueError(
                "all sizes must be positive, and a clause must fit in a run-on sentence"
            )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows, where window ``i`` covers words ``[firsts[i], stops[i])``. ``bounds`` groups them by segment."""

    firsts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "_Windows":
        """Build all windows within each text. In a run of one repeated word, the first window covers the whole run."""
        starts = np.flatnonzero(words.remaining >= width)
        run_ids = np.cumsum(
            (words.hashes != np.roll(words.hashes, 1)) | (words.places == 0)
        )
        keep_indices = np.flatnonzero(
            (starts == 0) | (run_ids[starts - 1] != run_ids[starts + width - 1])
        )
        starts, stops = (
            starts[keep_indices],
            starts[np.append(keep_indices, len(starts))[1:] - 1] + width,
        )
        # Shorter shingles would match by chance, and longer ones would produce more segments.
        shingles = words.shingles(width // 4 + 1).view(np.int64)
        anchor_indices = _sliding_argmin(shingles, width - width // 4)[starts]
        segment_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
        return cls(
            starts,
            stops,
            np.append(segment_starts, len(starts)),
            shingles[anchor_indices[segment_starts]],
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive stop word indices of each segment."""
        return self.firsts[self.bounds[:-1]], self.stops[self.bounds[1:] - 1]


def remove_repeated_spans(
    docs: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_chars`` and ``cuts`` (removed byte ranges) for each row.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` plus one optional closing mark.
    Clauses of a run-on sentence are treated as sentences, so only its duplicated part is removed. A duplicate passage
    of at least ``thresholds.passage_words`` words is removed in full, even if it starts or ends mid-sentence.

    Spans match if their words do, ignoring whitespace between them. The first occurrence is the leftmost one in the
    document with the lowest id, with nulls last and ties broken by a text hash. Rows with the same id and text are
    treated as one document and get the same result. Null texts stay null, and texts without duplicates are unchanged.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    trimmed_df = _apply_cuts(docs.select("doc_id", "text"), thresholds)
    n_removed_chars = F.coalesce(
        F.length("row.text") - F.length("text"), F.lit(0)
    ).cast("long")
    return trimmed_df.select(
        "row.doc_id", "text", n_removed_chars.alias("n_removed_chars"), "cuts"
    )


def trim_documents(
    docs: DataFrame,
    thresholds: SpanThresholds = SpanThresholds(),
    length_column: str = "n_chars",
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_spans``, preserving all input columns.

    Rows reduced to only whitespace are dropped. If ``length_column`` exists, it is recomputed for trimmed texts.
    """
    is_unchanged = F.size("cuts") == 0
    row = F.col("row").withField("text", F.col("text"))
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column,
            F.when(is_unchanged, F.col("row")[length_column]).otherwise(length),
        )
    return (
        _apply_cuts(docs, thresholds)
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _apply_cuts(docs: DataFrame, thresholds: SpanThresholds) -> DataFrame:
    """Return each input row as the struct ``row``, with its merged ``cuts`` and trimmed ``text``."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    checksum = F.hash(readable_text())
    doc_key = [rank.alias("rank"), checksum.alias("checksum")]
    # Each step is checkpointed, so Spark can delete its shuffle files immediately instead of at a later GC.
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        cuts_df = _find_cuts(docs, doc_key, thresholds)

    rows_df = docs.select(*doc_key, F.struct("*").alias("row"))
    rows_df = rows_df.join(cuts_df.hint("shuffle_hash"), ["rank", "checksum"], "left")
    trimmed_text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(
        _remove_ranges(F.col("row.text"), F.col("cuts"))
    )
    return rows_df.select(
        "row", trimmed_text.alias("text"), F.coalesce("cuts", F.array()).alias("cuts")
    )


def _find_cuts(
    docs: DataFrame, doc_key: list[Column], thresholds: SpanThresholds
) -> DataFrame:
    """Return checkpointed rows of ``rank``, ``checksum`` and merged ``cuts`` for documents with duplicate spans."""
    repeated_filter, variant_filter = map(
        docs.sparkSession.sparkContext.broadcast,
        _build_repeated_key_filters(docs, thresholds),
    )
    candidates = map_text_batches(
        lambda texts: _find_candidate_spans(
            texts, thresholds, repeated_filter.value, variant_filter.value
        ),
        readable_text(),
        _SPANS_SCHEMA,
    )
    candidates_df = checkpoint(docs.select(*doc_key, candidates.alias("spans")))

    # Use a numeric sort key: Spark computes min() of numbers with a hash aggregate, but would sort all spans for structs.
    sort_key = F.col("rank").cast("decimal(19, 0)") * 2**32 + F.col("checksum")
    occurrences_df = (
        candidates_df.select(sort_key.alias("place"), "spans")
        .select("place", F.inline_outer("spans"))
        .dropna(subset="high")
    )
    first_seen_df = occurrences_df.groupBy("high", "low").agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    repeated_df = checkpoint(first_seen_df.filter(F.col("count") > 1))
    spans_df = candidates_df.select("rank", "checksum", F.inline_outer("spans")).dropna(
        subset="high"
    )
    duplicates_df = skew_join(spans_df, repeated_df, ["high", "low"]).filter(
        F.col("again") | (sort_key != F.col("first"))
    )
    ranges = F.collect_set(F.struct("start", "end"))
    return checkpoint(
        duplicates_df.groupBy("rank", "checksum").agg(
            _merge_ranges(ranges).alias("cuts")
        )
    )


def _build_repeated_key_filters(
    docs: DataFrame, thresholds: SpanThresholds
) -> tuple[ShingleFilter, ShingleFilter]:
    """Build one filter for repeated keys and one for the repeated anchors whose segments differ.

    False positives only cause extra span comparisons.
    """
    key_arrays_df = docs.select(
        map_text_batches(
            lambda texts: _keys(texts, thresholds), readable_text(), _KEYS_SCHEMA
        ).alias("keys")
    )
    keys_df = key_arrays_df.select(F.inline_outer("keys")).dropna(subset="shingle")
    has_variants = F.min("wording") != F.max("wording")
    key_counts_df = keys_df.groupBy("shingle").agg(
        F.count("*").alias("count"), has_variants.alias("varied")
    )
    repeated_df = checkpoint(key_counts_df.filter(F.col("count") > 1).drop("count"))
    return ShingleFilter.of(repeated_df), ShingleFilter.of(repeated_df.filter("varied"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _merge_ranges(unsorted_ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges. Sorting starts and ends separately keeps coverage and removes nesting."""

    def sort_endpoints(ranges: Column) -> Column:
        return F.arrays_zip(
            *(F.sort_array(ranges[field]).alias(field) for field in ("start", "end"))
        )

    def merge_sorted(ranges: Column) -> Column:
        group_starts = F.filter(
            ranges, lambda x, i: (i == 0) | (x["start"] > F.get(ranges, i - 1)["end"])
        )
        last_index = F.size(ranges) - 1
        group_ends = F.filter(
            ranges,
            lambda x, i: (i == last_index) | (F.get(ranges, i + 1)["start"] > x["end"]),
        )
        return F.zip_with(
            group_starts,
            group_ends,
            lambda first, last: first.withField("end", last["end"]),
        )

    return _evaluate_once(_evaluate_once(unsorted_ranges, sort_endpoints), merge_sorted)


def _remove_ranges(text: Column, cuts: Column) -> Column:
    def concat_remaining(data: Column) -> Column:
        starts = F.array_prepend(cuts["end"], 0)
        ends = F.array_append(cuts["start"], F.length(data))
        fragments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(fragments, "")

    return _evaluate_once(F.make_valid_utf8(text).cast("binary"), concat_remaining)


def _keys(texts: Texts, thresholds: SpanThresholds) -> pa.Array:
    """Return each text's keys: a hash per sentence span, and an anchor and content hash (``wording``) per segment."""
    words = texts.spaced_words()
    hash_spans = _make_span_hasher(words)
    windows = _Windows.of(words, thresholds.passage_words)
    starts, stops = _span_word_bounds(
        words,
        _add_clause_bounds(words, _sentence_bounds(words), thresholds),
        thresholds,
    )
    segments = windows.stretches()
    text_indices = words.owners[np.append(starts, segments[0])]
    order = np.argsort(text_indices, kind="stable")
    keys = arrays.as_structs(
        shingle=np.append(hash_spans(starts, stops)["high"], windows.anchors)[order],
        wording=np.append(np.zeros_like(starts), hash_spans(*segments)["high"])[order],
    )
    return arrays.as_lists(
        keys, np.searchsorted(text_indices[order], np.arange(len(texts) + 1))
    )


def _find_candidate_spans(
    texts: Texts,
    thresholds: SpanThresholds,
    repeated_filter: ShingleFilter,
    variant_filter: ShingleFilter,
) -> pa.Array:
    """Return each text's candidate spans: digest, byte range up to the next word, and whether seen earlier in the text."""
    words = texts.spaced_words()
    hash_spans = _make_span_hasher(words)
    windows = _Windows.of(words, thresholds.passage_words)
    sentence_spans = np.stack(
        _span_word_bounds(
            words,
            _add_clause_bounds(words, _sentence_bounds(words), thresholds),
            thresholds,
        )
    )
    sentence_spans = sentence_spans[
        :, repeated_filter.passes(hash_spans(*sentence_spans)["high"])
    ]
    is_repeated = repeated_filter.passes(windows.anchors)
    has_variants = variant_filter.passes(windows.anchors)
    starts, stops = np.hstack(
        (sentence_spans, np.stack(windows.stretches())[:, is_repeated & ~has_variants])
    )

    window_mask = np.repeat(is_repeated & has_variants, np.diff(windows.bounds))
    hash_stops = np.append(
        windows.firsts[window_mask] + thresholds.passage_words, stops
    )
    starts = np.append(windows.firsts[window_mask], starts)
    stops = np.append(windows.stops[window_mask], stops)
    # Deduplicate ranges so that one that is both a window and a sentence span does not match itself.
    _, order = np.unique(starts * (len(words) + 1) + hash_stops, return_index=True)
    starts, stops = starts[order], stops[order]
    digests = hash_spans(starts, hash_stops[order])

    text_indices = words.owners[starts]
    text_offsets = texts.bounds[text_indices]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[stops], texts.bounds[text_indices + 1]
    )
    span_ids = arrays.factorize(digests["high"] + text_indices)
    spans = arrays.as_structs(
        high=digests["high"].copy(),
        low=digests["low"].copy(),
        start=words.starts[starts] - text_offsets,
        end=byte_ends - text_offsets,
        again=np.diff(np.maximum.accumulate(span_ids), prepend=-1) == 0,
    )
    return arrays.as_lists(
        spans, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def _make_span_hasher(words: Words) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes spans, given their start and exclusive stop word indices."""
    normalized_text, _ = arrays.from_binary(
        words.phrases(np.zeros(1, np.int64), np.full(1, len(words)))
    )
    offsets = arrays.sizes_to_bounds(words.ends - words.starts + 1)

    def hash_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        spans = (
            normalized_text[start : stop - 1]
            for start, stop in zip(offsets[starts].tolist(), offsets[stops].tolist())
        )
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, spans)), _DIGEST_DTYPE
        )

    return hash_spans


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` values, taking the leftmost on ties."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return indices


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the sentence boundaries as word indices."""
    data = np.frombuffer(words.data, np.uint8)
    last_byte = data[words.ends - 1]
    prev_byte = data[np.maximum(words.ends - 2, words.starts)]
    is_sentence_end = np.isin(
        np.where(np.isin(last_byte, list(CLOSING_MARKS)), prev_byte, last_byte),
        list(SENTENCE_MARKS),
    )
    is_boundary = np.append(True, is_sentence_end)
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _add_clause_bounds(
    words: Words, bounds: np.ndarray, thresholds: SpanThresholds
) -> np.ndarray:
    """Split run-on sentences by adding a boundary before the minimum-hash word of each ``clause_words`` window."""
    lengths = np.diff(bounds)
    window_counts = np.where(
        lengths > thresholds.run_on_words, lengths - thresholds.clause_words + 1, 0
    )
    if not window_counts.any():
        return bounds
    starts = np.repeat(bounds[:-1], window_counts) + arrays.places(
        arrays.sizes_to_bounds(window_counts)
    )
    split_indices = starts + np.lib.stride_tricks.sliding_window_view(
        words.hashes, thresholds.clause_words
    )[starts].argmin(axis=1)
    # Do not split between identical words, or a run of one repeated word would produce a span per occurrence.
    return np.union1d(
        bounds,
        split_indices[words.hashes[split_indices] != words.hashes[split_indices - 1]],
    )


def _span_word_bounds(
    words: Words, bounds: np.ndarray, thresholds: SpanThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start and exclusive stop word indices, in order, excluding spans that cross texts."""
    indices = np.arange(len(bounds))
    forward, long_forward = (
        np.searchsorted(bounds, bounds + count)
        for count in (thresholds.words, thresholds.long_words)
    )
    backward, long_backward = (
        np.searchsorted(bounds, bounds - count, "right") - 1
        for count in (thresholds.words, thresholds.long_words)
    )
    left = np.append(
        indices,
        np.maximum(np.minimum(indices - thresholds.sentences, backward), long_backward),
    )
    right = np.append(
        np.minimum(np.maximum(indices + thresholds.sentences, forward), long_forward),
        indices,
    )
    in_range = (left >= 0) & (right < len(bounds))
    left, right = np.divmod(
        np.unique(left[in_range] * len(bounds) + right[in_range]), len(bounds)
    )
    starts, stops = bounds[left], bounds[right]
    in_same_text = words.owners[starts] == words.owners[stops - 1]
    return starts[in_same_text], stops[in_same_text]
