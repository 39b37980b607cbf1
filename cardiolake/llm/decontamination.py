"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, each represented as a set of shingles with their offsets. A
document span contains a window if enough of those shingles match at the same offsets (all of them by default). If up
to n may be missing, any n + 1 must include a match, so only the window's *prefix*, its n + 1 least frequent shingles
in the corpus, needs to be joined. Each joined shingle determines a candidate window position. Length and positional
filters drop candidates that do not fit in the document, and the rest are verified word by word.

The benchmark may be of any size. Only bounded-size bitmaps are broadcast unconditionally.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm import arrays
from cardiolake.llm.documents import (
    select_keyed_texts,
    readable_text,
    exclude_documents,
)
from cardiolake.llm.shingle_filter import ShingleFilter
from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts, Words
from cardiolake.sources.scratch import checkpoint, materialize_to_parquet

_WINDOWS_SCHEMA = "array<struct<phrase: string, size: int, shingles: array<long>>>"
_PROBES_SCHEMA = "n_words long, probes array<struct<shingle: long, position: int, lead: int, context: string>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Window size, shingle size and containment threshold for overlap detection.

    An item shorter than a window forms a single window, and a window shorter than a shingle forms a single shingle.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "shingles must fit in windows, and the containment must be above 0 and at most 1"
            )

    def needed(self, n_shingles: Column) -> Column:
        """Return the minimum number of aligned shingles required for a window to match."""
        return F.ceil(n_shingles * self.min_containment - 1e-9)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for every document row.

    ``hit_words`` holds the zero-based positions of words covered by any matching window from ``benchmark``
    (``item_id``, ``text``). ``item_ids`` holds the matching items' ids as sorted strings. Words are runs of ASCII
    letters, ASCII digits and non-ASCII characters, with A to Z lowercased. In both inputs, null or empty text has no
    words and long texts are not truncated. An item with a null id contributes to ``hit_words`` but not ``item_ids``,
    and duplicate items count once. Null and duplicate document ids are preserved, and other columns are ignored.
    Empty ``docs`` returns no rows, and an empty benchmark produces no matches.
    """
    probed, matches, windows = _find_window_matches(docs, benchmark, config)
    word_hits = matches.select(
        "key", F.explode(F.expr("sequence(start, start + size - 1)")).alias("word")
    )
    phrase_items = windows.select("phrase", "item_id").distinct()
    item_hits = (
        matches.select("key", "phrase")
        .distinct()
        .join(phrase_items, "phrase")
        .select("key", "item_id")
    )
    grouped = word_hits.unionByName(item_hits, allowMissingColumns=True).groupBy("key")
    hits = checkpoint(
        grouped.agg(
            F.collect_set("word").alias("hit_words"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    hit_cols = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return probed.join(hits.hint("shuffle_hash"), "key", "left").select(
        "key.doc_id", "n_words", *hit_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a match, preserving all columns."""
    _, matches, _ = _find_window_matches(docs, benchmark, config)
    return exclude_documents(docs, matches.select("key").distinct())


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return three materialized DataFrames: documents with word counts, window matches, and benchmark windows."""
    windows_col = map_text_batches(
        lambda batch: _build_windows(batch.bare_words(), config),
        readable_text(),
        _WINDOWS_SCHEMA,
    )
    windows = materialize_to_parquet(
        benchmark.select(F.col("item_id").cast("string"), F.inline(windows_col)),
        "benchmark-windows",
    )
    distinct_widths = windows.select(
        F.least("size", F.lit(config.shingle_words))
    ).distinct()
    widths = sorted(width for (width,) in distinct_widths.collect())

    texts = select_keyed_texts(docs)
    prefixes = _select_prefix_shingles(windows, texts, widths, config)
    filter_bc = docs.sparkSession.sparkContext.broadcast(ShingleFilter.of(prefixes))
    probes = map_text_batches(
        lambda batch: _build_probes(
            batch.bare_words(), filter_bc.value, widths, config
        ),
        F.col("text"),
        _PROBES_SCHEMA,
    )
    probed = checkpoint(
        texts.select("key", probes.alias("found")).select("key", "found.*")
    )

    joined = probed.select("key", "n_words", F.inline("probes")).join(
        prefixes, "shingle"
    )
    start = F.col("position") - F.col("offset")
    size = F.col("size")
    candidates = joined.filter(size <= F.col("n_words")).filter(
        start.between(0, F.col("n_words") - size)
    )
    matches = candidates.filter(
        _count_aligned_shingles() >= config.needed(F.col("n_shingles"))
    )
    return (
        probed,
        checkpoint(matches.select("key", "phrase", start.alias("start"), "size")),
        windows,
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int], config: OverlapConfig
) -> DataFrame:
    """Select each distinct window's least frequent shingles in the corpus, up to the required prefix length."""
    distinct_windows = windows.dropDuplicates(["phrase"]).withColumn(
        "n_shingles", F.size("shingles")
    )
    exploded = F.posexplode("shingles").alias("offset", "shingle")
    window_shingles = checkpoint(
        distinct_windows.select("phrase", "size", "n_shingles", exploded)
    )
    filter_bc = texts.sparkSession.sparkContext.broadcast(
        ShingleFilter.of(window_shingles)
    )

    def extract_shingles(batch: Texts) -> pa.Array:
        words = batch.bare_words()
        starts, _, shingles = _filter_shingles(words, filter_bc.value, widths)
        return arrays.as_lists(shingles, np.searchsorted(starts, words.bounds))

    occurrences = texts.select(
        F.explode(
            map_text_batches(extract_shingles, F.col("text"), "array<long>")
        ).alias("shingle")
    )
    counts = occurrences.groupBy("shingle").count()
    rank = F.row_number().over(
        Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "shingle", "offset"
        )
    )
    ranked = window_shingles.join(checkpoint(counts), "shingle", "left").withColumn(
        "rarity", rank
    )
    prefixes = ranked.filter(
        F.col("rarity") <= F.col("n_shingles") - config.needed(F.col("n_shingles")) + 1
    )
    return materialize_to_parquet(
        prefixes.drop("count", "rarity"), "benchmark-prefixes"
    )


def _count_aligned_shingles() -> Column:
    """Count the window's shingles that match the document word for word at the corresponding position."""
    width = F.col("size") - F.col("n_shingles") + 1
    start = F.col("lead") - F.col("offset")
    doc_words = F.slice(
        F.split("context", " "), F.greatest(start, F.lit(0)) + 1, F.col("size")
    )
    word_matches = F.zip_with(
        F.split("phrase", " "),
        doc_words,
        lambda expected, word: expected.eqNullSafe(word) & (start >= 0),
    )
    positions = F.sequence(F.lit(1), F.col("n_shingles"))
    aligned = F.transform(
        F.array(word_matches),
        lambda mask: F.filter(
            positions, lambda pos: F.array_min(F.slice(mask, pos, width))
        ),
    )
    return F.size(aligned[0])


def _build_windows(words: Words, config: OverlapConfig) -> pa.Array:
    starts = np.flatnonzero(
        (words.remaining >= config.window_words) | (words.places == 0)
    )
    sizes = np.minimum(words.remaining[starts], config.window_words)
    widths = np.minimum(sizes, config.shingle_words)
    bounds = arrays.sizes_to_bounds(sizes - widths + 1)
    window_ids = arrays.owners(bounds)
    hashes_by_width = np.array(
        [words.shingles(width) for width in range(1, config.shingle_words + 1)]
    ).view(np.int64)
    shingles = arrays.as_lists(
        hashes_by_width[
            widths[window_ids] - 1, starts[window_ids] + arrays.places(bounds)
        ],
        bounds,
    )
    windows = arrays.as_structs(
        phrase=words.phrases(starts, sizes), size=sizes, shingles=shingles
    )
    return arrays.as_lists(windows, np.searchsorted(starts, words.bounds))


def _filter_shingles(
    words: Words, shingle_filter: ShingleFilter, widths: list[int]
) -> np.ndarray:
    """Return the shingles that pass the filter as three rows (start word index, width, hash), sorted by start."""

    def filter_each_width() -> Iterator[np.ndarray]:
        yield np.zeros((3, 0), np.int64)
        for width in widths:
            shingles = words.shingles(width).view(np.int64)
            starts = np.flatnonzero(
                shingle_filter.passes(shingles) & (words.remaining >= width)
            )
            yield np.array([starts, np.full(len(starts), width), shingles[starts]])

    candidates = np.hstack(list(filter_each_width()))
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _build_probes(
    words: Words,
    shingle_filter: ShingleFilter,
    widths: list[int],
    config: OverlapConfig,
) -> pa.Array:
    """Build a probe for each candidate prefix shingle, with enough context to verify any window containing it."""
    starts, width, shingles = _filter_shingles(words, shingle_filter, widths)
    radius = np.where(width < config.shingle_words, 0, config.window_words - width)
    n_preceding = np.minimum(words.places[starts], radius)
    context = words.phrases(
        starts - n_preceding,
        n_preceding + np.minimum(words.remaining[starts], width + radius),
    )
    probes = arrays.as_structs(
        shingle=shingles,
        position=words.places[starts],
        lead=n_preceding,
        context=context,
    )
    return arrays.as_structs(
        n_words=np.diff(words.bounds),
        probes=arrays.as_lists(probes, np.searchsorted(starts, words.bounds)),
    )
