"""Cluster near-duplicates using ProbMinHash signatures, LSH banding, exact verification and connected components.

1. Exact duplicates are collapsed into one text before any comparison.
2. Texts with the same signature band share a bucket. Each bucket picks its best-connected member as leader, and all
   buckets with the same leader form a *candidate group*. Every candidate pair therefore shares a group without being
   enumerated, and each text is shuffled once per leader instead of once per band.
3. Each group is split into blocks of bounded size, and each block is verified together with the leader. Tasks emit at
   most one edge per text, and connected components merge the edges into clusters. This resolves every small group,
   and handles very large clusters of true near-duplicates in linear time.
4. In a multi-block group, a text outside the group's largest cluster may still match a text in another block. Texts
   with too much weight on unique shingles cannot match and are pruned. The rest are compared with every block in
   their group, and the resulting edges merge clusters further.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm import arrays
from cardiolake.llm.components import connected_components
from cardiolake.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    prepare_lookup,
    exclude_documents,
)
from cardiolake.llm.probminhash import TOLERANCE, Bags
from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts
from cardiolake.sources.scratch import checkpoint


@dataclass(frozen=True)
class MatchConfig:
    """Near-duplicate matching parameters, and limits on the average number of texts and bytes per block.

    With the defaults, a pair exactly at the threshold shares no band with a probability of 3 in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 5
    block_texts: int = 1_000
    block_bytes: int = 3_000_000


def cluster_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id), ``kept`` and ``n_rows`` for each document.

    Two texts share an edge if they are identical or their weighted shingle similarity meets the threshold. Each
    connected component is a cluster. Exactly one document per cluster is ``kept``: the one with the lowest id (nulls
    last), with ties broken by the lowest digest. Rows with the same id and text are one document, counted in ``n_rows``.

    Null and empty texts are duplicates of each other; any other text without words matches only its exact duplicates.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, matching).select(
        "key.doc_id", F.col("root.doc_id").alias("class_id"), "kept", "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one full row for each cluster's kept document. If it has several rows, the lowest row hash is chosen."""
    clusters = _assign_clusters(docs, matching)
    unique_docs = exclude_documents(
        docs, clusters.filter(~F.col("kept") | (F.col("n_rows") > 1))
    )
    duplicate_keys = prepare_lookup(
        clusters.filter(F.col("kept") & (F.col("n_rows") > 1)).select("key")
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    min_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return unique_docs.union(
        select_keyed_rows(docs)
        .join(duplicate_keys, "key")
        .groupBy("key")
        .agg(min_row)
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``key``, ``n_rows``, ``root`` (the cluster's minimum key) and ``kept`` for each document."""
    keyed_texts = select_keyed_texts(docs)
    sketches = checkpoint(
        keyed_texts.select(
            "key", _lsh_band_hashes(F.col("text"), matching).alias("bands")
        )
    )
    by_digest = sketches.groupBy(F.col("key.digest").alias("digest"))
    texts = by_digest.agg(
        F.min("key").alias("key"),
        F.count("*").alias("rows"),
        F.first("bands").alias("bands"),
    )
    texts = checkpoint(texts)

    candidates = checkpoint(
        keyed_texts.join(
            prepare_lookup(_build_candidate_groups(texts)), "key"
        ).dropDuplicates(["leader", "key"])
    )
    duplicates = texts.join(
        prepare_lookup(_find_cluster_roots(candidates, matching)), "key", "left"
    ).filter("root is not null or rows > 1")
    text_roots = prepare_lookup(
        duplicates.select("digest", F.coalesce("root", "key").alias("root"))
    )
    members = sketches.select("key", "key.digest").join(text_roots, "digest", "left")
    documents = members.groupBy("key", F.coalesce("root", "key").alias("root")).agg(
        F.count("*").alias("n_rows")
    )
    return checkpoint(documents.withColumn("kept", F.col("key") == F.col("root")))


def _lsh_band_hashes(text: Column, matching: MatchConfig) -> Column:
    """Hash each signature band together with its band index. Texts without words get an empty array."""

    def hash_bands(texts: Texts) -> pa.Array:
        bags = Bags.of(texts, matching.shingle_words)
        has_words = np.diff(bags.bounds) > 0
        n_slots = matching.bands * matching.band_slots
        slot_hashes = arrays.mix64(
            bags.signatures(n_slots)[has_words]
            + np.arange(n_slots, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        band_hashes = slot_hashes.reshape(-1, matching.band_slots).sum(axis=1)
        return arrays.as_lists(
            band_hashes.view(np.int64),
            arrays.sizes_to_bounds(has_words * matching.bands),
        )

    return map_text_batches(hash_bands, text, "array<long>")


def _build_candidate_groups(texts: DataFrame) -> DataFrame:
    """Return ``leader`` and ``key`` for each member of each candidate group, including the leader itself."""
    text_bands = texts.select("key", F.explode("bands").alias("band"))
    shared_bands = checkpoint(
        text_bands.groupBy("band").count().filter(F.col("count") > 1)
    )
    connectivity = F.sum("count").over(Window.partitionBy("key"))
    members = checkpoint(
        text_bands.join(shared_bands.hint("shuffle_hash"), "band").select(
            "band", "key", connectivity.alias("reach")
        )
    )
    leaders = members.groupBy("band").agg(
        F.max(F.struct("reach", "key"))["key"].alias("leader")
    )
    return (
        members.join(checkpoint(leaders).hint("shuffle_hash"), "band")
        .select("leader", "key")
        .distinct()
    )


def _find_cluster_roots(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``key`` and ``root`` for each text connected to a lower key, given rows of (leader, key, text)."""
    large_groups = prepare_lookup(
        candidates.groupBy("leader")
        .agg(_count_blocks(F.lit(True), matching).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    is_leader = F.col("key") == F.col("leader")
    block_ids = F.when(is_leader, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_block_id(n_blocks))
    )
    edges = _verify(
        candidates.join(large_groups, "leader", "left").withColumn(
            "tile", F.explode(block_ids)
        ),
        matching,
    )
    roots = connected_components(edges).toDF("key", "root")
    if large_groups.isEmpty():
        return roots
    unresolved = _filter_multi_cluster_groups(
        candidates.filter(~is_leader).join(large_groups, "leader", "left_semi"), roots
    )
    edges = _verify(
        _build_block_pairs(_prune_unmatchable_texts(unresolved, matching), matching),
        matching,
    )
    return (
        roots
        if edges.isEmpty()
        else connected_components(edges.union(roots)).toDF("key", "root")
    )


def _filter_multi_cluster_groups(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep groups with multiple clusters. ``seat`` is a unique row id; ``settled`` flags each group's largest cluster."""
    clustered = checkpoint(
        candidates.join(prepare_lookup(roots), "key", "left").withColumn(
            "seat", F.monotonically_increasing_id()
        )
    )
    root = F.coalesce("root", "key")
    cluster_sizes = (
        clustered.groupBy("leader", root.alias("root")).count().groupBy("leader")
    )
    group_stats = cluster_sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.count("*").alias("classes"),
    )
    multi_cluster = clustered.join(
        prepare_lookup(group_stats.filter("classes > 1")), "leader"
    )
    return multi_cluster.select(
        "seat", "leader", "key", "text", (root == F.col("main")).alias("settled")
    )


def _prune_unmatchable_texts(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Drop texts that cannot match any other in their group. Shared shingle weight is an upper bound on similarity."""

    def compute_weighted_shingles(texts: Texts) -> pa.Array:
        bags = Bags.of(texts, matching.shingle_words)
        return arrays.as_lists(
            arrays.as_structs(shingle=bags.shingles.view(np.int64), mass=bags.masses),
            bags.bounds,
        )

    bag = map_text_batches(
        compute_weighted_shingles,
        F.col("text"),
        "array<struct<shingle: long, mass: double>>",
    )
    shingles = candidates.select(
        "seat", F.xxhash64("leader").alias("circle"), F.inline(bag)
    )
    shingle_counts = shingles.groupBy(F.xxhash64("circle", "shingle")).agg(
        F.count("*").alias("holders"),
        F.min("seat").alias("seat"),
        F.min("mass").alias("mass"),
    )
    unshared_weights = (
        shingle_counts.filter("holders = 1")
        .groupBy("seat")
        .agg(F.sum("mass").alias("mass"))
    )
    unmatchable = unshared_weights.filter(
        F.col("mass") > 1 - matching.threshold + TOLERANCE
    )
    return checkpoint(candidates.join(unmatchable, "seat", "left_anti"))


def _build_block_pairs(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Pair up the blocks in each group, skipping pairs of ``settled`` blocks because they are already connected."""
    block_counts = candidates.groupBy("leader").agg(
        _count_blocks(~F.col("settled"), matching).alias("open"),
        _count_blocks(F.col("settled"), matching).alias("closed"),
    )
    block_id = F.when(
        F.col("settled"), F.col("open") + _block_id(F.col("closed"))
    ).otherwise(_block_id(F.col("open")))
    partner_ids = F.sequence(
        F.lit(0),
        F.col("open") + F.when(F.col("settled"), 0).otherwise(F.col("closed")) - 1,
    )
    paired = candidates.join(
        prepare_lookup(block_counts.filter("open > 0")), "leader"
    ).withColumn("partner", F.explode(partner_ids))
    return paired.withColumn("tile", F.array_sort(F.array(block_id, "partner")))


def _count_blocks(condition: Column, matching: MatchConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the texts matching ``condition``."""
    block_fraction = F.greatest(
        F.octet_length("text") / matching.block_bytes, F.lit(1 / matching.block_texts)
    )
    return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0)))


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("key"), n_blocks)


def _verify(tiles: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return checkpointed edges from each text (``one``) to the lowest key connected to it in its tile (``other``)."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        roots = Bags.of(
            Texts.of(tile["text"].combine_chunks()), matching.shingle_words
        ).groups(matching.threshold)
        return pa.table({"one": tile["key"], "other": tile["key"].take(roots)}).filter(
            roots != np.arange(len(tile))
        )

    edge_schema = tiles.select(
        F.col("key").alias("one"), F.col("key").alias("other")
    ).schema
    return checkpoint(
        tiles.select("leader", "tile", "key", "text")
        .groupBy("leader", "tile")
        .applyInArrow(find_edges, edge_schema)
    )
