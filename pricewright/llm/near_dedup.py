"""Near-duplicate detection using BagMinHash, LSH banding and exact multiset overlap.

1. Documents with identical shingle bags are deduplicated to a single representative.
2. Documents whose signatures match in a band share a bucket. Each bucket's most central document
   is its leader, and buckets with the same leader form one group, so a text is shuffled once per
   group instead of once per band.
3. Each group is split into blocks of bounded size, with the leader replicated to each. A task
   computes exact similarities within a block and emits only the edges needed to connect matches.
4. This resolves all single-block groups, and larger groups whose documents all match their leader.
   In the other groups, a document is pruned if too few shingles of its connected component occur
   in other components. The remaining documents are compared one block pair (tile) at a time.

No candidate match is missed. Only the last step can scale superlinearly, and only for documents
that share most of their shingles with other components but do not match their leader.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    slice_batches,
)
from pricewright.llm.bag_minhash import (
    band_keys,
    build_shingle_bags,
    compute_signatures,
)
from pricewright.llm.components import connected_components
from pricewright.llm.frames import (
    row_fingerprint,
    pack_with_fingerprint,
    broadcast_if_small,
    text_or_empty,
)
from pricewright.operators.keyed import join_lookup
from pricewright.session import Scratch, materialize

_MATRIX_CELLS = 1 << 22
_EDGES_PER_BATCH = 10_000
_EPSILON = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and blocking settings for near-duplicate detection.

    Similarity is the weighted Jaccard index over bags of ``shingle_words``-word shingles, after
    lowercasing and splitting on whitespace. A pair with similarity s shares no band with probability
    ``(1 - s ** band_rows) ** bands``: by default 1 in 20,000 at 0.8, and 1 in 2 million at 0.85.
    A block is limited to roughly ``block_documents`` documents or ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    seed: int = 0
    block_documents: int = 128
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``cluster_id``, ``cluster_size`` and ``kept``.

    A cluster is a connected component of near duplicates, identified by its minimum id. Exactly one
    row per cluster is ``kept``: the row with that id, or one of them if the id is duplicated. Null
    ids sort last. Null and blank texts form one cluster. A text shorter than a shingle only matches
    texts with the same words, and long texts are compared in full. Empty input produces empty
    output, and other columns are ignored.
    """
    clusters = _cluster_documents(docs, similarity, id_column, text_column)
    return clusters.select(
        col("id").alias(id_column), "cluster_id", "cluster_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as ``kept``, with all of their columns."""
    duplicates = _cluster_documents(docs, similarity, id_column, text_column).filter(
        "NOT kept"
    )
    rows = pack_with_fingerprint(docs, id_column, text_column)
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("address")), "address", "anti"
    )
    shared_fingerprints = duplicates.filter("repeats_kept").select("address")
    if not shared_fingerprints.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(shared_fingerprints, "address", "semi").dropDuplicates(
                ["address"]
            )
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        col(id_column).alias("id"),
        row_fingerprint(id_column, text_column),
        text_or_empty(text_column).alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, similarity))
        exact_edges = scratch.keep(_link_identical_bags(sketches))
        distinct_sketches = sketches.join(
            broadcast_if_small(exact_edges.select("node")), "node", "anti"
        )
        assignments = scratch.keep(
            _assign_blocks(distinct_sketches, similarity, scratch)
        )

        candidate_keys = scratch.keep(
            sketches.join(assignments, "node", "semi").select("node", "address")
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidate_keys), "address"
        ).select("node", "text")
        candidates = scratch.keep(candidate_texts.dropDuplicates(["node"]))

        edges = _verify_candidates(
            _blocks_with_leaders(assignments), candidates, similarity, scratch
        )
        multi_block_groups = assignments.filter("blocks > 1")
        if not multi_block_groups.isEmpty():
            edges = connected_components(edges, scratch)
            tiles = _pair_remaining_blocks(
                multi_block_groups, edges, candidates, similarity, scratch
            )
            edges = edges.unionByName(
                _verify_candidates(tiles, candidates, similarity, scratch)
            )
        components = connected_components(edges.unionByName(exact_edges), scratch)
        return materialize(_with_representatives(sketches, components))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = build_shingle_bags(batch["text"], similarity.shingle_words)
            signatures = compute_signatures(
                bags, similarity.bands * similarity.band_rows, similarity.seed
            )
            non_empty = bags.sizes > 0
            keys = (
                band_keys(signatures, similarity.bands)[non_empty]
                .ravel()
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "address": batch["address"],
                    "size": bags.sizes,
                    "digest_high": bags.digests(1).view(np.int64),
                    "digest_low": bags.digests(2).view(np.int64),
                    "bands": to_list_array(
                        keys, lengths_to_offsets(non_empty * similarity.bands)
                    ),
                }
            )

    sketch_schema = (
        "size bigint, digest_high bigint, digest_low bigint, bands array<bigint>"
    )
    sketches = texts.mapInArrow(
        sketch_batches, f"{texts.drop('text').schema.toDDL()}, {sketch_schema}"
    )
    return sketches.withColumn("node", monotonically_increasing_id())


def _link_identical_bags(sketches: DataFrame) -> DataFrame:
    """Link each duplicate ``node`` to its ``root``, the lowest node with an identical bag."""
    digest_columns = ["digest_high", "digest_low"]
    roots = sketches.groupBy(*digest_columns).agg(
        F.min("node").alias("root"), count("*").alias("rows")
    )
    duplicates = join_lookup(
        sketches, roots.filter("rows > 1"), digest_columns, "inner"
    )
    return duplicates.filter("node != root").select("node", "root")


def _assign_blocks(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Assign each ``node`` that shares a bucket to a ``block`` in its ``leader``'s group."""
    entries = sketches.select("node", "size", explode("bands").alias("bucket"))
    shared_buckets = scratch.keep(entries.groupBy("bucket").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = entries.join(broadcast_if_small(shared_buckets), "bucket").withColumn(
        "company", centrality
    )
    members = scratch.keep(members)

    leader = max_by("node", struct("company", -col("node"))).alias("leader")
    with_leaders = join_lookup(
        members, members.groupBy("bucket").agg(leader), ["bucket"]
    )
    assignments = scratch.keep(with_leaders.select("leader", "node", "size").distinct())
    groups = assignments.groupBy("leader").agg(
        _blocks_needed(similarity, lit(True)).alias("blocks")
    )
    return join_lookup(assignments, groups, ["leader"]).withColumn(
        "block", _hash_to_block(col("blocks"))
    )


def _blocks_needed(similarity: SimilarityConfig, condition: Column) -> Column:
    by_documents = count_if(condition) / similarity.block_documents
    by_shingles = F.sum(when(condition, col("size"))) / similarity.block_shingles
    return least(ceil(greatest(by_documents, by_shingles)), count_if(condition))


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _blocks_with_leaders(assignments: DataFrame) -> DataFrame:
    tiles = assignments.selectExpr("leader", "block", "block AS other", "node")
    followers = tiles.filter("node != leader")
    leaders = followers.withColumn("node", col("leader")).distinct()
    return followers.unionByName(leaders)


def _pair_remaining_blocks(
    multi_block_groups: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Build block pairs for documents that could still connect two components in their group."""
    labeled = multi_block_groups.join(components, "node", "left").selectExpr(
        "leader", "node", "size", "coalesce(root, node) AS root"
    )
    unresolved = scratch.keep(
        _filter_multi_component_groups(labeled, F.min("size").alias("least_size"))
    )
    labels = scratch.keep(unresolved.select("node", "root").distinct())
    shared_counts = _count_cross_component_shingles(
        candidates.join(broadcast_if_small(labels), "node"), similarity
    )

    # Jaccard similarity t requires an overlap of at least t / (1 + t) times the sum of both sizes.
    t = similarity.threshold
    min_overlap = t / (1 + t) * (col("size") + greatest("least_size", t * col("size")))
    eligible = join_lookup(unresolved, shared_counts, ["root"]).filter(
        col("crossing") >= min_overlap - _EPSILON
    )
    eligible = scratch.keep(eligible.select("leader", "node", "size", "root"))

    # The core, a group's largest component, is already connected, so skip pairs of core blocks.
    largest_component = max_by("root", struct("count", "root")).alias("core")
    cores = (
        eligible.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(largest_component)
    )
    in_core = col("root") == col("core")
    members = _filter_multi_component_groups(
        join_lookup(eligible, cores, ["leader"]),
        _blocks_needed(similarity, ~in_core).alias("outer"),
        _blocks_needed(similarity, in_core).alias("inner"),
    )
    non_core_blocks = col("outer")
    core_blocks = col("inner")
    block_id = when(in_core, non_core_blocks + _hash_to_block(core_blocks)).otherwise(
        _hash_to_block(non_core_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
    )
    pairs = members.select(
        "leader", "node", block_id.alias("own"), explode(paired_blocks).alias("met")
    )
    return pairs.selectExpr(
        "leader", "least(own, met) block", "greatest(own, met) other", "node"
    )


def _filter_multi_component_groups(
    members: DataFrame, *aggregates: Column
) -> DataFrame:
    """Filter to groups with multiple components, and add the per-group ``aggregates``."""
    is_multi_component = (F.min("root") != F.max("root")).alias("divided")
    groups = (
        members.groupBy("leader")
        .agg(is_multi_component, *aggregates)
        .filter("divided")
        .drop("divided")
    )
    return join_lookup(members, groups, ["leader"], "inner")


def _count_cross_component_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each component ``root``, count its shingles that also occur in another component."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_bags(
                batch["text"], similarity.shingle_words
            ).as_sets()
            shingles = to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.offsets
            )
            yield pa.record_batch({"root": batch["root"], "shingles": shingles})

    component_shingles = (
        texts.repartition("node")
        .mapInArrow(extract_shingles, "root bigint, shingles array<bigint>")
        .select("root", explode("shingles").alias("shingle"))
        .distinct()
    )
    frequencies = component_shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), count("*").alias("owners")
    )
    exclusive_shingles = frequencies.filter("owners = 1").select(
        "root", lit(-1).alias("shingles")
    )
    all_shingles = component_shingles.select("root", lit(1).alias("shingles"))
    return (
        all_shingles.union(exclusive_shingles)
        .groupBy("root")
        .agg(F.sum("shingles").alias("crossing"))
    )


def _verify_candidates(
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Partition the texts by tile, and link each matching ``node`` to a ``root`` in its tile."""
    tile_columns = ["leader", "block", "other"]
    return (
        candidates.join(broadcast_if_small(scratch.keep(assignments)), "node")
        .repartition(*tile_columns)
        .sortWithinPartitions(*tile_columns, col("node") != col("leader"), "node")
        .mapInArrow(partial(_link_tiles, similarity), "node bigint, root bigint")
    )


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_bags(
                batch["text"], similarity.shingle_words
            ).as_sets()
            tile_keys = zip(
                *(batch[name].to_pylist() for name in ("leader", "block", "other"))
            )
            yield from zip(
                tile_keys,
                batch["node"].to_pylist(),
                map(shingle_sets.of, range(batch.num_rows)),
            )

    schema = pa.schema({"node": pa.int64(), "root": pa.int64()})
    edges = []
    for _, tile_rows in groupby(iter_rows(), itemgetter(0)):
        _, nodes, shingle_sets = zip(*tile_rows)
        labels = _label_components(
            _build_adjacency_matrix(shingle_sets, similarity.threshold)
        )
        edges += [
            {"node": nodes[i], "root": nodes[root]}
            for i, root in enumerate(labels)
            if i != root
        ]
        if len(edges) >= _EDGES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(edges, schema)
            edges = []
    yield pa.RecordBatch.from_pylist(edges, schema)


def _build_adjacency_matrix(
    shingle_sets: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity meets the threshold."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    elements = np.concatenate(shingle_sets)
    order = np.argsort(elements)
    frequencies = np.diff(run_offsets(elements[order]))
    rows = lengths_to_segment_ids(sizes)[order][np.repeat(frequencies > 1, frequencies)]
    columns = lengths_to_segment_ids(frequencies[frequencies > 1])

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)))
    width = max(_MATRIX_CELLS // len(shingle_sets), 1)
    for start, end in pairwise(run_offsets(columns // width)):
        matrix = np.zeros((len(shingle_sets), columns[end - 1] % width + 1), np.float32)
        matrix[rows[start:end], columns[start:end] % width] = 1
        overlaps += matrix @ matrix.T
    return overlaps >= threshold * (sizes[:, None] + sizes - overlaps) - _EPSILON


def _label_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if np.array_equal(min_labels, labels):
            return labels.tolist()
        labels = min_labels[min_labels]


def _with_representatives(sketches: DataFrame, components: DataFrame) -> DataFrame:
    labeled = sketches.join(components, "node", "left").selectExpr(
        "id", "address", "node", "coalesce(root, node) AS root"
    )
    representative = F.min(
        struct(isnull("id").alias("unnamed"), "id", "address", "node")
    )
    clusters = labeled.groupBy("root").agg(
        representative.alias("keeper"), count("*").alias("cluster_size")
    )
    return join_lookup(labeled, clusters, ["root"]).selectExpr(
        "id",
        "address",
        "keeper.id AS cluster_id",
        "cluster_size",
        "node = keeper.node AS kept",
        "address = keeper.address AS repeats_kept",
    )
