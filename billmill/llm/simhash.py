"""Near-duplicate detection with SimHash (Charikar, 2002), using BK-trees to index the fingerprints.

Fingerprints within Hamming distance r match on all but at most r of their bit blocks. The distinct
fingerprints are sharded once per combination of matching blocks, so every near-duplicate pair shares a
shard. Each shard is indexed by BK-trees of bounded size, and each tree is joined to its shard's probes.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from billmill.llm.bk_tree import BKTree
from billmill.llm.rows import row_key, replicate_rows
from billmill.operators.graphs import find_connected_components
from billmill.operators.joins import join_lookup
from billmill.operators.partitions import repartition_by_keys
from billmill.session import WHOLE_FILE_SETTINGS, default_settings
from billmill.workspace import (
    materialize,
    materialize_with_metrics,
    ship_code_to_executors,
)

HASH_SEED = 42

# Broadcast the trees up to 4 MB in total (16 bytes per node). Above that, use a sort-merge join.
BROADCAST_NODES = 250_000

# Reshard any shard that needs more than MAX_PARTS parts, provided that takes at most MAX_MASKS masks.
MAX_PARTS = 8
MAX_MASKS = 1024

_SHINGLES_PER_STEP = 50_000
_PROBES_PER_STEP = 512


def simhash(shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(fingerprints, pa.int64())

    ship_code_to_executors()
    return arrow_udf(compute_fingerprints, "bigint")("text")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_STEP].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``leader`` and ``row_key`` for each row of ``docs``.

    A group is a connected component of the graph linking fingerprints within ``max_distance`` bits.
    ``component_id`` is its smallest ``doc_id`` and ``leader`` its smallest fingerprint. The search is
    exact; ``tree_size`` only affects performance.

    Null and blank texts share fingerprint 0 and so form one group. Duplicate rows are preserved.
    A row with a null id still links other rows, and a group with only null ids has a null ``component_id``.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 31"
        )
    hashed_docs = docs.select(
        "doc_id",
        simhash(shingle_words).alias("fingerprint"),
        row_key("text").alias("row_key"),
    )
    hashed_docs = materialize(hashed_docs, "fingerprints")
    distinct_fingerprints, metrics = materialize_with_metrics(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
        count=F.count("*"),
    )
    edges = build_hamming_edges(
        distinct_fingerprints, metrics["count"], max_distance, tree_size
    )
    leaders = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = join_lookup(distinct_fingerprints, leaders, ["fingerprint"], "left")
    members = members.withColumn("leader", coalesce("leader", "fingerprint"))
    components = join_lookup(
        members,
        members.groupBy("leader").agg(F.min("first_id").alias("component_id")),
        ["leader"],
    )
    grouped = join_lookup(hashed_docs, components, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id", "leader", "row_key")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, with all its columns.

    Ties, including groups with only null ids, are broken by a hash of the text.
    """
    groups = materialize(find_near_duplicate_groups(docs, **options), "groups")
    candidates = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    representatives = candidates.groupBy("leader").agg(
        F.min("row_key").alias("row_key"), lit(1).alias("copies")
    )
    return replicate_rows(docs, row_key("text"), groups, representatives)


def build_hamming_edges(
    fingerprints: DataFrame, count: int, radius: int, tree_size: int
) -> DataFrame:
    """Build ``node``-``other`` edges over ``count`` distinct fingerprints.

    The edges give the same connected components as linking every pair within Hamming distance ``radius``.
    """
    trees = _build_bk_trees(_shard_fingerprints(fingerprints, count, radius, tree_size))
    trees, metrics = materialize_with_metrics(
        trees, "trees", nodes=F.sum(size("values"))
    )
    probes = trees.select(
        "shard", col("part").alias("probe_part"), col("values").alias("probes")
    )
    # Distance is symmetric, so each part of an oversized shard only probes its own tree and the earlier ones.
    queries = repartition_by_keys(
        probes.withColumn("part", explode(sequence(lit(0), "probe_part"))),
        "shard",
        "part",
    )
    hinted_trees = (
        broadcast(trees)
        if (metrics["nodes"] or 0) <= BROADCAST_NODES
        else trees.hint("merge")
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, values, edges in zip(
                batch["probes"], batch["values"], batch["edges"]
            ):
                tree = BKTree(
                    values.values.to_numpy().view(np.uint64), edges.values.to_numpy()
                )
                yield _find_spanning_edges(
                    tree, probes.values.to_numpy().view(np.uint64), radius
                )

    # Each row holds an entire tree, so read in small batches.
    with default_settings(trees.sparkSession, WHOLE_FILE_SETTINGS):
        spanning_edges = queries.join(hinted_trees, ["shard", "part"]).mapInArrow(
            search_trees, "node bigint, other bigint"
        )
        return materialize(spanning_edges, "links")


def _shard_fingerprints(
    fingerprints: DataFrame, count: int, radius: int, tree_size: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``shard`` it belongs to, with its ``part`` within that shard.

    A typical shard fills half a tree, and an oversized one is hash-partitioned into parts. All parts of a
    shard must be compared pairwise, so a heavily skewed shard is instead resharded on its unmasked bits.
    """
    pending, masks, assignments = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        {0},
        [],
    )
    while True:
        shards = max(math.ceil(2 * count / tree_size), 1)
        mask_pairs = [
            (mask, child)
            for mask in masks
            for child in _extend_masks(mask, radius, shards)
        ]
        masks = {child for _, child in mask_pairs}
        mask_lookup = pending.sparkSession.createDataFrame(
            pa.table(list(zip(*mask_pairs)), names=["mask", "longer"])
        )
        members = pending.join(broadcast(mask_lookup), "mask").selectExpr(
            "fingerprint", "longer AS mask"
        )
        members = members.withColumn(
            "shard",
            expr(f"xxhash64(mask, pmod(xxhash64(fingerprint & mask), {shards}))"),
        )

        can_reshard = (
            len(masks) * (radius + 1) <= MAX_MASKS
            and min(map(len, map(_unmasked_bits, masks))) > radius
        )
        should_reshard = lit(can_reshard) & (col("count") > MAX_PARTS * tree_size)
        oversized = members.groupBy("shard").count().filter(col("count") > tree_size)
        oversized, metrics = materialize_with_metrics(
            oversized, "crowded", left=F.sum(when(should_reshard, col("count")))
        )
        members = join_lookup(members, oversized, ["shard"], "left").fillna(
            {"count": 1}
        )
        part = pmod(xxhash64("fingerprint", "shard"), ceil(col("count") / tree_size))
        assignments.append(
            members.filter(~should_reshard).select(
                "shard", part.alias("part"), "fingerprint"
            )
        )
        if not (count := metrics["left"]):
            return reduce(DataFrame.union, assignments)
        pending = materialize(
            members.filter(should_reshard).select("fingerprint", "mask"), "overcrowded"
        )


def _unmasked_bits(mask: int) -> list[int]:
    """Return the bits not set in ``mask``, as signed 64-bit integers."""
    return [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if not mask & bit
    ]


def _extend_masks(mask: int, radius: int, shards: int) -> list[int]:
    """Extend ``mask`` so that two fingerprints within ``radius`` that match on it also match on some extension.

    More blocks give more masks with more bits each. Use the fewest blocks that can distinguish the shards.
    """
    bits, num_blocks = _unmasked_bits(mask), radius + 1
    while 64 - len(bits) * radius / num_blocks < min(shards.bit_length(), 32):
        if math.comb(num_blocks + 1, radius) > MAX_MASKS:
            break
        num_blocks += 1
    block_masks = [sum(bits[block::num_blocks]) for block in range(num_blocks)]
    return [
        mask + sum(selected)
        for selected in combinations(block_masks, num_blocks - radius)
    ]


def _build_bk_trees(members: DataFrame) -> DataFrame:
    """Build one BK-tree per ``shard`` and ``part``, stored as a row with ``values`` and ``edges``."""

    def build_tree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        # Sorted input would make a deep tree. A seeded permutation keeps it shallow and deterministic across retries.
        values = np.random.default_rng(0).permutation(
            np.unique(group["fingerprint"].to_numpy())
        )
        tree = BKTree.build(values.view(np.uint64))
        row = {
            "shard": key[0],
            "part": key[1],
            "values": tree.values.view(np.int64),
            "edges": tree.edges,
        }
        return pa.table({name: pa.array([value]) for name, value in row.items()})

    ship_code_to_executors()
    schema = "shard bigint, part bigint, values array<bigint>, edges array<bigint>"
    return members.groupBy("shard", "part").applyInArrow(build_tree, schema)


def _find_spanning_edges(
    tree: BKTree, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Probe the tree and reduce the matches to one edge from each non-root fingerprint to its component's root."""
    members, member_indices = np.unique(
        np.concatenate([probes, tree.values]).view(np.int64), return_inverse=True
    )
    roots = np.arange(len(members))
    for offset in range(0, len(probes), _PROBES_PER_STEP):
        for probe, node in tree.search(
            probes[offset : offset + _PROBES_PER_STEP], radius
        ):
            _union_components(
                roots,
                member_indices[offset + probe],
                member_indices[len(probes) + node],
            )
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return pa.record_batch(
        {"node": members[non_roots], "other": members[roots[non_roots]]}
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each ``left``-``right`` pair in place.

    Invariant: ``roots`` maps every member to the smallest member of its component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
