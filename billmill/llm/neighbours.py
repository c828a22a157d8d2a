"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Vectors are hash-partitioned into blocks of bounded size. Each task indexes the codes of one vector block and,
for each query in one query block, retrieves all codes within a Hamming radius, reranks them by exact cosine
similarity and emits the top k. The radius is the smallest that reached the target recall on sampled queries.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from billmill.llm.multi_index import CODE_BITS, MultiIndex, Quantiser
from billmill.llm.rows import seeded_sample
from billmill.operators.partitions import repartition_by_keys
from billmill.workspace import (
    materialize,
    materialize_with_metrics,
    ship_code_to_executors,
)

# Approximate maximum number of coordinates in a vector or query block: 16 MB in double precision.
BLOCK_COORDINATES = 2_000_000

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, differing_bits int"


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors (``vec_id``, ``embedding``, ``code``) with their count, dimensionality and search settings."""

    vectors: DataFrame
    count: int
    dimensions: int
    quantiser: Quantiser
    radius: int
    block_rows: int


def build_index(
    vectors: DataFrame,
    recall: float = 0.98,
    k: int = 5,
    training_rows: int = 10_000,
    calibration_queries: int = 200,
    block_rows: int | None = None,
    seed: int = 0,
) -> VectorIndex:
    """Build an index by encoding every valid row of ``vectors`` (``vec_id``, ``embedding``).

    The rotation is fitted on at most ``training_rows`` vectors. An exact search then finds the ``k`` nearest
    neighbours of at most ``calibration_queries`` vectors, and the radius is set to reach ``recall`` on them.

    A row is dropped if its id is null, or its vector is null, zero, not of the most common length or has
    a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
    """
    valid_vectors = materialize(_get_valid_vectors(vectors), "vectors")
    dimension_counts = valid_vectors.groupBy(
        size("embedding").alias("dimensions")
    ).count()
    dimensions, count = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)

    sample = (
        seeded_sample(valid_vectors, training_rows, seed, "vec_id", count)
        .toArrow()
        .sort_by("vec_id")
    )
    quantiser = Quantiser.fit(
        (
            _normalise_embeddings(sample["embedding"], dimensions)
            if count
            else np.ones((1, 1))
        ),
        seed,
    )
    encoded = materialize(
        valid_vectors.withColumn("code", _encode_embedding(quantiser)), "codes"
    )
    block_rows = block_rows or max(BLOCK_COORDINATES // dimensions, 1)
    index = VectorIndex(encoded, count, dimensions, quantiser, CODE_BITS, block_rows)

    sampled_queries = seeded_sample(
        encoded, calibration_queries, seed + 1, "vec_id", count
    )
    ground_truth = _take_top_k(
        _search_blocks(index, sampled_queries, calibration_queries, k), k
    )
    radius = ground_truth.agg(ceil(percentile("differing_bits", recall))).first()[0]
    return index if radius is None else replace(index, radius=radius)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Queries (``vec_id``, ``embedding``) are validated as in :func:`build_index` and never match their own id.
    Ties go to the smaller id. A query with too few candidates within the radius is retried with a larger
    one, so it gets fewer than ``k`` rows only if the index has no more. Empty input gives an empty result.
    """
    pending_queries = _get_valid_vectors(queries).filter(
        size("embedding") == index.dimensions
    )
    pending_queries = pending_queries.withColumn(
        "code", _encode_embedding(index.quantiser)
    )
    results = None
    while True:
        pending_queries, metrics = materialize_with_metrics(
            pending_queries, "queries", count=F.count("*")
        )
        if results is not None and not metrics["count"]:
            break
        matches = materialize(
            _take_top_k(_search_blocks(index, pending_queries, metrics["count"], k), k),
            "neighbours",
        )
        completed_ids = matches.filter(
            (col("rank") == k) | lit(index.radius >= CODE_BITS)
        ).select("query_id")
        matches = matches.join(completed_ids, "query_id", "left_semi")
        results = matches if results is None else results.unionByName(matches)
        if index.radius >= CODE_BITS:
            break
        pending_queries = pending_queries.join(
            completed_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        index = replace(index, radius=min(2 * index.radius + 4, CODE_BITS))
    return results.select("query_id", "rank", "vec_id", "score")


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 5) -> float:
    """Return the index's recall at ``k`` against an exact search, or 1 if there are no true neighbours."""
    ground_truth = find_nearest_neighbours(replace(index, radius=CODE_BITS), queries, k)
    missed = ground_truth.join(
        find_nearest_neighbours(index, queries, k), ["query_id", "vec_id"], "left_anti"
    )
    return 1 - missed.count() / max(ground_truth.count(), 1)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _normalise_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)
    # Scale by the largest component first so that squaring does not overflow or underflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode_embedding(quantiser: Quantiser) -> Column:
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            quantiser.encode(
                _normalise_embeddings(embeddings, len(quantiser.centre))
            ).view(np.int64)
        )

    ship_code_to_executors()
    return arrow_udf(encode, "bigint")("embedding")


def _search_blocks(
    index: VectorIndex, queries: DataFrame, query_count: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches within the radius from every block.

    Blocks are assigned by a hash of the id, so duplicate vectors cause no skew.
    """
    block_counts = {"vector_block": index.count, "query_block": query_count}
    block_counts = {
        name: max(math.ceil(row_count / index.block_rows), 1)
        for name, row_count in block_counts.items()
    }
    dimensions = index.dimensions
    radius = index.radius

    def group_blocks(
        df: DataFrame, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        df = df.withColumn(
            hashed_col,
            pmod(xxhash64("vec_id"), lit(block_counts[hashed_col])).cast("int"),
        )
        df = df.withColumn(
            replicated_col,
            explode(sequence(lit(0), lit(block_counts[replicated_col] - 1))),
        )
        return repartition_by_keys(df, *block_counts).groupBy(*block_counts)

    def search(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(
            vector_block.sort_by("vec_id"), query_block, dimensions, radius, k
        )

    ship_code_to_executors()
    # Sampled queries share lineage with the vectors; re-alias their columns to avoid ambiguous references.
    queries = queries.select(
        *(col(name).alias(name) for name in ("vec_id", "embedding", "code"))
    )
    pairs = group_blocks(index.vectors, "vector_block", "query_block").cogroup(
        group_blocks(queries, "query_block", "vector_block")
    )
    return pairs.applyInArrow(search, _MATCH_SCHEMA)


def _search_block(
    vectors: pa.Table, queries: pa.Table, dimensions: int, radius: int, k: int
) -> pa.Table:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = table["code"].to_numpy().view(np.uint64)
        return (
            table["vec_id"].to_numpy(),
            codes,
            _normalise_embeddings(table["embedding"], dimensions),
        )

    ids, codes, unit_vectors = to_arrays(vectors)
    index = MultiIndex(codes, radius)
    query_ids = []
    neighbour_ids = []
    scores = []
    hamming_distances = []
    for query_id, query_code, query_vector in zip(*to_arrays(queries)):
        candidates = index.within_radius(query_code)
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
        cosines = np.einsum("ij,j->i", unit_vectors[candidates], query_vector)
        top_with_ties = np.flatnonzero(
            cosines
            >= (np.partition(cosines, -k)[-k] if len(candidates) > k else -np.inf)
        )
        top_k = top_with_ties[np.argsort(-cosines[top_with_ties], kind="stable")[:k]]
        query_ids += [query_id] * len(top_k)
        neighbour_ids += ids[candidates[top_k]].tolist()
        scores += cosines[top_k].tolist()
        hamming_distances += np.bitwise_count(
            codes[candidates[top_k]] ^ query_code
        ).tolist()
    schema = pa.schema(
        {
            "query_id": "int64",
            "vec_id": "int64",
            "score": "float64",
            "differing_bits": "int32",
        }
    )
    return pa.table(
        [query_ids, neighbour_ids, scores, hamming_distances], schema=schema
    )


def _take_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
