"""Weighted source mixing that meets each source's token budget exactly where document lengths allow.

Each source is first repeated for as many full epochs as fit in its target. Filling the remainder is a
subset-sum problem, which is small once documents are grouped by exact length: a bounded knapsack
determines how many documents of each length to select, and a seeded ordering determines which ones.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    when,
)

from billmill.llm.rows import (
    add_global_row_number,
    row_key,
    seeded_uniform,
    replicate_rows,
)
from billmill.operators.joins import join_lookup
from billmill.workspace import (
    materialize,
    materialize_with_metrics,
    ship_code_to_executors,
)

# Number of range buckets in the seeded ordering. Avoids ranking a whole (source, length) group in one window partition.
STRATA = 1024

# Stop growing the knapsack table in search of an exact fit once the reserve reaches this many tokens.
MAX_RESERVE = 1_000_000


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources, _ = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    pattern_index = (col("rank") % len(pattern)).cast("int")
    return sources.select(
        "source",
        lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) to include in the mix.

    A fraction ``budget_share`` of all tokens is allocated to sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight. ``size`` is a document's token count and defaults to its word count.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``row_key`` for every row.
    Null is treated as its own source. Sources without a positive weight get zero copies, as do null texts and
    texts with no tokens. Duplicate rows count as separate documents, and empty input yields an empty DataFrame.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    num_tokens = greatest(word_count() if size is None else size, lit(0)).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            num_tokens.alias("size"),
            row_key("text", "source").alias("row_key"),
        ),
        "sizes",
    )
    doc_sizes = doc_sizes.withColumn("draw", seeded_uniform(seed, "row_key"))
    doc_sizes = doc_sizes.withColumn("stratum", floor(col("draw") * STRATA))
    strata = materialize(
        doc_sizes.groupBy("source", "size", "stratum").agg(
            count("*").alias("documents")
        ),
        "strata",
    )
    length_counts = strata.groupBy("source", "size").agg(
        F.sum("documents").alias("documents")
    )
    quotas = _compute_quotas(
        length_counts,
        _compute_source_targets(strata, weights, budget_share, max_epochs),
        seed,
    )

    cumulative_window = Window.partitionBy("source", "size").orderBy("stratum")
    strata = strata.withColumn(
        "earlier", F.sum("documents").over(cumulative_window) - col("documents")
    )
    strata = join_lookup(strata, quotas, ["source", "size"], null_is_key=True)
    stratum_keys = ["source", "size", "stratum"]
    rank = col("earlier") + row_number().over(
        Window.partitionBy(*stratum_keys).orderBy("draw", "row_key")
    )
    copies = when(
        col("size") > 0, col("epochs") + (rank <= col("quota")).cast("int")
    ).otherwise(0)
    return join_lookup(doc_sizes, strata, stratum_keys, null_is_key=True).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        "row_key",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row of ``docs`` according to :func:`plan_mix`, preserving all columns."""
    plan = materialize(
        plan_mix(docs, weights, **options).select("row_key", "copies"), "mix"
    )
    return replicate_rows(docs, row_key("text", "source"), plan, plan)


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and token target, raising tokens per unit weight until no more sources are capped."""
    sizes = strata.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    weights = (
        weights.filter(nanvl("weight", lit(0)) > 0)
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weighted = join_lookup(sizes, weights, ["source"], "left", null_is_key=True)
    weighted = weighted.withColumn(
        "weight", coalesce(col("weight").cast("double"), lit(0.0))
    )
    sources, totals = materialize_with_metrics(
        weighted, "sources", size=F.sum("source_size"), weight=F.sum("weight")
    )

    budget = budget_share * (totals["size"] or 0)
    cap = col("source_size") * max_epochs
    tokens_per_weight = 0.0
    capped_tokens = 0
    uncapped_weight = totals["weight"]
    prev_num_capped = 0
    while uncapped_weight:
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / uncapped_weight
        )
        is_capped = cap <= col("weight") * tokens_per_weight
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped:
            break
        prev_num_capped = num_capped
    return sources.select(
        "source",
        "source_size",
        least(cap, col("weight") * tokens_per_weight).alias("target"),
    )


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents that get an extra copy, per source and length.

    Each task loads one source's distinct lengths, so its input is bounded by the longest document's token count.
    """

    def fit_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        epochs, budget = divmod(
            round(group["target"][0].as_py()), max(group["source_size"][0].as_py(), 1)
        )
        quota = fit_budget(
            group["size"].to_numpy(), group["documents"].to_numpy(), budget, seed
        )
        return group.append_column(
            "epochs", [np.full(len(quota), epochs)]
        ).append_column("quota", [quota])

    ship_code_to_executors()
    solver_input = join_lookup(length_counts, targets, ["source"], null_is_key=True)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in solver_input.dtypes)
    return (
        solver_input.groupBy("source")
        .applyInArrow(fit_source_quotas, f"{schema}, epochs bigint, quota bigint")
        .drop("documents")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select, up to ``counts``, to get closest to ``budget``.

    ``lengths`` must be sorted in ascending order. The budget is allocated proportionally across lengths,
    except for a reserve of about twice the maximum length. This preserves the source's length distribution
    and keeps the knapsack table independent of corpus size. The reserve is increased if the remaining
    documents cannot fill it exactly.
    """
    rng = np.random.default_rng(seed)
    reserve = 2 * int(lengths[-1]) + 1
    while True:
        share = max(budget - reserve, 0) / max(int(lengths @ counts), 1)
        # Round cumulative rather than per-length counts to keep the error below the maximum document length.
        cumulative_counts = np.floor(np.cumsum(counts) * share + rng.random()).astype(
            np.int64
        )
        base_counts = np.minimum(np.diff(cumulative_counts, prepend=0), counts)
        selected_counts = base_counts + _solve_bounded_knapsack(
            lengths,
            counts - base_counts,
            max(budget - int(lengths @ base_counts), 0),
            rng,
        )
        if lengths @ selected_counts == budget or reserve >= min(budget, MAX_RESERVE):
            return selected_counts
        reserve *= 4


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack by dynamic programming over reachable sums, breaking ties towards the smaller sum."""
    reachable = np.zeros(budget + min(budget, int(lengths[-1])) + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    items = []
    for index, num_docs in _binary_split_counts(counts, rng):
        num_tokens = int(lengths[index]) * num_docs
        if reachable[budget]:
            break
        if 0 < num_tokens < len(reachable):
            new_sums = (
                np.flatnonzero(reachable[:-num_tokens] & ~reachable[num_tokens:])
                + num_tokens
            )
            reachable[new_sums], last_item[new_sums] = True, len(items)
            items.append((index, num_docs))

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros_like(counts)
    while total:
        index, num_docs = items[last_item[total]]
        selected_counts[index] += num_docs
        total -= lengths[index] * num_docs
    return selected_counts


def _binary_split_counts(
    counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... and a remainder, so that any smaller count is a subset sum of the parts."""
    for index in rng.permutation(len(counts)):
        remaining, num_docs = int(counts[index]), 1
        while remaining > 0:
            yield index, min(num_docs, remaining)
            remaining = remaining - num_docs
            num_docs = 2 * num_docs
