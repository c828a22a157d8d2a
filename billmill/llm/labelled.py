"""Bounded sampling of labelled documents for supervised operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    isnotnull,
    lit,
)

from billmill.llm.rows import seeded_sample
from billmill.workspace import materialize_with_metrics


def is_held_out() -> Column:
    """Return whether a row is in the evaluation holdout, which covers one third of ids by hash."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: dict[int, int],
    seed: int,
) -> DataFrame:
    """Return a seeded stratified sample of ``text`` and ``label``, with up to ``limits[value]`` rows per label value.

    Only the sampled ids are broadcast, and only their texts are shuffled. A document with multiple
    labels gets the highest. Null ids, labels and texts are dropped, and texts are deduplicated by id.
    """
    doc_labels = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
    )
    doc_labels, counts = materialize_with_metrics(
        doc_labels, "labels", **{str(n): count_if(col("label") == n) for n in limits}
    )
    samples = (
        seeded_sample(
            doc_labels.filter(col("label") == n),
            limits[n],
            seed,
            "doc_id",
            counts[str(n)],
        )
        for n in limits
    )
    sampled_labels = reduce(DataFrame.union, samples)
    sampled_docs = (
        docs.select("doc_id", "text")
        .filter(isnotnull("text"))
        .join(broadcast(sampled_labels), "doc_id")
    )
    return (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
