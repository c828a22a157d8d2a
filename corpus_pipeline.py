"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the corpus tables,
and processes the full output of the previous stage. To write the shards as files, run::

    python corpus_pipeline.py TABLES_FOLDER NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from billmill.llm.decontamination import drop_contaminated
from billmill.llm.mixing import mix_sources, assign_cyclic_weights
from billmill.llm.queries import SHARDS, SOURCE_WEIGHTS, training_labels
from billmill.llm.sharding import assign_shards, write_shards
from billmill.llm.simhash import drop_near_duplicates
from billmill.llm.tables import read_corpus_table
from billmill.llm.toxicity import drop_toxic, fit_toxicity
from billmill.session import build_session
from billmill.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Texts without words are dropped."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``. Upsampled documents occupy multiple slots."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline with the input and output folders given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
