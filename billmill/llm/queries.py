"""Queries that apply each operator to the tables in a data directory, using the production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from billmill.llm import (
    decontamination,
    extraction,
    importance,
    licences,
    mixing,
    neighbours,
    personal_data,
    sharding,
    simhash,
    toxicity,
)
from billmill.llm.labelled import is_held_out, sample_labelled_texts
from billmill.llm.tables import read_corpus_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
QUERY_ID_MODULUS = 50

# Maximum number of documents labelled as high quality used to fit the target model for quality selection.
TARGET_DOCUMENTS = 30_000


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out from training."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document for a corpus-sized mix, cycling source weights 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity.toxicity_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of the PII positions, and all its spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [detector.kind for detector in personal_data.DETECTORS]
    return personal_data.with_pii_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 size-balanced shards, with a checksum of its text."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(
        docs.withColumns({"size": sharding.stored_size(), "text_crc32": checksum}),
        SHARDS,
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries
    ).orderBy("query_id", "rank")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected by importance sampling to resemble those labelled as high quality.

    The sampling fraction is the fraction of labelled documents that are high quality;
    without labels the whole corpus is selected.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir)
    target = sample_labelled_texts(
        docs, labels, "quality", {1: TARGET_DOCUMENTS}, seed=0
    )
    fraction = labels.agg(
        coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    ).first()[0]
    sampled = importance.sample_documents(
        docs, importance.fit_log_ratios(docs, target), fraction
    )
    return sampled.select("doc_id", "selected", "log_weight")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as comma-separated ``item:start:end:edits``."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leak_strings = transform(
        "leaks",
        lambda leak: concat_ws(":", leak.item_id, leak.start, leak.end, leak.edits),
    )
    return decontamination.with_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_join(leak_strings, ",").alias("leaks"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, detected by mention or notice. ``score`` is the highest containment, or 0."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licences.scan_licences(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        col("n_words").cast("bigint"),
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").cast("bigint").alias("first_word"),
        array_max("mentions.word").cast("bigint").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )
