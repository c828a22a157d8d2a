"""Predict the archive folder for a client name from the filing history.

A name's features are the full name, its words, its first word, and that word's single-character
deletions, which catch typos. The model stores one row per feature: its most frequent folder and a
weight that grows with how reliably it predicts that folder. A name is assigned the folder with the
highest total weight. Common words such as ``ltda`` occur in many folders and so get near-zero weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    min_by,
    overlay,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
)

from billmill.functions.text import normalize_name
from billmill.operators.joins import join_lookup

# Every name has this feature, so a name with no other match falls back to the most frequent folder.
BIAS_FEATURE = "any:"

# Weights are integers so that their sums do not depend on the order of addition.
WEIGHT_SCALE = 10**9
RELIABILITY_POWER = 3


def _extract_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    def add_prefix(prefix: str, texts: Column) -> Column:
        return transform(texts, lambda text: concat(lit(f"{prefix}:"), text))

    words = col("words")
    first_word = coalesce(get(words, 0), lit(""))
    typo_variants = transform(
        sequence(lit(1), length(first_word) + 1),
        lambda pos: overlay(first_word, lit(""), pos, 1),
    )
    features = concat(
        array(lit(BIAS_FEATURE)),
        add_prefix("name", array(array_join(words, " "))),
        add_prefix("word", words),
        add_prefix("first", typo_variants),
    )
    tokenized = df.withColumn(
        "words",
        regexp_extract_all(normalize_name("client_name"), lit(r"[\p{L}\p{N}]+"), 0),
    )
    return tokenized.select(*keep_cols, explode(array_distinct(features)).alias("clue"))


def train_filing_model(filing_history: DataFrame, folders: DataFrame) -> DataFrame:
    """Train the model and return it as ``clue`` (the feature), ``folder_id`` and ``weight``.

    Each folder's own name counts as one extra training example for that folder.
    """
    filing_counts = (
        filing_history.filter(col("client_name").isNotNull())
        .groupBy("client_name", "folder_id")
        .count()
    )
    filing_counts = join_lookup(
        filing_counts, folders.select("folder_id"), ["folder_id"], "left_semi"
    )
    folder_names = folders.select(
        col("folder_name").alias("client_name"), "folder_id", lit(1).alias("count")
    )
    reliability = F.max("votes") / (F.sum("votes") + 1)
    return (
        _extract_features(filing_counts.unionByName(folder_names), "folder_id", "count")
        .groupBy("clue", "folder_id")
        .agg(F.sum("count").alias("votes"))
        .groupBy("clue")
        .agg(
            min_by("folder_id", struct(-col("votes"), "folder_id")).alias("folder_id"),
            ceil(F.pow(reliability, RELIABILITY_POWER) * WEIGHT_SCALE).alias("weight"),
        )
    )


def predict_folders(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_folder_id`` for each row's ``client_name``. Every distinct name is scored once."""
    names = df.select("client_name").dropna().distinct()
    # The bias feature would be a hot join key, so look it up once and use it as the fallback.
    default_folder = (
        model.filter(col("clue") == BIAS_FEATURE).select("folder_id").scalar()
    )
    predictions = (
        join_lookup(
            _extract_features(names, "client_name").filter(col("clue") != BIAS_FEATURE),
            model,
            ["clue"],
            "left",
        )
        .groupBy("client_name", "folder_id")
        .agg(coalesce(F.sum("weight"), lit(0)).alias("weight"))
        .groupBy("client_name")
        .agg(
            min_by("folder_id", struct(-col("weight"), "folder_id")).alias(
                "predicted_folder_id"
            )
        )
        .withColumn(
            "predicted_folder_id", coalesce("predicted_folder_id", default_folder)
        )
    )
    return join_lookup(df, predictions, ["client_name"], "left")


def filing_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``labelled`` rows and the prediction ``accuracy`` on them."""
    correct_count = count_if(col("predicted_folder_id") == col("folder_id"))
    labelled_count = count("folder_id")
    return predictions.agg(
        labelled_count.alias("labelled"),
        try_divide(correct_count, labelled_count).alias("accuracy"),
    )
