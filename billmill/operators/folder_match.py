"""Fuzzy matching of client names to archive folders by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    min_by,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
)

from billmill.functions.similarity import (
    edit_similarity,
    edit_distance_lower_bound,
    char_signature,
)
from billmill.functions.text import normalize_name, folder_form
from billmill.operators.joins import join_lookup, join_salted
from billmill.operators.partitions import repartition_by_keys
from billmill.workspace import materialize

MATCH_THRESHOLD = 50
BROADCAST_THRESHOLD_BYTES = 8 << 20


def with_target_folders(names: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Left join ``names`` to their ``best_folder`` and ``score`` on ``name_text`` and derive the target folder."""
    return join_lookup(names, best_matches, ["name_text"], "left").select(
        "client_name",
        col("best_folder").isNotNull().alias("matched"),
        "best_folder",
        "score",
        folder_form(coalesce("best_folder", "client_name")).alias("target_folder"),
    )


def join_by_length(
    normalized_names: DataFrame,
    folders: DataFrame,
    lengths: Column,
    broadcast_bytes: int,
) -> DataFrame:
    """Join each normalized name to the folders whose ``lengths`` array contains its ``name_length``.

    The folders are exploded to one row per length and broadcast only if the result fits in ``broadcast_bytes``.
    """
    exploded_folders = folders.withColumn("name_length", explode(lengths))
    size_bytes = (
        exploded_folders.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return normalized_names.join(broadcast(exploded_folders), "name_length")
    return join_salted(normalized_names, exploded_folders, ["name_length"])


def _with_match_features(df: DataFrame, prefix: str) -> DataFrame:
    text = col(f"{prefix}_text")
    features = {
        f"{prefix}_length": F.length(text),
        f"{prefix}_letters": char_signature(text),
    }
    return df.filter(text != "").withColumns(features)


def match_folders(
    names: DataFrame,
    folders: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Match each distinct ``client_name`` to the most similar ``folder_name`` scoring at least ``threshold``.

    Ties go to the folder name that sorts first. Names that differ only in case or accents are scored once.
    The result is exact: candidates are pruned only when their length or character signature rules
    out reaching the threshold.
    """
    if not 0 < threshold <= 100:
        raise ValueError("threshold must be above 0 and at most 100")
    names = materialize(
        names.select("client_name", normalize_name("client_name").alias("name_text")),
        "names",
    )
    name_features = _with_match_features(
        repartition_by_keys(names.select("name_text"), "name_text").distinct(), "name"
    )
    length = col("folder_length")
    candidate_lengths = sequence(
        ceil(length * threshold / 100).cast("int"),
        (length * 100 / threshold).cast("int"),
    )
    folder_features = _with_match_features(
        folders.select(
            "folder_name", normalize_name("folder_name").alias("folder_text")
        ),
        "folder",
    )

    max_length = greatest("name_length", "folder_length")
    max_distance = floor(max_length * (100 - threshold) / 100).cast("int")
    min_distance = edit_distance_lower_bound(
        col("name_letters"), col("name_length"), col("folder_letters"), length
    )
    distance = col("distance")
    sort_key = when(
        distance >= 0, struct((distance / max_length).alias("loss"), "folder_name")
    )
    best_matches = (
        join_by_length(
            name_features, folder_features, candidate_lengths, broadcast_bytes
        )
        .filter(min_distance <= max_distance)
        .withColumn(
            "distance",
            call_function(
                "levenshtein", col("name_text"), col("folder_text"), max_distance
            ),
        )
        .filter(distance >= 0)
        .groupBy("name_text")
        .agg(
            min_by("folder_name", sort_key).alias("best_folder"),
            F.max(edit_similarity(distance, max_length)).alias("score"),
        )
    )
    return with_target_folders(names, best_matches)
