"""Weighted fuzzy matching of client names to archive folders, allowing partial matches and reordered words.

The score is the maximum of several comparisons of two names: direct, token sort and token set. When
one name is much longer, its best-matching substring is compared (a partial match).

A join on shared words first gives each name a lower bound on its best score. Length, character and
bigram filters then prune the folders that cannot reach it. The matching-block ratio is computed in
Python only for the remaining comparisons that a substring check does not resolve. There, a cheap
upper bound skips the comparisons that cannot reach the best score for their name.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    arrays_overlap,
    arrow_udf,
    bround,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from billmill.functions.block_ratio import block_ratio, ratio_upper_bounds
from billmill.functions.columns import ColumnOrName
from billmill.functions.similarity import edit_distance_lower_bound, char_signature
from billmill.operators.folder_match import (
    MATCH_THRESHOLD,
    BROADCAST_THRESHOLD_BYTES,
    join_by_length,
    with_target_folders,
)
from billmill.operators.joins import join_lookup, join_salted
from billmill.operators.partitions import repartition_by_keys
from billmill.workspace import materialize, ship_code_to_executors

# Weights for word-based comparisons, partial matches, and partial matches of very different lengths.
WORD_WEIGHT = 0.95
PART_WEIGHT = 0.9
SMALL_PART_WEIGHT = 0.6
# Length ratios at which partial matching starts and above which SMALL_PART_WEIGHT applies.
PART_RATIO, SMALL_PART_RATIO = 1.5, 8
# A score is rounded twice, which can increase it by up to this much.
ROUNDING_TOLERANCE = 1.0


def match_folders_weighted(
    names: DataFrame,
    folders: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Match each distinct ``client_name`` to the most similar ``folder_name`` scoring at least ``threshold``.

    One shared word is enough for a high score, so ties are common. They are broken by the earliest
    shared word, since a company's distinctive name precedes its industry, then by folder name in
    ascending order.
    """
    names = materialize(
        names.select(
            "client_name",
            _clean_name(_normalize_words("client_name")).alias("name_text"),
        ),
        "names",
    )
    name_features = _with_match_features(
        repartition_by_keys(names.select("name_text"), "name_text").distinct(), "name"
    )
    folders = folders.select(
        "folder_name", _clean_name("folder_name").alias("folder_text")
    )
    folders = _with_match_features(folders.distinct(), "folder")

    exploded_dfs = name_features.withColumn(
        "word", explode("name_words")
    ), folders.withColumn("word", explode("folder_words"))
    lower_bounds = (
        join_salted(*exploded_dfs, ["word"])
        .groupBy("name_text")
        .agg(F.max(_shared_word_score()).alias("floor"))
    )
    name_features = join_lookup(
        name_features, lower_bounds, ["name_text"], "left"
    ).withColumn("floor", greatest("floor", lit(threshold)))

    lengths = name_features.agg(collect_set("name_length")).first()[0]
    candidates = join_by_length(
        repartition_by_keys(name_features, "name_text"),
        folders,
        lit(lengths).cast("array<int>"),
        broadcast_bytes,
    )
    candidates = candidates.filter(_can_reach_min_score())

    shared_words = array_intersect("name_words", "folder_words")
    first_shared_position = coalesce(
        array_position("name_words", get(shared_words, 0)), size("name_words") + 1
    )
    comparisons = candidates.select(
        "name_text",
        "folder_name",
        "floor",
        first_shared_position.alias("shared_at"),
        inline(_build_comparisons()),
    )
    comparisons = comparisons.filter(
        _apply_weights(lit(100)) >= col("floor")
    ).withColumn("score", _score())
    sort_key = struct(-col("score"), "shared_at", "folder_name")
    best_matches = comparisons.groupBy("name_text").agg(
        min_by("folder_name", sort_key).alias("best_folder"),
        F.max("score").alias("score"),
    )
    return with_target_folders(names, best_matches.filter(col("score") >= threshold))


def _normalize_words(name: ColumnOrName) -> Column:
    return trim(lower(regexp_replace(name, r"[^\p{L}\p{N}_]", " ")))


def _clean_name(name: ColumnOrName) -> Column:
    """Normalize a name for scoring. The metric drops accented Latin-1 letters instead of folding them to ASCII."""
    return _normalize_words(regexp_replace(name, r"[\x80-\xff]", ""))


def _with_match_features(rows: DataFrame, side: str) -> DataFrame:
    """Keep rows with non-empty cleaned text and add the features used for scoring and pruning."""
    text = col(f"{side}_text")
    words = split(text, " +")
    features = {
        "words": array_distinct(words),
        "sorted": _join_sorted_words(words),
        "length": length(text),
        "least_length": length(_join_sorted_words(array_distinct(words))),
        "letters": char_signature(text),
        "neighbours": array_distinct(
            regexp_extract_all(text, lit(r"(?=([\p{L}\p{N}_]{2}))"), 1)
        ),
    }
    rows = rows.filter(text != "").withColumns(
        {f"{side}_{name}": value for name, value in features.items()}
    )
    return materialize(rows, f"{side}-forms")


def _join_sorted_words(*word_lists: Column) -> Column:
    return concat_ws(" ", *map(sort_array, word_lists))


def _length_ratio() -> Column:
    return greatest("name_length", "folder_length") / least(
        "name_length", "folder_length"
    )


def _part_weight() -> Column:
    ratio = _length_ratio()
    return (
        when(ratio < PART_RATIO, 1.0)
        .when(ratio <= SMALL_PART_RATIO, PART_WEIGHT)
        .otherwise(SMALL_PART_WEIGHT)
    )


def _shared_word_score() -> Column:
    """Return a lower bound on the score of a pair that shares a word, or null if none is guaranteed.

    The token set ratio is 100 when partial matching applies or one name's words are a subset of the other's.
    """
    shared_count = size(array_intersect("name_words", "folder_words"))
    is_perfect_match = (_length_ratio() >= PART_RATIO) | (
        shared_count == least(size("name_words"), size("folder_words"))
    )
    return when(is_perfect_match, bround(100 * WORD_WEIGHT * _part_weight()))


def _max_matches_by_letters() -> Column:
    """Return an upper bound on matching characters in any comparison, based on character signatures."""
    lengths = col("name_length"), col("folder_length")
    return greatest(*lengths) - edit_distance_lower_bound(
        col("name_letters"), lengths[0], col("folder_letters"), lengths[1]
    )


def _max_partial_matches_by_bigrams() -> Column:
    """Return an upper bound on matching characters in a partial match, based on bigrams.

    An unmatched character and its replacement break at most three bigrams.
    """

    def max_matches(side: str, other_side: str) -> Column:
        missing_bigram_count = size(
            array_except(f"{side}_neighbours", f"{other_side}_neighbours")
        )
        may_be_shorter = col(f"{side}_least_length") <= col(f"{other_side}_length")
        return when(may_be_shorter, col(f"{side}_length") - missing_bigram_count / 3)

    return greatest(max_matches("name", "folder"), max_matches("folder", "name"))


def _can_reach_min_score() -> Column:
    """Return a predicate that rejects only pairs that share no word and cannot reach ``floor`` in any comparison."""
    lengths = (col("name_least_length"), col("folder_least_length"))
    min_score = col("floor") - ROUNDING_TOLERANCE

    def passes_partial_bound(max_matches: Column) -> Column:
        return (
            least(200 * max_matches / (max_matches + least(*lengths)), lit(100))
            * _part_weight()
            >= min_score
        )

    is_full_candidate = (
        200 * _max_matches_by_letters() / (lengths[0] + lengths[1]) >= min_score
    )
    is_partial_candidate = (
        (_length_ratio() >= PART_RATIO)
        & passes_partial_bound(_max_matches_by_letters())
        & passes_partial_bound(_max_partial_matches_by_bigrams())
    )
    return (
        is_full_candidate
        | is_partial_candidate
        | arrays_overlap("name_words", "folder_words")
    )


def _build_comparisons() -> Column:
    """Build a pair's comparisons, each with two strings, a partial-match flag (``best_part``) and weights."""
    use_partial = _length_ratio() >= PART_RATIO
    shared_words = array_intersect("name_words", "folder_words")
    token_set_texts = [
        _join_sorted_words(shared_words, array_except(f"{side}_words", shared_words))
        for side in ("name", "folder")
    ]

    def build_comparison(
        left: ColumnOrName, right: ColumnOrName, is_partial: Column, weight: float
    ) -> Column:
        return struct(
            left,
            right,
            is_partial,
            lit(weight),
            when(is_partial, _part_weight()).otherwise(1.0),
        ).cast(
            "struct<left: string, right: string, best_part: boolean, word_weight: double, part_weight: double>"
        )

    direct = [
        build_comparison("name_text", "folder_text", is_partial, 1.0)
        for is_partial in (lit(False), use_partial)
    ]
    intersection = [
        build_comparison(
            _join_sorted_words(shared_words), text, use_partial, WORD_WEIGHT
        )
        for text in token_set_texts
    ]
    reordered = [
        build_comparison(*texts, use_partial, WORD_WEIGHT)
        for texts in (("name_sorted", "folder_sorted"), token_set_texts)
    ]
    return array_distinct(
        when(size(shared_words) == 0, array(*direct, *reordered))
        .when(use_partial, array(*direct, intersection[0]))
        .otherwise(array(*direct, *intersection, *reordered))
    )


def _apply_weights(ratio: Column) -> Column:
    return bround(ratio * col("word_weight") * col("part_weight"))


def _score() -> Column:
    """Return the comparison's weighted ratio. Scores below ``floor`` or the name's best may be pruned to 0."""
    ship_code_to_executors()
    left, right = col("left"), col("right")
    is_perfect_match = (left == right) | (
        col("best_part") & (left.contains(right) | right.contains(left))
    )
    return arrow_udf(_score_with_pruning, "double")(
        "name_text",
        when(~is_perfect_match, left),
        right,
        "best_part",
        "word_weight",
        "part_weight",
        "floor",
    )


def _score_with_pruning(*columns: pa.Array) -> pa.Array:
    """Score comparisons by descending upper bound to prune the rest early. A null left string marks a perfect match."""
    names, left_texts, right_texts, partial_flags = (
        column.to_numpy(zero_copy_only=False).tolist() for column in columns[:4]
    )
    word_weights, partial_weights, min_scores = (
        column.to_numpy() for column in columns[4:]
    )
    upper_bounds = np.rint(
        ratio_upper_bounds(left_texts, right_texts, partial_flags)
        * word_weights
        * partial_weights
    )
    candidate_indices = np.flatnonzero(upper_bounds >= min_scores)
    scores = np.zeros(len(names))
    best_scores = dict.fromkeys(names, 0)
    for i in candidate_indices[np.argsort(-upper_bounds[candidate_indices])].tolist():
        if upper_bounds[i] >= best_scores[names[i]]:
            ratio = (
                100
                if left_texts[i] is None
                else block_ratio(left_texts[i], right_texts[i], partial_flags[i])
            )
            scores[i] = round(ratio * word_weights[i] * partial_weights[i])
            best_scores[names[i]] = max(best_scores[names[i]], scores[i])
    return pa.array(scores)
