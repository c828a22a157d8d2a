"""Find pairs of names whose edit distance is at most a tenth of their length, without comparing all pairs.

If a name is split into k + 1 segments, any name within k edits contains one of those segments
unchanged and near the same position (Li et al., "Pass-Join", 2011), so segments serve as blocking keys.
A very common segment, such as the name of a business group, is not selective: names in that block
are split again without it, until the blocks are small enough. No qualifying pair is lost.

During splitting, ``rest`` is the remainder of a name, ``span`` is the remaining length of the longer
name of a pair, and ``key`` is a hash of the segments removed so far.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    overlay,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from billmill.functions.similarity import (
    edit_similarity,
    edit_distance_lower_bound,
    bigram_edit_distance_lower_bound,
    char_signature,
    bigram_signature,
)
from billmill.functions.text import normalize_name
from billmill.operators.joins import join_lookup, join_salted, join_without_broadcast
from billmill.operators.partitions import repartition_by_keys
from billmill.workspace import materialize, materialize_with_metrics

CHARACTERS_PER_EDIT = 10
MAX_BLOCK_SIZE = 2000
NAME_COLUMNS = ("name", "length", "letters", "pairs")

# A name's shifted segments grow cubically with its length, so positions are ignored at or above this length.
LONG_NAME_THRESHOLD = 300


def find_similar_name_pairs(
    names: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return ``name_a``, ``name_b`` and ``score`` for normalized ``client_name`` pairs that score 90 or more."""
    normalized = (
        names.select(normalize_name("client_name").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    normalized = normalized.withColumns(
        {
            "length": F.length("name"),
            "letters": char_signature("name"),
            "pairs": bigram_signature("name"),
        }
    )
    is_long = col("length") >= LONG_NAME_THRESHOLD
    normalized, metrics = materialize_with_metrics(
        normalized, "names", long_names=count_if(is_long)
    )
    regular_names = normalized.filter(~is_long)
    longer = _init_blocking_keys(regular_names.withColumn("span", col("length")))
    candidates = list(
        _generate_candidates(
            longer,
            _init_blocking_keys(_explode_candidate_lengths(regular_names)),
            max_block_size,
        )
    )
    if metrics["long_names"]:
        candidates.append(_generate_long_name_candidates(normalized))
    return reduce(DataFrame.union, map(_verify_candidates, candidates)).distinct()


def _generate_candidates(
    longer: DataFrame, shorter: DataFrame, max_block_size: int
) -> Iterator[DataFrame]:
    """Yield candidate pairs that share a segment, iteratively splitting blocks larger than ``max_block_size``."""
    while True:
        segments = _refine_blocking_keys(longer, shifted=False)
        probes = _refine_blocking_keys(
            repartition_by_keys(shorter, "name", "key"), shifted=True
        )
        block_sizes = segments.groupBy("key").agg(
            count("*").alias("names"),
            every(col("span") > col("edits")).alias("divisible"),
        )
        oversized_blocks, metrics = materialize_with_metrics(
            block_sizes.filter(col("names") > max_block_size),
            "crowds",
            all=count("*"),
            divisible=count_if("divisible"),
        )
        yield join_without_broadcast(
            _to_probe_side(probes),
            join_lookup(segments, oversized_blocks, ["key"], "left_anti"),
            ["key"],
        )
        if metrics["all"] > metrics["divisible"]:
            # The remainder of these names is within the edit distance threshold, so nearly all their pairs qualify.
            indivisible = oversized_blocks.filter("NOT divisible")
            yield join_salted(
                _to_probe_side(_filter_by_blocks(probes, indivisible)),
                _filter_by_blocks(segments, indivisible),
                ["key"],
            )
        if not metrics["divisible"]:
            return
        longer = materialize(
            _filter_by_blocks(
                segments, oversized_blocks.filter("divisible")
            ).distinct(),
            "crowded-names",
        )
        shorter = materialize(
            _filter_by_blocks(probes, oversized_blocks.filter("divisible")).distinct(),
            "crowded-names",
        )


def _generate_long_name_candidates(names: DataFrame) -> DataFrame:
    """Return candidate pairs in which one name is long and the other contains one of its segments at any position.

    Segments are one character shorter than ``CHARACTERS_PER_EDIT`` so that they outnumber the allowed edits.
    The join carries only name hashes, to avoid shuffling the full name with every segment.
    """
    segment_length = CHARACTERS_PER_EDIT - 1
    length = col("length")
    names = names.withColumn("key", xxhash64("name"))
    longer = names.filter(length >= LONG_NAME_THRESHOLD).withColumn(
        "edits", _max_edit_distance(length)
    )
    shorter = names.filter(
        length >= LONG_NAME_THRESHOLD - _max_edit_distance(lit(LONG_NAME_THRESHOLD))
    )

    def explode_segments(df: DataFrame, step: int, key_alias: str) -> DataFrame:
        starts = sequence(lit(1), length - segment_length + 1, lit(step))
        segments = array_distinct(
            transform(starts, lambda start: substr("name", start, lit(segment_length)))
        )
        return df.select(col("key").alias(key_alias), explode(segments).alias("piece"))

    pairs = (
        join_salted(
            explode_segments(shorter, 1, "key"),
            explode_segments(longer, segment_length, "long_key"),
            ["piece"],
        )
        .drop("piece")
        .distinct()
    )
    pairs = join_without_broadcast(pairs, _to_probe_side(shorter), ["key"])
    return join_without_broadcast(
        pairs, longer.withColumnRenamed("key", "long_key"), ["long_key"]
    )


def _max_edit_distance(length: Column) -> Column:
    return floor(length / CHARACTERS_PER_EDIT).cast("int")


def _filter_by_blocks(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    return join_lookup(segments, blocks, ["key"], "left_semi")


def _explode_candidate_lengths(names: DataFrame) -> DataFrame:
    """Explode each name into one row per ``span``: the length of a possible match that is at least as long."""
    max_length = floor(
        col("length") * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)
    ).cast("int")
    spans = names.withColumn("span", explode(sequence("length", max_length)))
    return join_lookup(
        spans,
        names.select(col("length").alias("span")).distinct(),
        ["span"],
        "left_semi",
    )


def _init_blocking_keys(names: DataFrame) -> DataFrame:
    """Initialize names for splitting: ``rest`` is the full name and ``key`` is a hash of ``span`` only."""
    max_edits = _max_edit_distance(col("span"))
    return names.withColumns(
        {"edits": max_edits, "rest": col("name"), "key": xxhash64("span")}
    ).filter("edits > 0")


def _refine_blocking_keys(names: DataFrame, shifted: bool) -> DataFrame:
    """Return one row per segment of ``rest`` that a string of length ``span`` may share, moving it into ``key``.

    With ``shifted``, used for the shorter name of a pair, segments are also taken at every offset where
    at most i edits precede segment i and the remaining edits follow it.
    """
    span = col("span")
    max_edits = col("edits")
    segment = col("piece")
    shift = col("shift")
    length_diff = F.length("rest") - span
    start = floor(segment * span / (max_edits + 1)).cast("int")
    segment_length = floor((segment + 1) * span / (max_edits + 1)).cast("int") - start
    shifts = sequence(
        greatest(-segment, length_diff - max_edits + segment),
        least(segment, length_diff + max_edits - segment),
    )
    return (
        names.withColumn("piece", explode(sequence(lit(0), max_edits)))
        .withColumn("shift", explode(shifts) if shifted else lit(0))
        .select(
            *NAME_COLUMNS,
            "edits",
            (span - segment_length).alias("span"),
            overlay("rest", lit(""), start + shift + 1, segment_length).alias("rest"),
            xxhash64(
                "key", segment, substr("rest", start + shift + 1, segment_length)
            ).alias("key"),
        )
    )


def _to_probe_side(probes: DataFrame) -> DataFrame:
    return probes.select(
        "key", *(col(name).alias(f"other_{name}") for name in NAME_COLUMNS)
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidate pairs within the edit distance threshold, with their similarity score."""
    length = col("length")
    max_edits = col("edits")
    bigram_bound = bigram_edit_distance_lower_bound(col("pairs"), col("other_pairs"))
    char_bound = edit_distance_lower_bound(
        col("letters"), length, col("other_letters"), col("other_length")
    )
    other_is_first = struct("other_length", "other_name") < struct("length", "name")
    distance = call_function("levenshtein", col("name"), col("other_name"), max_edits)
    return candidates.filter(
        (bigram_bound <= max_edits)
        & (char_bound <= max_edits)
        & other_is_first
        & (distance >= 0)
    ).select(
        least("name", "other_name").alias("name_a"),
        greatest("name", "other_name").alias("name_b"),
        edit_similarity(distance, length).alias("score"),
    )
