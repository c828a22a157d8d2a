"""Licence notice detection with an exact set-containment join, using only built-in Spark functions.

A text block matches a template if it contains a given fraction of the template's distinct words. The join
follows PPJoin (Xiao et al., 2008). Words are sorted by ascending corpus frequency. A block and a template
with enough overlap must share a word in their prefixes, so only those prefixes are joined. Length and
positional filters prune more candidate pairs, and the rest are verified.
"""

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from billmill.llm.licence_notices import PHRASES, TEMPLATES
from billmill.llm.spans import bind
from billmill.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A newline ends a block after a sentence or before a line with no words. Other newlines are treated as line wrapping.
BLOCK_END_PATTERN = (
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]*+\n)"
)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licences(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each row of ``docs`` for licences, returning ``doc_id``, ``n_words``, ``mentions`` and ``notices``.

    ``mentions`` lists the ``word`` (zero-based offset) and ``label`` of each phrase match. ``notices`` lists
    the ``block`` (zero-based index), ``label`` and ``containment`` of each template match. A match requires
    containment of at least ``threshold`` and all words in braces, which form the licence name. Matches
    with the exact name are always kept. Others are dropped if a similar licence's notice accounts for
    them: "CC BY-NC" does not also match "CC BY", nor does an "nd" on another line make it "CC BY-NC-ND".

    Null text is treated as empty and has no mentions or notices. Duplicate rows and null ids each get
    their own result, and empty input yields an empty DataFrame. Texts are read once and never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vocabulary = sorted(
        {word for _, template in templates for word in _words(template)}
    )
    keywords = sorted(
        {
            max(_words(name), key=len)
            for _, template in templates
            for name in _extract_licence_names(template)
        }
    )
    features = materialize(
        _extract_scan_features(docs, vocabulary, keywords, phrases), "licence-words"
    )
    blocks = features.select(
        "row", posexplode("blocks").alias("block", "digest")
    ).select("row", "block", "digest.*")

    frequency = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    rarest_first = sorted(vocabulary, key=lambda word: frequency.get(word, 0))
    matches = containment_join(blocks, templates, rarest_first, threshold)
    best_matches = _drop_dominated_matches(
        matches.filter(_is_subset(col("required"), col("words")))
    )
    notice = struct("block", "label", "containment")
    notices = best_matches.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return features.join(notices, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def containment_join(
    blocks: DataFrame,
    templates: LabelledTexts,
    rarest_first: list[str],
    threshold: float,
) -> DataFrame:
    """Return one row per block-template pair with containment of at least ``threshold``.

    Containment is the fraction of the template's distinct words that appear in the block's ``words``.
    Adds the template's ``label``, ``required`` words and ``naming`` regex, the ``shared`` word ranks and
    ``containment``. The templates already fit in driver memory, so their prefixes are small enough to broadcast.
    """
    prefixes = _template_prefixes(templates, rarest_first, threshold)
    min_overlap = min((entry["needed"] for entry in prefixes), default=1)
    prefix_words = sorted({rarest_first[entry["token"]] for entry in prefixes})
    # Search the most frequent words first so that most rank lookups finish early.
    frequent_first = _json_literal(rarest_first[::-1], "array<string>")
    ranks = transform(
        "words",
        lambda word: (len(rarest_first) - array_position(frequent_first, word)).cast(
            "int"
        ),
    )

    probes = (
        blocks.filter(
            (size("words") >= min_overlap)
            & exists("words", lambda word: word.isin(prefix_words))
        )
        .withColumn("ranks", sort_array(ranks))
        .select(
            "*",
            posexplode(F.slice("ranks", 1, size("ranks") - min_overlap + 1)).alias(
                "position", "token"
            ),
        )
    )
    length_filter = size("ranks") >= col("needed")
    positional_filter = least(size("ranks") - col("position"), col("remaining")) >= col(
        "needed"
    )
    return (
        probes.join(
            broadcast(_build_prefix_table(blocks.sparkSession, prefixes)), "token"
        )
        .filter(length_filter & positional_filter)
        .withColumn("shared", array_intersect("ranks", "template"))
        .filter(
            (size("shared") >= col("needed")) & (col("token") == array_min("shared"))
        )
        .withColumn("containment", size("shared") / size("template"))
        .select(*blocks.columns, "label", "required", "naming", "shared", "containment")
    )


def _is_subset(subset: Column, superset: Column) -> Column:
    return size(array_except(subset, superset)) == 0


def _drop_dominated_matches(matches: DataFrame) -> DataFrame:
    """Drop matches accounted for by a similar licence's notice. A block has at most one match per template."""

    def extract_words(text: Column) -> Column:
        return regexp_extract_all(text, lit(WORD_PATTERN), 0)

    block_text = coalesce("wording", lit(""))
    required = col("required")
    shared = col("shared")
    is_named = regexp_like(
        concat(lit(" "), array_join(extract_words(block_text), " "), lit(" ")), "naming"
    )
    is_on_one_line = exists(
        split(block_text, "\n"), lambda line: _is_subset(required, extract_words(line))
    )
    matches = matches.withColumns(
        {"is_named": is_named, "is_on_one_line": is_on_one_line}
    )
    match = struct(
        "label", "containment", "required", "shared", "is_named", "is_on_one_line"
    )
    block_matches = matches.groupBy("row", "block").agg(
        collect_list(match).alias("rivals")
    )

    def is_dominated_by(other: Column) -> Column:
        is_strict_subset = _is_subset(shared, other.shared) & ~_is_subset(
            other.shared, shared
        )
        has_multiline_overlap = ~col("is_on_one_line") & arrays_overlap(
            required, other.required
        )
        return (
            is_strict_subset & (other.is_named | other.is_on_one_line)
            | has_multiline_overlap & other.is_named
        )

    return block_matches.select("*", inline("rivals")).filter(
        col("is_named") | ~exists("rivals", is_dominated_by)
    )


def _extract_licence_names(template: str) -> list[str]:
    """Return each name in braces as space-separated words with a leading and trailing space."""
    return [
        f" {' '.join(words)} "
        for words in map(_words, re.findall(r"\{(.*?)\}", template))
        if words
    ]


def _build_name_pattern(template: str, all_names: list[str]) -> str:
    """Build a regex over space-delimited words that requires each of the template's names outside any longer name."""

    def build_standalone_pattern(name: str) -> str:
        longer_name_parts = (
            other.partition(name)
            for other in all_names
            if name in other and name != other
        )
        return (
            "".join(
                f"(?!(?<={before}){name}{after})"
                for before, _, after in longer_name_parts
            )
            + name
        )

    return r"(?s)\A" + "".join(
        f"(?=.*?{build_standalone_pattern(name)})"
        for name in _extract_licence_names(template)
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _extract_scan_features(
    docs: DataFrame, vocabulary: list[str], keywords: list[str], phrases: LabelledTexts
) -> DataFrame:
    """Extract the word count, phrase mentions and per-block word sets from each text.

    Out-of-vocabulary words cannot affect containment and are dropped from the sets. A block can only name
    a licence if it contains one of the ``keywords``, so ``wording`` is kept only for those blocks.
    """
    text = coalesce("text", lit(""))
    # Use the faster ``lower`` only on ASCII text, since it would also change letters outside A-Z.
    lowered = when(length(text) == octet_length(text), lower(text))
    lowered = lowered.otherwise(translate(text, _CAPITALS, _CAPITALS.lower()))

    def build_block_struct(words: Column, block_text: Column) -> Column:
        has_keyword = exists(words, lambda word: word.isin(keywords))
        return struct(
            words.alias("words"), when(has_keyword, block_text).alias("wording")
        )

    def build_features(texts: Column, blocks: Column, words: Column) -> Column:
        block_features = transform(
            blocks,
            lambda block: array_distinct(
                F.filter(block, lambda word: word.isin(vocabulary))
            ),
        )
        block_features = zip_with(block_features, texts, build_block_struct)
        phrase_matches = [
            _find_mentions(words, label, _words(phrase))
            for label, phrase in phrases
            if _words(phrase)
        ]
        mentions = concat(
            array().cast("array<struct<word: int, label: string>>"), *phrase_matches
        )
        return struct(
            size(words).alias("n_words"),
            sort_array(mentions).alias("mentions"),
            block_features.alias("blocks"),
        )

    def extract_features(texts: Column) -> Column:
        block_words = transform(
            texts, lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0)
        )
        return bind(
            block_words,
            lambda blocks: bind(
                flatten(blocks),
                lambda words: array(build_features(texts, blocks, words)),
            ),
        )

    features = bind(split(lowered, BLOCK_END_PATTERN), extract_features)
    return docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", inline(features)
    )


def _find_mentions(words: Column, label: str, phrase: list[str]) -> Column:
    def match_phrase(word: Column, index: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice(words, index + 1, len(phrase)) == lit(phrase)
        )
        return when(is_match, struct(index.alias("word"), lit(label).alias("label")))

    return when(
        array_contains(words, phrase[-1]), array_compact(transform(words, match_phrase))
    ).otherwise(array())


def _template_prefixes(
    templates: LabelledTexts, rarest_first: list[str], threshold: float
) -> list[dict]:
    """Return one entry per word in each template's prefix: enough of its rarest words that a match must contain one."""
    word_ranks = {word: rank for rank, word in enumerate(rarest_first)}
    all_names = sorted(
        {name for _, text in templates for name in _extract_licence_names(text)}
    )
    entries = []
    for label, text in templates:
        ranks = sorted({word_ranks[word] for word in _words(text)})
        required = _words("".join(_extract_licence_names(text)))
        min_overlap = max(math.ceil(round(threshold * len(ranks), 9)), 1)
        base_entry = {
            "label": label,
            "template": ranks,
            "required": required,
            "needed": min_overlap,
        }
        base_entry["naming"] = _build_name_pattern(text, all_names)
        entries += [
            base_entry | {"token": ranks[-remaining], "remaining": remaining}
            for remaining in range(min_overlap, len(ranks) + 1)
        ]
    return entries


def _build_prefix_table(spark: SparkSession, prefixes: list[dict]) -> DataFrame:
    fields = "label: string, template: array<int>, required: array<string>, needed: int, token: int, remaining: int"
    fields += ", naming: string"
    return spark.range(1, numPartitions=1).select(
        inline(_json_literal(prefixes, f"array<struct<{fields}>>"))
    )
