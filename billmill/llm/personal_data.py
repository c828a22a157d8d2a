"""Detection of personal data (PII) and the terms that disclose it, using only built-in Spark functions.

Regexes detect e-mail addresses, IP addresses, card numbers and phone numbers. Each detected value is a
protected entity. Redacting it is not enough if a name or a street identifies it just as well, so that risk
is measured on the corpus (Sánchez and Batet, 2016): a term's disclosure of an entity is their
pointwise mutual information divided by the entity's information content. It is 1 for a term that
never occurs without the entity, and 0 for a term that is independent of it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    forall,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from billmill.functions.columns import matches
from billmill.llm.rows import unique_column_name
from billmill.llm.spans import (
    bind,
    find_all,
    build_hash_table,
    outermost_spans,
    replace_spans,
    hash_table_contains,
)
from billmill.operators.joins import join_lookup
from billmill.workspace import materialize

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# Maximum number of 64-bit words in the Bloom filter that prunes terms before a shuffle: 8 MB including keys.
BLOOM_FILTER_WORDS = 1 << 19


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: matches(octet, "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and passes the Luhn check."""

    def passes_luhn(digits: Column) -> Column:
        addends = transform(
            split(reverse(digits), ""),
            lambda digit, i: when(i % 2 == 0, digit).otherwise(
                translate(digit, "123456789", "246813579")
            ),
        )
        return (
            aggregate(addends, lit(0), lambda total, digit: total + digit.cast("int"))
            % 10
            == 0
        )

    return bind(
        _digits(value),
        lambda digits: when(length(digits).between(16, 19), passes_luhn(digits)),
    )


@dataclass(frozen=True)
class PiiDetector:
    """Detects one kind of PII. Texts without the ``clue`` substring are skipped, and invalid matches are dropped."""

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic run time
# and stack overflows on long runs of letters or digits.
DETECTORS = (
    PiiDetector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiDetector(
        "ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    PiiDetector("card", "", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiDetector(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(8, 15),
    ),
)


def compute_term_disclosure(
    docs: DataFrame, min_texts: int = 2, at_least: float = -math.inf
) -> DataFrame:
    """Return each ``term`` with its maximum ``disclosure`` of any entity, computed over all rows of ``docs``.

    A term is a lowercased run of letters and digits. It co-occurs with an entity in every document that
    contains both, at any distance. Pairs found in fewer than ``min_texts`` distinct texts are ignored, however
    often those are duplicated. An entity present in every document carries no information to disclose.

    Only terms with a disclosure of ``at_least`` or more are returned. Pairs whose document counts rule that
    out are pruned before they are generated, which saves most of the work without changing the result.
    """
    doc_count = docs.count()

    def disclosure(joint_count: Column, entity_count: Column) -> Column:
        """Compute the disclosure score.

        It increases with ``joint_count`` and decreases with ``entity_count``, so bounds on those bound the score.
        """
        p_entity_given_term = joint_count / greatest("with_term", joint_count)
        return coalesce(
            1 + try_divide(log(p_entity_given_term), log(doc_count / entity_count)),
            lit(0.0),
        )

    pii_texts = materialize(_texts_with_entities(docs), "entity-texts")
    frequent_entities = materialize(
        _get_frequent_entities(pii_texts, min_texts), "attested-entities"
    )
    vocabularies = join_lookup(
        pii_texts.drop("entities"), frequent_entities.drop("entities"), ["content"]
    )
    term_occurrences = vocabularies.withColumn("term", explode("terms")).drop("terms")
    candidates = term_occurrences.groupBy("term").agg(
        count("*").alias("texts"),
        least(F.sum("copies"), F.max("commonest")).alias("most_with_both"),
        F.min("rarest").alias("rarest"),
    )
    candidates = materialize(
        candidates.filter(col("texts") >= min_texts), "candidate-terms"
    )

    corpus_terms = _apply_bloom_filter(
        docs.select(explode(_extract_terms(col("text"))).alias("term")), candidates
    )
    doc_frequencies = corpus_terms.groupBy("term").agg(count("*").alias("with_term"))
    can_reach_threshold = disclosure(col("most_with_both"), col("rarest")) >= at_least
    terms = (
        join_lookup(candidates, doc_frequencies, ["term"])
        .filter(can_reach_threshold)
        .select("term", "with_term")
    )
    terms = materialize(terms, "term-frequencies")

    text_terms = _apply_bloom_filter(
        pii_texts.select("content", "copies", explode("terms").alias("term")), terms
    )
    candidate_entities = F.filter(
        "entities",
        lambda entity: disclosure(entity.with_entity, entity.with_entity) >= at_least,
    )
    return (
        join_lookup(
            join_lookup(text_terms, terms, ["term"]), frequent_entities, ["content"]
        )
        .select("term", "with_term", "copies", inline(candidate_entities))
        .groupBy("term", "with_term", "entity", "with_entity")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        .filter(col("texts") >= min_texts)
        .groupBy("term")
        .agg(
            F.max(disclosure(col("with_both"), col("with_entity"))).alias("disclosure")
        )
        .filter(col("disclosure") >= at_least)
    )


def with_pii_spans(
    docs: DataFrame,
    generalise_threshold: float = 0.95,
    remove_threshold: float = 0.99,
    **options,
) -> DataFrame:
    """Add ``spans``, each with its ``kind``, ``start`` and ``end`` in code points, and ``replacement``.

    Matches of :data:`DETECTORS` come first, ordered by kind and then start. Spans of kind ``term`` follow:
    the other words, in any document, whose :func:`compute_term_disclosure` score reaches ``generalise_threshold``.
    Such a word is generalised to its first character, or removed if its score reaches ``remove_threshold``.

    Null text is treated as empty and has no spans. Duplicate rows get identical spans, empty input gives an
    empty result, and an existing ``spans`` column is replaced.
    """
    risky_terms = materialize(
        compute_term_disclosure(docs, at_least=generalise_threshold, **options),
        "risky-terms",
    )
    hash_col, risky_col, remove_col = (
        unique_column_name(docs, stem) for stem in ("content", "held", "fatal")
    )
    docs = docs.withColumn(hash_col, xxhash64("text"))
    doc_terms = _apply_bloom_filter(
        docs.select(hash_col, explode(_extract_terms(col("text"))).alias("term")),
        risky_terms,
    )
    # Each group is bounded by the vocabulary of one text, however many duplicates that text has.
    findings = join_lookup(doc_terms, risky_terms, ["term"]).groupBy(hash_col)
    findings = findings.agg(
        collect_set("term").alias(risky_col),
        collect_set(when(col("disclosure") >= remove_threshold, col("term"))).alias(
            remove_col
        ),
    ).withColumns(
        {name: build_hash_table(col(name)) for name in (risky_col, remove_col)}
    )

    def append_term_spans(base: Column) -> Column:
        return when(isnull(risky_col), base).otherwise(
            concat(base, _term_spans(base, col(risky_col), col(remove_col)))
        )

    pii_spans = transform(
        _detect_pii(),
        lambda match: _make_span(match.kind, match, format_string("[%S]", match.kind)),
    )
    findings = materialize(findings, "findings")
    # Most texts have no findings; the Bloom filter lets them skip the join's shuffle.
    annotated = join_lookup(
        _apply_bloom_filter(docs, findings, hash_col), findings, [hash_col], "left"
    )
    annotated = annotated.unionByName(
        _apply_bloom_filter(docs, findings, hash_col, "left_anti"),
        allowMissingColumns=True,
    )
    return annotated.withColumn("spans", bind(pii_spans, append_term_spans)).drop(
        hash_col, risky_col, remove_col
    )


def redact_pii(docs: DataFrame, **options) -> DataFrame:
    """Apply :func:`with_pii_spans` and replace the spans in ``text``. Offsets refer to the original text."""
    return with_pii_spans(docs, **options).withColumn(
        "text", replace_spans(col("text"), col("spans"))
    )


def _detect_pii() -> Column:
    """Return the valid matches of all detectors in ``text``, each with its ``kind``."""
    text = col("text")

    def run_detector(detector: PiiDetector) -> Column:
        candidates = find_all(
            when(text.contains(detector.clue), text).otherwise(""), detector.pattern
        )
        valid = F.filter(candidates, lambda match: detector.is_valid(match.value))
        return transform(
            valid, lambda match: match.withField("kind", lit(detector.kind))
        )

    return when(text.rlike("[0-9@]"), concat(*map(run_detector, DETECTORS))).otherwise(
        array()
    )


def _texts_with_entities(docs: DataFrame) -> DataFrame:
    """Return the ``content`` hash, ``copies``, ``entities`` and ``terms`` of each distinct text with an entity."""

    def hash_entity(match: Column) -> Column:
        normalised = when(
            match.kind.isin("card", "phone"), _digits(match.value)
        ).otherwise(lower(match.value))
        return xxhash64(match.kind, normalised)

    # A row filter would be pushed down below the projection, causing the detection to run twice.
    non_empty = F.filter(
        array(array_distinct(transform(_detect_pii(), hash_entity))),
        lambda hashes: size(hashes) > 0,
    )
    return (
        docs.select("text", explode(non_empty).alias("entities"))
        .select(
            xxhash64("text").alias("content"),
            "entities",
            _extract_terms(col("text")).alias("terms"),
        )
        .groupBy("content")
        .agg(
            count("*").alias("copies"),
            first("entities").alias("entities"),
            first("terms").alias("terms"),
        )
    )


def _get_frequent_entities(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return, per ``content`` hash, the ``entities`` that occur in at least ``min_texts`` distinct texts.

    ``rarest`` and ``commonest`` are the minimum and maximum document counts of those entities.

    Entities that occur in exactly the same texts have the same disclosure for every term, so only one is kept.
    Otherwise two versions of an address book would pair each of its words with each of its addresses.
    """
    mentions = pii_texts.select(
        "content", "copies", explode("entities").alias("entity")
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("texts"),
            bit_xor("content").alias("places"),
        )
        .filter(col("texts") >= min_texts)
        .groupBy("places", "texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    by_text = join_lookup(mentions, entities, ["entity"]).groupBy("content")
    return by_text.agg(
        collect_list(struct("entity", "with_entity")).alias("entities"),
        F.min("with_entity").alias("rarest"),
        F.max("with_entity").alias("commonest"),
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"{_TERM_CHARACTER}++"), 0)
    )


def _make_span(kind: Column, match: Column, replacement: Column) -> Column:
    fields = {
        "kind": kind,
        "start": match.start,
        "end": match.end,
        "replacement": replacement,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _term_spans(
    base_spans: Column, risky_terms: Column, terms_to_remove: Column
) -> Column:
    """Return the spans of ``risky_terms`` in ``text``, excluding those contained in one of ``base_spans``."""

    def mask(word: Column) -> Column:
        initial = concat(word.substr(1, 1), lit("…"))
        return when(
            hash_table_contains(terms_to_remove, lower(word)), "[REMOVED]"
        ).otherwise(initial)

    words = find_all(col("text"), f"{_TERM_CHARACTER}++")
    risky_words = F.filter(
        words, lambda word: hash_table_contains(risky_terms, lower(word.value))
    )
    spans = transform(
        risky_words, lambda word: _make_span(lit("term"), word, mask(word.value))
    )
    return F.filter(
        outermost_spans(concat(base_spans, spans)), lambda span: span.kind == "term"
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str = "term", how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus a few false positives; ``left_anti`` keeps the complement.

    The broadcast bit table has a fixed size.
    """
    key_hash = xxhash64(key)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col(word_col)) & (col(bits_col).bitwiseAND(mask) != 0),
        how,
    )
