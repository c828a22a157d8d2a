"""Toxicity scoring that is robust to obfuscated spelling.

Each text is first deobfuscated by :mod:`billmill.llm.deobfuscation`, then scored by a sparse logistic
regression over its words and word stems. Term weights are non-negative, so adding harmless words
cannot cancel out an insult.

Insults are rare in a corpus but common among deliberately obfuscated words. The character model used
for deobfuscation at scoring time therefore upweights the words that the regression found offensive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count_if,
    desc,
    explode,
    log,
    size,
    xxhash64,
)

from billmill.llm.arrays import HashIndex, make_span_hasher
from billmill.llm.deobfuscation import (
    Deobfuscator,
    character_costs,
    count_ngrams,
    count_word_ngrams,
)
from billmill.llm.labelled import sample_labelled_texts
from billmill.llm.texts import ConcatenatedTexts, iter_text_chunks
from billmill.workspace import materialize_with_metrics, ship_code_to_executors

THRESHOLD = 0.7
STEM_LENGTH = 5

# Total weight of the offensive words in the character model, as a fraction of the corpus.
OFFENSIVE_FRACTION = 0.05

# A candidate term must occur in at least two toxic examples and be this many times as frequent as in non-toxic ones.
ENRICHMENT = 4.0
L1_PENALTY = 1.0
L2_PENALTY = 0.02
SWEEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """The character model for deobfuscation, plus the regression's term hash weights, log length weight and bias."""

    character_costs: Broadcast
    terms: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 15_000,
    max_terms: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the character model on all texts in ``docs``, and the classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier uses at most ``examples_per_class`` documents per class, deduplicated by text, and at
    most ``max_terms`` terms. Features come from the text only. Scores are calibrated to equal class
    priors, so they do not depend on the class balance of the labels.
    If either class has no examples, no classifier is trained and every text scores 0.5.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    corpus_counts = count_ngrams(docs)
    costs = broadcast(character_costs(corpus_counts))

    def extract_term_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(costs.value)
        for texts in batches:
            lists = [
                _to_list_array(*_extract_terms(deobfuscator.restore(chunk)), len(chunk))
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.chunked_array(lists, pa.list_(pa.int64())).combine_chunks()

    texts = sample_labelled_texts(
        docs, labels, "toxic", dict.fromkeys((0, 1), examples_per_class), seed
    ).distinct()
    examples = texts.select(
        "label", arrow_udf(extract_term_lists, "array<bigint>")("text").alias("terms")
    )
    examples, class_counts = materialize_with_metrics(
        examples,
        "examples",
        toxic=count_if(col("label") == 1),
        harmless=count_if(col("label") == 0),
    )
    if not (class_counts["toxic"] and class_counts["harmless"]):
        return ToxicityModel(costs, np.empty(0, np.uint64), np.empty(0), 0.0, 0.0)
    prior_odds = class_counts["toxic"] / class_counts["harmless"]
    terms = _select_top_terms(examples, prior_odds, max_terms)
    weights, length_weight, bias = _fit_logistic_regression(
        _build_design_matrix(examples, terms), len(terms)
    )
    terms = terms[weights > 0]
    weights = weights[weights > 0]
    toxic_counts = _count_term_ngrams(texts.filter(col("label") == 1), terms)
    adjusted_costs = character_costs(
        corpus_counts
        + toxic_counts
        * OFFENSIVE_FRACTION
        * corpus_counts.sum()
        / max(toxic_counts.sum(), 1)
    )
    return ToxicityModel(
        broadcast(adjusted_costs),
        terms,
        weights,
        length_weight,
        bias - np.log(prior_odds),
    )


def deobfuscate_text(model: ToxicityModel) -> Column:
    """Lowercase and deobfuscate ``text``. Nulls become empty strings."""

    def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model.character_costs.value)
        for texts in batches:
            yield pa.array(
                [
                    text
                    for chunk in iter_text_chunks(texts)
                    for text in deobfuscator.restore(chunk)
                ],
                pa.string(),
            )

    ship_code_to_executors()
    return arrow_udf(deobfuscate, "string")("text")


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that the full deobfuscated ``text`` is toxic. Nulls are scored as empty strings."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model.character_costs.value)
        vocabulary = HashIndex(model.terms)
        for texts in batches:
            scores = [
                _score_deobfuscated(deobfuscator.restore(chunk), model, vocabulary)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.chunked_array(scores, pa.float64()).combine_chunks()

    ship_code_to_executors()
    return arrow_udf(score, "double")("text")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged. Each row is scored on its text only."""
    return docs.filter(toxicity_score(model) < threshold)


def _score_deobfuscated(
    texts: list[str], model: ToxicityModel, vocabulary: HashIndex
) -> np.ndarray:
    terms, text_indices = _extract_terms(texts)
    rows, columns, values = _term_frequencies(terms, text_indices, vocabulary)
    lengths = _log_length(np.bincount(text_indices, minlength=len(texts)))
    term_scores = np.bincount(rows, model.weights[columns] * values, len(texts))
    return _sigmoid(model.bias + model.length_weight * lengths + term_scores)


def _extract_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each word and its stem, in word order."""
    concatenated = ConcatenatedTexts(texts)
    starts, ends, text_indices = concatenated.tokens()
    return _hash_words_and_stems(concatenated, starts, ends), np.repeat(text_indices, 2)


def _hash_words_and_stems(
    texts: ConcatenatedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    hash_spans = make_span_hasher(texts.codes)
    stem_hashes = ~hash_spans(starts, np.minimum(ends, starts + STEM_LENGTH))
    return np.stack([hash_spans(starts, ends), stem_hashes], axis=1).ravel()


def _count_term_ngrams(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Count the character n-grams of words whose hash or stem hash is in ``terms``."""
    vocabulary = HashIndex(terms)

    def find_matching_words(texts: ConcatenatedTexts) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, _ = texts.tokens()
        word_indices = np.unique(
            vocabulary.matches(_hash_words_and_stems(texts, starts, ends))[0] // 2
        )
        return starts[word_indices], ends[word_indices]

    return count_word_ngrams(docs, find_matching_words)


def _to_list_array(
    values: np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.view(np.int64) if values.dtype == np.uint64 else values
    )


def _term_frequencies(
    terms: np.ndarray, text_indices: np.ndarray, vocabulary: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and sublinear term frequency of each vocabulary term in each text."""
    positions, term_indices = vocabulary.matches(terms)
    packed_keys, counts = np.unique(
        text_indices[positions] << 32 | term_indices, return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, 1 + np.log(counts)


def _log_length(term_counts: np.ndarray) -> np.ndarray:
    """Compute the log length feature, which corrects for chance term matches in long texts.

    It is nearly constant for texts of up to a few hundred words.
    """
    return np.log1p(term_counts / 1000)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _select_top_terms(
    examples: DataFrame, prior_odds: float, max_terms: int
) -> np.ndarray:
    """Select the terms most strongly associated with the toxic class."""
    occurrences = examples.select(
        "label", explode(array_distinct("terms")).alias("term")
    )
    counts = occurrences.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("harmless")
    )
    enrichment = (
        col("toxic") / (col("harmless") + 0.25 / max(prior_odds, 1)) / prior_odds
    )
    candidates = counts.filter((col("toxic") >= 2) & (enrichment >= ENRICHMENT))
    top_terms = candidates.orderBy(desc(col("toxic") * log(enrichment)), "term").limit(
        max_terms
    )
    return top_terms.toArrow()["term"].to_numpy().view(np.uint64)


def _build_design_matrix(examples: DataFrame, terms: np.ndarray) -> pa.Table:
    """Collect each example's label, length and sparse term features, in an order independent of partitioning."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashIndex(terms)
        for batch in batches:
            flat_terms = batch["terms"].flatten().to_numpy()
            text_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
            rows, columns, values = _term_frequencies(
                flat_terms.view(np.uint64), text_indices, vocabulary
            )
            features = {
                "columns": _to_list_array(columns, rows, len(batch)),
                "values": _to_list_array(values, rows, len(batch)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("digest", "label", "length")} | features
            )

    with_metadata = examples.withColumns(
        {"digest": xxhash64("terms", "label"), "length": size("terms")}
    )
    schema = "digest bigint, label int, length int, columns array<bigint>, values array<double>"
    return with_metadata.mapInArrow(vectorize, schema).toArrow().sort_by("digest")


def _fit_logistic_regression(
    design: pa.Table, num_terms: int
) -> tuple[np.ndarray, float, float]:
    """Fit an elastic-net logistic regression by coordinate descent. Return the term weights, length weight and bias."""
    labels = design["label"].to_numpy()
    lengths = _log_length(design["length"].to_numpy())
    columns = pc.list_flatten(design["columns"]).to_numpy()
    term_order = np.argsort(columns, kind="stable")
    rows = pc.list_parent_indices(design["columns"]).to_numpy()[term_order]
    columns = columns[term_order]
    values = pc.list_flatten(design["values"]).to_numpy()[term_order]
    term_offsets = np.searchsorted(columns, np.arange(num_terms + 1))
    weights = np.zeros(num_terms)
    length_weight = 0.0
    bias = 0.0
    margins = np.zeros(len(labels))

    def update_weight(
        weight: float,
        indices: np.ndarray | slice,
        feature: np.ndarray,
        l1: float,
        lower_bound: float,
    ) -> float:
        scores = _sigmoid(margins[indices])
        gradient = feature @ (scores - labels[indices]) + l1 + L2_PENALTY * weight
        hessian = feature**2 @ (scores * (1 - scores)) + L2_PENALTY
        step = max(min(-gradient / hessian, 1.0), -1.0, lower_bound - weight)
        margins[indices] += step * feature
        return weight + step

    for _ in range(SWEEPS):
        bias = update_weight(bias, slice(None), np.ones(len(labels)), 0.0, -np.inf)
        # Constrain the length weight to be non-positive, so length can only lower a score.
        length_weight = -update_weight(
            -length_weight, slice(None), -lengths, L1_PENALTY, 0.0
        )
        neg_gradient = np.bincount(
            columns, values * (labels - _sigmoid(margins))[rows], num_terms
        )
        for term in np.flatnonzero((weights > 0) | (neg_gradient > L1_PENALTY)):
            term_slice = slice(term_offsets[term], term_offsets[term + 1])
            weights[term] = update_weight(
                weights[term], rows[term_slice], values[term_slice], L1_PENALTY, 0.0
            )
    return weights, length_weight, bias
