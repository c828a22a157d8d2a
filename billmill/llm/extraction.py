"""Main text extraction from web pages using gradient-boosted trees and DOM-constrained decoding.

The model predicts the log odds that each element and text block contains main text. Thresholding nodes
independently could select a paragraph inside a rejected sidebar, or an element without any of its
children. Decoding finds the most likely selection that is consistent with the DOM tree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from billmill.llm.boosting import BoostedTrees
from billmill.llm.dom import DomForest
from billmill.llm.dom_features import NodeTable
from billmill.llm.page_layouts import GeneratedPage
from billmill.llm.rows import seeded_sample
from billmill.llm.texts import iter_text_chunks
from billmill.workspace import ship_code_to_executors


def sample_landmark_examples(
    pages: DataFrame, max_pages: int = 300, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_pages`` pages and return ``html`` and ``main_text`` for those with landmark text."""

    def extract_landmark_text(htmls: pa.Array) -> pa.Array:
        texts = []
        for forest in map(DomForest, iter_text_chunks(htmls)):
            texts += _page_texts(forest, NodeTable(forest).landmark_text())
        return pa.array(texts, pa.string())

    ship_code_to_executors()
    sample = seeded_sample(
        pages.select("page_id", "html"), max_pages, seed, "page_id", pages.count()
    )
    return sample.select(
        "html", arrow_udf(extract_landmark_text, "string")("html").alias("main_text")
    ).filter("main_text != ''")


def generate_layout_examples(spark: SparkSession, num_pages: int = 3000) -> DataFrame:
    """Generate ``html`` and ``main_text`` for synthetic pages with varied layouts."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [GeneratedPage(seed) for seed in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [{"html": page.html, "main_text": page.main_text} for page in pages]
            )

    ship_code_to_executors()
    return spark.range(num_pages, numPartitions=4).mapInArrow(
        generate, "html string, main_text string"
    )


def fit_extractor(
    examples: DataFrame,
    max_nodes: int = 120_000,
    trees: int = 70,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Train on up to ``max_nodes`` nodes sampled from ``html``, labelled by ``main_text`` (one block per line)."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            main_texts = iter(batch["main_text"].to_pylist())
            for forest in map(DomForest, iter_text_chunks(batch["html"])):
                nodes = NodeTable(forest)
                has_main_text = (
                    nodes.subtree_sum(_align_text_blocks(forest, main_texts)) > 0
                )
                has_text = nodes.subtree_sum(nodes.is_text) > 0
                features = pa.array(
                    list(nodes.features()[has_text]), pa.list_(pa.float32())
                )
                yield pa.record_batch(
                    {"features": features, "label": has_main_text[has_text]}
                )

    ship_code_to_executors()
    nodes = examples.select("html", "main_text").mapInArrow(
        label_nodes, "features array<float>, label boolean"
    )
    sample = seeded_sample(nodes, max_nodes, seed, "features").toArrow()
    if not len(sample):
        raise ValueError("the examples have no text to learn from")
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    )
    return BoostedTrees.fit(
        feature_matrix, sample["label"].to_numpy(), trees, depth, rate=0.3, seed=seed
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the main text blocks of each full ``html`` page, one per line in document order.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block.
    If ``model`` is omitted, one is trained on :func:`sample_landmark_examples` and :func:`generate_layout_examples`.

    Null, empty and boilerplate-only pages yield an empty string, and malformed HTML is parsed on a best-effort
    basis. Duplicate rows are preserved, and an existing ``text`` column is replaced. Pages are never shuffled.
    """
    model = model or fit_extractor(
        sample_landmark_examples(pages).union(
            generate_layout_examples(pages.sparkSession)
        )
    )

    def extract(htmls: pa.Array) -> pa.Array:
        texts = []
        for forest in map(DomForest, iter_text_chunks(htmls)):
            nodes = NodeTable(forest)
            texts += _page_texts(
                forest,
                decode_tree(
                    nodes.parent, nodes.is_text, model.log_odds(nodes.features())
                ),
            )
        return pa.array(texts, pa.string())

    ship_code_to_executors()
    return pages.withColumn("text", arrow_udf(extract, "string")("html"))


def decode_tree(
    parents: np.ndarray, is_text: np.ndarray, log_odds: np.ndarray
) -> list[bool]:
    """Return the node mask that maximises the total log odds subject to tree constraints.

    Selecting a node requires its parent, and selecting an element requires at least one of its children.
    Parents must precede their children in the input, and a root is its own parent.
    """
    parents = parents.tolist()
    gains = log_odds.tolist()
    best_child = [-1] * len(gains)
    best_gain = np.where(is_text, 0.0, -np.inf).tolist()
    positive_gain = [0.0] * len(gains)
    for node in reversed(range(len(gains))):
        gains[node] += positive_gain[node] or best_gain[node]
        parent = parents[node]
        if parent != node:
            positive_gain[parent] += max(gains[node], 0.0)
            if gains[node] >= best_gain[parent]:
                best_child[parent], best_gain[parent] = node, gains[node]

    selected: list[bool] = []
    for node, parent in enumerate(parents):
        is_candidate = gains[node] > 0 or best_child[parent] == node
        selected.append(is_candidate and (parent == node or selected[parent]))
    return selected


def _page_texts(forest: DomForest, selected: list[bool] | np.ndarray) -> list[str]:
    pages = (range(root, forest.ends[root]) for root in forest.roots)
    return [
        "\n".join(
            forest.texts[node] for node in page if selected[node] and forest.texts[node]
        )
        for page in pages
    ]


def _align_text_blocks(
    forest: DomForest, main_texts: Iterator[str | None]
) -> np.ndarray:
    """Return a mask of text blocks that match the lines of their page's main text, in order."""
    is_main = np.zeros(len(forest.texts), bool)
    for root, main_text in zip(forest.roots, main_texts):
        blocks = set(forest.texts[root : forest.ends[root]])
        lines = [
            line
            for line in reversed((main_text or "").split("\n"))
            if line and line in blocks
        ]
        for node in range(root, forest.ends[root]):
            if lines and forest.texts[node] == lines[-1]:
                is_main[node] = True
                lines.pop()
    return is_main
