"""DOM node features for the extraction model, vectorised over a batch of pages."""

import numpy as np

from billmill.llm.dom import ROLES, SHAPES, DomForest


class NodeTable:
    """Columnar representation of the nodes in a DOM forest."""

    def __init__(self, forest: DomForest):
        self.parent, self.depth, self.shape, self.roles, self.linked, self.tags = (
            np.array(forest.facts).T
        )
        self.end = np.array(forest.ends)
        self.chars = np.array([len(text) for text in forest.texts])
        self.node = np.arange(len(self.end))
        self.roots = np.array(forest.roots)
        self.page = np.searchsorted(self.roots, self.node, side="right") - 1
        self.root = self.roots[self.page]
        self.is_text = self.chars > 0
        self.total_chars = self.subtree_sum(self.chars)
        self.share = self.total_chars / np.maximum(self.total_chars[self.root], 1)
        self.has_title = (
            self.subtree_sum(
                (self.shape == SHAPES["title"]) & (self.linked < self.chars)
            )
            > 0
        )
        # A wrapper around the title and much of the page's text is not boilerplate, even if named e.g. "has-sidebar".
        has_content_role = self.roles & ROLES["content"] > 0
        is_wrapper = self.has_title & (
            self.share > np.where(has_content_role, 0.25, 0.7)
        )
        is_wrapper |= (self.share == 1) & (
            self.subtree_sum(self.roles == ROLES["content"]) > 0
        )
        self.is_furniture = (self.roles & ~ROLES["content"] > 0) & ~is_wrapper
        self.is_content = has_content_role & ~self.is_furniture & (self.total_chars > 0)

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[self.node]

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor (including itself), or the page root if there is none."""
        ancestors = np.where(flags, self.node, self.parent)
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def lies_in(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are flagged or have a flagged ancestor."""
        return flags[self.nearest(flags)]

    def landmark_text(self) -> np.ndarray:
        """Return a mask of text blocks inside an ``article`` or ``main`` landmark, excluding boilerplate."""
        return (
            self.is_text
            & self.lies_in(self.shape == SHAPES["landmark"])
            & ~self.lies_in(self.is_furniture)
        )

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node."""
        chars = self.total_chars
        share = self.share
        has_title = self.has_title
        blocks = self.subtree_sum(self.is_text)
        link_density = self.subtree_sum(self.linked) / np.maximum(chars, 1)
        density = [
            chars,
            blocks,
            share,
            link_density,
            chars / (1 + self.subtree_sum(self.tags)),
            chars / (1 + blocks),
        ]

        # A text block's sibling features are based on its enclosing element.
        element = np.where(self.is_text, self.parent, self.node)
        parent = self.parent[element]
        siblings = np.bincount(self.parent, chars > 0, len(chars))[parent]
        paragraphs = np.bincount(
            self.parent, self.shape == SHAPES["paragraph"], len(chars)
        )[parent]
        sibling_features = [
            siblings,
            paragraphs / np.maximum(siblings, 1),
            chars / np.maximum(chars[parent], 1),
            chars[parent] / np.maximum(siblings, 1),
            (element - parent) / (self.end[parent] - parent),
            link_density[parent],
            share[parent],
        ]

        nearest_boilerplate = self.nearest(self.is_furniture)
        in_boilerplate = self.lies_in(self.is_furniture)
        in_content = self.lies_in(self.is_content & ~in_boilerplate)
        markup = [
            *(self.roles[element] & role > 0 for role in ROLES.values()),
            *(self.shape == shape for shape in SHAPES.values()),
            in_boilerplate,
            in_content,
            in_content & ~in_boilerplate,
            np.where(in_boilerplate, share[nearest_boilerplate], -1),
            self.subtree_sum(self.chars * (in_content & ~in_boilerplate))
            / np.maximum(chars, 1),
            self.subtree_sum(self.chars * ~in_boilerplate) / np.maximum(chars, 1),
            self.subtree_sum(in_content)[self.root] > 0,
            self.subtree_sum(self.is_content) > 0,
        ]

        position = [
            self.is_text,
            self.depth,
            (self.node - self.root) / (self.end[self.root] - self.root),
        ]
        position += [
            has_title,
            has_title[parent],
            has_title[self.root],
            *self._beside_densest(in_boilerplate, density),
        ]
        return np.stack(
            [*density, *sibling_features, *markup, *position],
            axis=1,
            dtype=np.float32,
            casting="unsafe",
        )

    def _beside_densest(
        self, in_boilerplate: np.ndarray, density: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Compute features for each node relative to the densest element on its page.

        The densest element is the one whose own paragraphs have the most non-link text. A node's branch
        is its outermost enclosing element that does not contain the densest element.
        """
        container = np.where(
            self.shape >= SHAPES["title"], self.parent[self.parent], self.parent
        )
        weight = np.where(in_boilerplate, 0.01, 1.0) * (
            self.chars - self.linked + 20 * self.is_text
        )
        text_scores = np.bincount(
            container, weight * (self.linked < self.chars), len(container)
        )
        densest = np.lexsort((-text_scores, self.page))[self.root]
        contains_densest = (self.node <= densest) & (densest < self.end)
        branch = self.nearest(contains_densest[self.parent])
        title_ancestor = self.nearest(self.has_title)[densest]
        return [
            (densest <= self.node) & (self.node < self.end[densest]),
            (title_ancestor <= self.node)
            & (self.node < self.end[title_ancestor])
            & (self.share[title_ancestor] < 1),
            contains_densest,
            self.depth[densest] - self.depth[branch],
            self.shape[branch],
            self.has_title[branch],
            self.has_title[densest],
            self.subtree_sum(self.shape == SHAPES["heading"])[branch],
            *(feature[branch] for feature in density),
            self.end <= densest,
            self.depth - self.depth[densest],
            text_scores[densest],
        ]
