"""Extract the tree model's node features from parsed pages, and its target states from labelled pages.

No feature depends on the words of a text, so a model transfers across languages.
"""

import numpy as np

from tillflow.llm import dom
from tillflow.llm.arrays import sizes_to_offsets, sizes_to_group_ids
from tillflow.llm.tree_model import Forest

# A wrapper is not content itself but has content among its descendants.
STATES = BOILERPLATE, WRAPPER, CONTENT = range(3)

_KIND_TO_INDEX = {kind: index for index, kind in enumerate(dom.KINDS)}
_SEMANTIC_KINDS = [
    _KIND_TO_INDEX[kind] for kind in ("article", "main", "header", "chrome")
]


class Pages:
    """The DOM nodes of a batch of pages as arrays. `blind` flags pages whose semantic tags and name hints are masked."""

    def __init__(self, trees: list[list[dom.Node]], blind: np.ndarray | None = None):
        self.nodes = [node for tree in trees for node in tree]
        sizes = [len(tree) for tree in trees]
        self._roots = sizes_to_offsets(sizes)[:-1]
        self.owners = sizes_to_group_ids(sizes)
        self._root_of = self._roots[self.owners]
        records = [
            (
                n.parent,
                n.end,
                n.depth,
                _KIND_TO_INDEX[n.kind],
                len(n.text),
                n.link_chars,
            )
            for n in self.nodes
        ]
        parents, ends, self._depths, kinds, self._chars, self._link_chars = np.array(
            records
        ).T
        self._parents, self._ends = parents + self._root_of, ends + self._root_of

        use_hints = (
            np.ones(len(self.nodes), bool) if blind is None else ~blind[self.owners]
        )
        self._kinds = np.where(
            use_hints | ~np.isin(kinds, _SEMANTIC_KINDS),
            kinds,
            _KIND_TO_INDEX["division"],
        )
        self._named_boilerplate = use_hints & [
            node.hint == dom.BOILERPLATE for node in self.nodes
        ]
        self._named_content = use_hints & [
            node.hint == dom.CONTENT for node in self.nodes
        ]

    def forest(self) -> Forest:
        chars = self._below(self._chars)
        blocks = self._below(self._is("text"))
        plain_chars = self._chars - self._link_chars
        page_plain_chars = self._below(plain_chars)[self._root_of]
        # Ignore a boilerplate hint such as sidebar-right on an element that contains the title and much of the text.
        has_article = (self._below(self._is("title") | self._is("main")) > 0) & (
            4 * self._below(plain_chars) > page_plain_chars
        )
        # Also ignore it on a wrapper around all sections of a page, such as a page-wide form.
        has_hint = self._named_boilerplate | self._named_content
        has_sections = (self._below(has_hint) > has_hint) | (
            self._below(plain_chars > 0) > 2
        )
        is_page_wrapper = (chars == chars[self._root_of]) & has_sections
        has_boilerplate_hint = self._named_boilerplate & ~has_article & ~is_page_wrapper
        in_boilerplate = self._above(has_boilerplate_hint) > 0
        articles = (self._is("article") | self._is("main")) & ~in_boilerplate
        in_article = self._above(articles) > 0
        in_hinted_content = self._above(self._named_content & ~in_boilerplate) > 0
        in_page_header = (
            (self._above(self._is("header")) > 0) & ~in_article & ~in_hinted_content
        )
        prose = (
            plain_chars
            * np.where(in_article, 8, 1 + 2 * in_hinted_content)
            // np.where(in_boilerplate | in_page_header, 50, 1)
        )
        titles, subtitles = (
            self._is(kind) & ~in_boilerplate & ~in_page_header
            for kind in ("title", "subtitle")
        )

        # A title counts only if its element also contains prose, which excludes the container of a site's name.
        headings = titles | subtitles
        has_body = (
            self._below(prose) > self._of_children(self._below(prose) * headings) + 20
        )
        has_title, has_heading = (
            (self._of_children(mask) > 0) & has_body for mask in (titles, headings)
        )
        # The core of a page is the element with the most prose directly in it or in its children.
        direct_prose = self._of_children(prose)
        scores = direct_prose * ~self._is("paragraph") + 0.7 * self._of_children(
            direct_prose * ~self._is("cell")
        )
        # A heading boosts its element's score, unless the element is just a section within its parent's own prose.
        has_heading_boost = has_heading & (
            scores >= scores[self._parents] * (self._depths > 1)
        )
        scores = (scores + 100 * (has_heading_boost | has_title)) * (
            1 + has_heading_boost + 2 * has_title
        )
        is_core = (scores > 0) & (scores == self._page_best(scores, np.maximum))
        in_core = self._above(is_core) > 0
        contains_core = self._below(is_core) > 0

        def build_relation_features(mask: np.ndarray) -> list[np.ndarray]:
            """Flag nodes that match `mask`, are inside a match, contain one, lie outside all, or are the core of a page with none."""
            in_match = self._above(mask) > 0
            contains_match = self._below(mask) > mask
            page_has_match = self._below(mask)[self._root_of] > 0
            return [
                mask,
                in_match & ~in_boilerplate,
                contains_match,
                page_has_match & ~in_match & ~contains_match,
                in_core & ~page_has_match,
            ]

        prose_share = self._below(prose) / np.maximum(
            self._below(prose)[self._root_of], 1
        )
        has_most_prose = (
            (prose_share > 0.6) & ~self._is("text") & ~self._is("paragraph")
        )
        link_density = self._below(self._link_chars) / np.maximum(chars, 1)
        in_prose_block = self._above(headings | self._is("paragraph")) > 0
        features = [
            *(self._kinds == index for index in range(len(dom.KINDS))),
            has_boilerplate_hint,
            self._named_content,
            in_boilerplate,
            in_hinted_content & ~in_boilerplate,
            in_page_header,
            self._below(plain_chars * ~(in_boilerplate | in_page_header))[self._root_of]
            == 0,
            *build_relation_features(articles),
            *build_relation_features(articles & self._is("article")),
            *build_relation_features(has_title),
            *build_relation_features(has_heading),
            *build_relation_features(
                has_most_prose & (self._of_children(has_most_prose) == 0)
            ),
            self._below(titles & in_core) > 0,
            self._passed(titles),
            is_core,
            in_core & ~in_boilerplate,
            contains_core & ~is_core,
            self._passed(is_core) & ~in_core,
            (self._of_children(is_core)[self._parents] > 0) & ~is_core,
            link_density * in_prose_block,
            link_density * ~in_prose_block,
            (link_density > 0.4) & ~in_prose_block,
            link_density[self._parents],
            chars == 0,
            np.log1p(chars) / 5,
            np.log1p(chars / np.maximum(blocks, 1)) / 5,
            prose_share,
        ]
        return Forest(self._parents, self._depths, np.array(features, float).T)

    def states(self) -> np.ndarray:
        """Return each node's state from its page's label attributes, falling back to a sole `article` or `main`.

        If a page has neither, all its nodes are labelled as boilerplate.
        """
        included = np.array([node.label == dom.CONTENT for node in self.nodes])
        excluded = np.array([node.label == dom.BOILERPLATE for node in self.nodes])
        unlabelled = self._below(included | excluded)[self._root_of] == 0
        allowed = self._above(excluded | self._named_boilerplate & unlabelled) == 0
        for kind in ("article", "main"):
            candidates = self._is(kind) & allowed & unlabelled
            included |= (
                candidates
                & (self._below(candidates) == 1)[self._root_of]
                & (self._below(included) == 0)[self._root_of]
            )
        # The root is never content, otherwise a page with little boilerplate would be extracted in full.
        is_content = (self._above(included) > 0) & allowed & (self._depths > 0)
        return np.select(
            [is_content, self._below(is_content) > 0], [CONTENT, WRAPPER], BOILERPLATE
        )

    def labelled(self) -> np.ndarray:
        """Return whether `states` finds any content in each page."""
        return self.states()[self._roots] != BOILERPLATE

    def _is(self, kind: str) -> np.ndarray:
        return self._kinds == _KIND_TO_INDEX[kind]

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def _above(self, mask: np.ndarray) -> np.ndarray:
        """Count the matches of `mask` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self._ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._parents, values * (self._depths > 0), len(values))

    def _passed(self, mask: np.ndarray) -> np.ndarray:
        """Return whether `mask` is set at or before each node within its page."""
        running_count = np.cumsum(mask)
        return running_count > (running_count - mask)[self._root_of]

    def _page_best(self, values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        return reducer.reduceat(values, self._roots)[self.owners]
