"""HTML extraction: boosted trees judge the nodes of a page, and a decoder reconciles them.

Every element is described by its tag, the words in its attributes, its depth, what its
subtree holds and how it compares with its siblings. Gradient-boosted trees estimate whether
it holds main text. The decoder then picks the best consistent choice for the whole page: a
dropped element takes its subtree along, so no part is kept below a part that is not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from roadstats.llm.batches import bound_batches
from roadstats.llm.layouts import ARTICLE_NAMES, OTHER_NAMES, labelled_pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style template noscript svg iframe object canvas select textarea button".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Start tags that end an open element of the second kind, up to the element that bounds it.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BOUNDS = frozenset("ul ol dl table div section article main aside nav header footer body td th form blockquote".split())
TAG_GROUPS = (
    ("article", "main"),
    ("nav", "menu"),
    ("aside",),
    ("footer",),
    ("header",),
    ("form", "fieldset", "dialog"),
    ("p", "blockquote", "pre", "figcaption"),
    ("h1", "h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "dl"),
    ("li", "dt", "dd"),
    ("table", "tbody", "tr", "td", "th"),
    ("div", "section"),
    ("body", "html"),
)
NAME_GROUPS = (ARTICLE_NAMES, *OTHER_NAMES.values())
_WORDS = re.compile(r"[a-z]+")
_NAME_WORDS = [frozenset(w for name in group for w in _WORDS.findall(name)) for group in NAME_GROUPS]
#: Words that say nothing about the kind of block on their own.
_VAGUE = frozenset(("body", "box", "list", "bar", "page", "site", "text"))
#: Generated pages that the trees learn from: the bound on the training sample.
TRAINING_PAGES = 300


class Tree(HTMLParser):
    """The elements of a page as parallel lists, and its text pieces with their element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.main = ["#root"], [0], [""], [True]
        self.pieces: list[tuple[int, int, str]] = []
        self.open, self.silent, self.block = [0], 0, 0
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()

    def _end_top(self) -> None:
        tag = self.tags[self.open.pop()]
        self.open_tags[tag] -= 1
        self.silent -= tag in SILENT
        self.block += tag not in INLINE

    def _end(self, tags: tuple[str, ...], bounds: frozenset[str]) -> None:
        """Close up to the innermost open element of `tags`, if no bound comes first."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[place]]
            if tag in tags:
                while len(self.open) > place:
                    self._end_top()
                return
            if tag in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self._end(CLOSES[tag], BOUNDS)
        elif tag not in INLINE and tag not in SILENT:
            self._end(("p",), BOUNDS)
            if tag == "body":
                self._end(("head",), frozenset())
        if tag in VOID:
            if tag == "br":
                self.pieces.append((self.open[-1], self.block, " "))
            self.block += tag == "hr"
            return
        values = dict(attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(" ".join(values.get(k) or "" for k in ("class", "id", "role", "aria-label")).lower())
        self.main.append("data-main" in values)
        self.open.append(len(self.tags) - 1)
        self.open_tags[tag] += 1
        hidden = "hidden" in values or "display:none" in (values.get("style") or "").replace(" ", "")
        if hidden:
            self.names[-1] += " hidden"
        self.silent += tag in SILENT
        self.block += tag not in INLINE

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), BOUNDS - {tag} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append((self.open[-1], self.block, data))


@lru_cache(10_000)
def _marks(tag: str, names: str) -> int:
    """A bit for each group that the tag or a word of the names belongs to."""
    words = set(_WORDS.findall(names))
    found = [tag in group for group in TAG_GROUPS] + [bool(words & (group - _VAGUE)) for group in _NAME_WORDS] + ["hidden" in words]
    return sum(1 << i for i, yes in enumerate(found) if yes)


def features(tree: Tree) -> np.ndarray:
    """One row of numbers per element. Inline elements count as text of the block around."""
    n = len(tree.tags)
    parents = np.array(tree.parents)
    own = np.zeros((n, 5))  # characters, words, sentence signs, characters in links, elements
    own[:, 4] = [tag not in INLINE for tag in tree.tags]
    in_link = np.zeros(n, bool)
    depth = np.zeros(n)
    holder = list(range(n))
    for i in range(1, n):
        in_link[i] = in_link[parents[i]] or tree.tags[i] == "a"
        depth[i] = depth[parents[i]] + own[i, 4]
        if not own[i, 4]:
            holder[i] = holder[parents[i]]
    for node, _, text in tree.pieces:
        size = len(text.strip())
        own[holder[node], :4] += size, text.count(" ") + (size > 0), text.count(".") + text.count(","), size * in_link[node]
    whole = own.copy()
    for i in range(n - 1, 0, -1):
        whole[parents[i]] += whole[i]
    siblings = np.bincount(parents[1:], weights=own[1:, 4], minlength=n)[parents]
    chars, words, signs, linked, elements = whole.T
    of_parent = chars / np.maximum(1, chars[parents])
    numbers = np.stack(
        [
            depth,
            siblings,
            np.log1p(chars),
            np.log1p(own[:, 0]),
            chars / np.maximum(1, elements),
            words / np.maximum(1, elements),
            signs / np.maximum(1, words),
            linked / np.maximum(1, chars),
            of_parent,
            chars / np.maximum(1, chars[0]),
        ],
        axis=1,
    )
    marks = [_marks(tag, names) for tag, names in zip(tree.tags, tree.names, strict=True)]
    above = [0] * n
    for i in range(1, n):
        above[i] = above[tree.parents[i]] | marks[tree.parents[i]]
    bits = np.arange(len(TAG_GROUPS) + len(_NAME_WORDS) + 1)
    flags = [(np.array(m)[:, None] >> bits) & 1 for m in (marks, above)]
    return np.concatenate([numbers, *flags], axis=1)


class BoostedTrees:
    """Fitted trees as arrays, so that tasks can judge many nodes at once."""

    def __init__(self, model):
        self.weights, self.trees = model.treeWeights, [self._flat(t._call_java("rootNode")) for t in model.trees]

    @staticmethod
    def _flat(root) -> np.ndarray:
        """Rows of (feature or -1, threshold, left, right, value)."""
        rows: list[list[float]] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([-1, 0, at, at, node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                rows[at][:2] = split.featureIndex(), split.threshold()
                rows[at][2] = add(node.leftChild())
                rows[at][3] = add(node.rightChild())
            return at

        add(root)
        return np.array(rows)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(x)), np.arange(len(x))
        for weight, tree in zip(self.weights, self.trees, strict=True):
            at = np.zeros(len(x), np.int64)
            while (inner := tree[at, 0] >= 0).any():
                left = x[every, tree[at, 0].astype(np.int64)] <= tree[at, 1]
                at = np.where(inner, np.where(left, tree[at, 2], tree[at, 3]), at).astype(np.int64)
            total += weight * tree[at, 4]
        return 2 * total


def decode(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """The most likely set of kept elements in which every kept element's parent is kept."""
    gain = odds.astype(float).copy()
    for i in range(len(gain) - 1, 0, -1):
        gain[parents[i]] += max(gain[i], 0.0)
    kept = gain > 0
    kept[0] = True
    for i in range(1, len(kept)):
        kept[i] &= kept[parents[i]]
    return kept


def blocks_of(tree: Tree, kept: np.ndarray) -> str:
    """Text of the kept elements: white space made single, blocks apart by an empty line."""
    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.pieces:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    cleaned = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in cleaned if text)


@cache
def main_text_model(spark: SparkSession, pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Boosted trees fitted to the elements of `pages` generated pages."""
    rows = []
    for html in labelled_pages(pages):
        tree = Tree(html)
        block = [t not in INLINE for t in tree.tags]
        rows += [(float(y), Vectors.dense(x)) for x, y, b in zip(features(tree).tolist(), tree.main, block, strict=True) if b]
    sample = spark.createDataFrame(rows, ["label", "features"]).cache()
    model = BoostedTrees(GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.4, seed=1).fit(sample))
    sample.unpersist()
    return model


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page; a null or empty page has none."""
    trees = [Tree(html or "") for html in pages]
    if not trees:
        return []
    odds = model.log_odds(np.concatenate([features(tree) for tree in trees]))
    # Inline elements go with the block around them.
    odds[[tag in INLINE for tree in trees for tag in tree.tags]] = 1e-6
    parts = np.split(odds, np.cumsum([len(tree.tags) for tree in trees])[:-1])
    return [blocks_of(tree, decode(tree.parents, own)) for tree, own in zip(trees, parts, strict=True)]


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, its main text and the text's length in code points."""
    bound_batches(pages.sparkSession)
    sent = pages.sparkSession.sparkContext.broadcast(main_text_model(pages.sparkSession))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for start in range(0, batch.num_rows, 64):
                texts += extract(batch["html"][start : start + 64].to_pylist(), sent.value)
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(work, "page_id long, url string, text string, n_chars long")
