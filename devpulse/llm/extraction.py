"""Main text of web pages by a graphical model over the page's tree.

Each element and each block of text is in one of three states: main text, the rest (menus,
adverts, comments and so on), or, for elements, a mix of both. A state depends on the parent's
state and shows in features such as tag, class names, length and share of link text. Messages
passed up and down the tree give every block's exact probability of being main text. All weights
are learned from labelled pages by maximum likelihood.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.llm.html_pages import LABELLED_PAGES

MAIN, REST, MIXED = range(3)

# Elements whose text runs on within the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style title template noscript iframe object svg select textarea button".split())
# Start tags that can't stand in a control, so that one without an end tag ends there.
CONTROLS = frozenset(("select", "button"))
_NOT_IN_CONTROLS = frozenset("p h1 h2 h3 h4 h5 h6 article section main aside nav header footer ul ol dl table form blockquote pre figure".split())
# What may stand in a page's head besides hidden elements; anything else ends the head.
HEAD = frozenset("html head base basefont bgsound link meta".split())
# Open elements that a start tag ends with all inside them, and those that it doesn't reach out of.
_CELLS, _ROWS = {"td", "th"}, {"tr", "td", "th", "caption", "colgroup"}
_GROUPS = {"thead", "tbody", "tfoot"}
_PARTS = {"table", "td", "th", "article", "aside", "section", "nav", "main", "blockquote", "form", "fieldset", "figure", "details"}
CLOSES = {
    "li": ({"li"}, _PARTS | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _PARTS | {"dl"})),
    **dict.fromkeys(("td", "th"), (_CELLS, {"tr", "table"})),
    "tr": (_ROWS, _GROUPS | {"table"}),
    **dict.fromkeys(_GROUPS, (_ROWS | _GROUPS, {"table"})),
}
# Words in class and id that tell what an element is for.
HINTS = {
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs topbar toolbar pagination",
    "footer": "footer foot copyright",
    "header": "header masthead logo",
    "aside": "sidebar aside related share social widget tags recommended",
    "comments": "comment comments reply respond discussion",
    "notice": "notice cookie cookies consent alert popup modal gdpr",
    "form": "form login subscribe newsletter signup search",
    "main": "content article post entry main story body text",
}
_HINT = {word: kind for kind, words in HINTS.items() for word in words.split()}


@dataclass
class Node:
    parent: int
    features: list[str]
    label: int | None = None
    text: str | None = None
    size: int = 0  # letters below, and those of them in links
    linked: int = 0


class _Tree(HTMLParser):
    """Nodes of a page in document order; text blocks are leaves."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["tag=#page"])]
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.depths: dict[str, list[int]] = defaultdict(list)  # where each tag is open, outermost first
        self.hidden: str | None = None
        self.inside: list[str] = []  # what is open within the hidden element
        self.in_head = False
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden in CONTROLS and tag in _NOT_IN_CONTROLS:
            self.hidden = None
        if self.hidden:
            if tag not in VOID:
                self.inside.append(tag)
            return
        self.in_head = tag == "head" or self.in_head and tag in HEAD | HIDDEN
        if self.in_head and tag in HEAD:
            return
        if tag in HIDDEN:
            self.hidden, self.inside = tag, []
            return
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.pieces.append("\n")
            return
        self.end_block()
        if self.open[-1][0] == "p":
            self.close_from(len(self.open) - 1)
        if tag in CLOSES:
            ended, around = CLOSES[tag]
            limit = max((self.depths[t][-1] for t in around if self.depths[t]), default=0)
            self.close_from(min((self.depths[t][-1] for t in ended if self.depths[t] and self.depths[t][-1] > limit), default=len(self.open)))
        known = dict(attrs)
        names = re.findall(r"[a-z]+", f"{known.get('class')} {known.get('id')} {known.get('role')}".lower())
        hints = {_HINT[n] for n in names if n in _HINT}
        node = Node(self.open[-1][1], [f"tag={tag}", f"tag={tag} in={self.open[-1][0]}", *(f"hint={h}" for h in sorted(hints))])
        node.label = {"main": MAIN, "rest": REST}.get(known.get("data-is") or "", self.nodes[node.parent].label)
        self.nodes.append(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append((tag, len(self.nodes) - 1))

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop()[0]].pop()

    def handle_endtag(self, tag: str) -> None:
        if self.hidden and tag != self.hidden:
            if tag in self.inside[-64:]:
                while self.inside.pop() != tag:
                    pass
                return
            if self.hidden not in CONTROLS or not self.depths[tag]:
                return
            self.hidden = None  # the element around a control ends, and the control with it
        if self.hidden:
            self.hidden = None
        elif self.in_head:
            self.in_head = tag != "head"
        elif tag in INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
        else:
            self.end_block()
            if self.depths[tag]:  # a stray end tag closes nothing
                self.close_from(self.depths[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.in_head = self.in_head and data.isspace()
            self.pieces.append(data)
            self.linked += len(data) if self.in_link else 0

    def end_block(self) -> None:
        text, linked = " ".join("".join(self.pieces).split()), self.linked
        self.pieces, self.linked, self.in_link = [], 0, 0
        if text:
            parent = self.open[-1][1]
            features = [f"in={self.open[-1][0]}", f"sentence={text[-1] in _SENTENCE_ENDS}"]
            self.nodes.append(Node(parent, features, self.nodes[parent].label, text, len(text), min(linked, len(text))))


_SENTENCE_ENDS = frozenset(".!?:;\u2026\"\u201d\u00bb)\u3002\uff01\uff1f\u0964")


def page_tree(html: str) -> list[Node]:
    """Nodes of a page, parents first; elements without text below are left out."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree.end_block()
    nodes = tree.nodes
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
        nodes[node.parent].linked += node.linked
    # Where the title stands tells more than any size: menus come before it.
    titles = [next((i for i, n in enumerate(nodes) if n.size and n.features[0] == f"tag={tag}"), 0) for tag in ("h1", "h2")]
    title = titles[0] or titles[1]
    around, up = set(), title
    while up > 0:
        around.add(up)
        up = nodes[up].parent
    places, kept = {-1: -1}, []
    for i, node in enumerate(nodes):
        if node.size or not i:
            title_is = "nowhere" if not title else "inside" if i in around else "below" if i < title else "above"
            places[i] = len(kept)
            node.parent = places[node.parent]
            kind = "block" if node.text is not None else "element"
            share = node.linked / max(1, node.size)
            links = "none" if share < 0.05 else "some" if share < 0.5 else "most"
            # Sizes in steps of a factor of four, up to 256 letters.
            node.features += [kind, f"{kind} links={links}", f"{kind} size={min(4, node.size.bit_length() // 2)}", f"{kind} title={title_is}"]
            kept.append(node)
    return kept


def _levels(parents: np.ndarray) -> list[np.ndarray]:
    """Nodes by their depth in the tree; parents come before their children."""
    depth, up = [], parents.tolist()
    for parent in up:
        depth.append(depth[parent] + 1 if parent >= 0 else 0)
    depth = np.array(depth)
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.cumsum(np.bincount(depth))[:-1])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def marginals(parents: np.ndarray, own: np.ndarray, steps: np.ndarray, levels: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Exact probabilities of each node's state, and of all steps from a parent's state to a child's, summed.

    ``own`` has each node's potentials and ``steps`` those of a parent's and a child's state, all
    as logarithms. Several trees may be given at once; a root's parent is -1.
    """
    levels = levels or _levels(parents)
    up, sent = own.copy(), np.zeros_like(own)
    for rows in levels[:0:-1]:
        sent[rows] = _log_sum(up[rows, None, :] + steps, 2)
        np.add.at(up, parents[rows], sent[rows])
    belief, pairs = up, np.zeros_like(steps)
    belief[levels[0]] -= _log_sum(belief[levels[0]], 1)[:, None]
    for rows in levels[1:]:
        above = belief[parents[rows]] - sent[rows]
        joint = above[:, :, None] + steps + up[rows, None, :]
        joint -= _log_sum(joint.reshape(len(rows), -1), 1)[:, None, None]
        belief[rows] = _log_sum(joint, 1)
        pairs += np.exp(joint).sum(0)
    return np.exp(belief), pairs


def _variants(page: str) -> Iterator[str]:
    """A labelled page as it is, without class names, and with nothing but plain ``div`` sections."""
    yield page
    plain = re.sub(r"\s(?:class|id)=(?:\"[^\"]*\"|[^\s>]*)", "", page)
    yield plain
    yield re.sub(r"(</?)(?:main|article|section|aside|nav|header|footer)\b", r"\1div", plain)


class TreeModel:
    """Potentials of each feature and of the step from a parent's state to a child's."""

    def __init__(self, pages: Sequence[str] = LABELLED_PAGES, rounds: int = 300, decay: float = 0.005):
        trees = [page_tree(v) for page in pages for v in _variants(page)]
        self.known = {f: i for i, f in enumerate(sorted({f for nodes in trees for n in nodes for f in n.features}))}
        self.weights, self.steps = np.zeros((len(self.known), 3)), np.zeros((3, 3))
        if not trees:
            return
        states = np.concatenate([self._states(nodes) for nodes in trees])
        parents, node, feature, blocks = self._arrays(trees)
        levels, inner = _levels(parents), parents >= 0
        right = np.eye(3)[states]
        right_steps = np.zeros((3, 3))
        np.add.at(right_steps, (states[parents[inner]], states[inner]), 1)
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)]
        for _ in range(rounds):  # gradient steps on the penalised likelihood, scaled by past gradients
            found, found_steps = marginals(parents, self._own(len(parents), node, feature, blocks), self.steps, levels)
            change = np.zeros_like(self.weights)
            np.add.at(change, feature, (right - found)[node])
            for value, gradient, square in zip((self.weights, self.steps), (change, right_steps - found_steps), squares):
                gradient = gradient - decay * len(trees) * value
                square += gradient**2
                value += 0.5 * gradient / np.sqrt(square)

    @staticmethod
    def _states(nodes: list[Node]) -> list[int]:
        """Labelled states: an element with both kinds of text below is mixed."""
        below = [0] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            if nodes[i].text is not None:
                below[i] = 1 if nodes[i].label == MAIN else 2
            if nodes[i].parent >= 0:
                below[nodes[i].parent] |= below[i]
        return [(REST, MAIN, REST, MIXED)[b] for b in below]

    def _arrays(self, trees: list[list[Node]]) -> tuple[np.ndarray, ...]:
        """Parents of all trees' nodes, pairs of node and feature, and which nodes are blocks of text."""
        parents, node, feature, blocks, first = [], [], [], [], 0
        for nodes in trees:
            for i, n in enumerate(nodes, first):
                parents.append(n.parent + first if n.parent >= 0 else -1)
                blocks.append(n.text is not None)
                for f in n.features:
                    if f in self.known:
                        node.append(i)
                        feature.append(self.known[f])
            first += len(nodes)
        return np.array(parents), np.array(node, int), np.array(feature, int), np.array(blocks)

    def _own(self, n: int, node: np.ndarray, feature: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        own = np.stack([np.bincount(node, self.weights[feature, s], n) for s in range(3)], 1)
        own[blocks, MIXED] = -50.0  # a block is in one state
        return own

    def main_texts(self, trees: list[list[Node]]) -> list[list[str]]:
        """Of each tree, the blocks more likely main text than not."""
        if not trees:
            return []
        parents, node, feature, blocks = self._arrays(trees)
        likely = marginals(parents, self._own(len(parents), node, feature, blocks), self.steps)[0][:, MAIN] > 0.5
        chosen = iter((likely & blocks).tolist())
        return [[n.text for n, main in zip(nodes, chosen) if main] for nodes in trees]


@lru_cache(maxsize=4)
def _model(pages: tuple[str, ...]) -> TreeModel:
    return TreeModel(pages)


def main_text(html: Column, pages: Sequence[str] = LABELLED_PAGES) -> Column:
    """Main text of an HTML column: blocks in page order, parted by an empty line.

    Character references are decoded, and white space within a block becomes one space. A null or
    empty page, and one without main text, gives an empty text. ``pages`` are labelled examples.
    """
    model = _model(tuple(pages))  # learned once, and sent to the tasks

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        texts = []
        for at in range(0, len(column), 32):
            trees = [page_tree(x.as_py() or "") for x in column[at:at + 32]]
            texts += ["\n\n".join(found) for found in model.main_texts(trees)]
        return pa.array(texts, pa.string())

    return extract.asNondeterministic()(html)
