"""Main text: labelled pages, other layouts, and odd pages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.llm.extraction import MAIN, TreeModel, main_text, marginals, page_tree
from devpulse.llm.html_pages import LABELLED_PAGES
from tests.llm.cases import odd_rows, table

# Made up for the test; not among the labelled pages.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="cookie-banner notice"><p>Cookies are used on this page.</p></div><article><h1>Kites &amp; wind</h1><p>Fly   them
high.</p><script>var x = "</p>";</script><p>Wind <b>matters</b>&nbsp;most.<br>So wait for it.</p></article><aside><p>More on kites in our
shop.</p></aside><div id=comments><p>I liked this very much.</p></div><footer>&copy; Kites</footer></body></html>"""


def test_blocks_of_another_page(spark):
    text = table(spark, [(1, PAGE)], text="html").select(main_text(F.col("html"))).first()[0]
    assert text == "Kites & wind\n\nFly them high.\n\nWind matters most. So wait for it."


def test_head_without_end_tag():
    nodes = page_tree(PAGE)
    for start in ("<body>", ""):
        page = PAGE.replace("</head><body>", f"<meta charset=utf-8><noscript><img src=x></noscript>{start}")
        assert [n.text for n in page_tree(page) if n.text] == [n.text for n in nodes if n.text]


def test_omitted_end_tags_do_not_pile_up():
    for start, item, end in (("<ul>", "<li><p>a", "</ul>"), ("<table>", "<tr><td>a", "</table>"), ("<dl>", "<dt>a<dd><div>b", "</dl>"), ("", "<section>a", "")):
        nodes = page_tree(f"<article>{start}{item * 200}{end}</article><footer>f</footer>")
        assert next(n.parent for n in nodes if "tag=footer" in n.features) == 0
        items = {n.parent for n in nodes if n.features[0] in ("tag=li", "tag=tr", "tag=dt", "tag=dd")}
        assert len(items) == bool(start)


def test_each_labelled_page_from_the_others():
    right = total = 0
    for i, page in enumerate(LABELLED_PAGES):
        nodes = page_tree(page)
        found = set(TreeModel(LABELLED_PAGES[:i] + LABELLED_PAGES[i + 1:]).main_texts([nodes])[0])
        blocks = [n for n in nodes if n.text]
        right += sum((n.text in found) == (n.label == MAIN) for n in blocks)
        total += len(blocks)
    assert right / total > 0.85


# Layouts without the usual class names and sections, made up for the test.
LAYOUTS = {
    "own header": (
        "<nav><a href=/>Home</a></nav><article><header><h1>Low tide</h1></header><p>At low tide the old road to the island lies dry for two hours.</p>"
        "<footer>By the ferry office</footer></article><footer>&copy; Island</footer>",
        ["Low tide", "At low tide the old road to the island lies dry for two hours.", "By the ferry office"],
    ),
    "plain divs": (
        "<div><h1>Old boats</h1></div><div>Boats of wood need care every single year, or they rot where water stands.</div><div>Paint them.</div>",
        ["Old boats", "Boats of wood need care every single year, or they rot where water stands.", "Paint them."],
    ),
    "two paragraphs": ("<p>A first paragraph.</p><p>And a second one, a little longer than the first.</p>", ["A first paragraph.", "And a second one, a little longer than the first."]),
    "list of links": (
        "<nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav><article><h1>Reading list</h1><p>These are good books.</p><ul><li><a href=1>The tall tree</a></li>"
        "<li><a href=2>A river at night</a></li></ul><p>Ask in the shop for them.</p></article>",
        ["Reading list", "These are good books.", "The tall tree", "A river at night", "Ask in the shop for them."],
    ),
    "open button": (
        "<div><button>Menu</div><article><h1>Tea</h1><p>Tea is best when the water is hot, but not boiling.</p></article>",
        ["Tea", "Tea is best when the water is hot, but not boiling."],
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_plain_layouts(layout):
    html, wanted = LAYOUTS[layout]
    assert TreeModel().main_texts([page_tree(f"<html><body>{html}</body></html>")]) == [wanted]


def test_controls_end_with_what_is_around_them():
    texts = lambda html: [n.text for n in page_tree(html) if n.text]
    assert texts("<div><button><div>Menu</div> x</button>a</div>") == ["a"]
    assert texts("<div><button>Menu</div>a") == texts("<select><option>x<p>a") == texts("<p>a<svg><g>x</g></svg></p>") == ["a"]


def test_marginals_equal_trying_all_states():
    random = np.random.default_rng(5)
    parents = np.array([-1, 0, 0, 1, 1, 2, -1, 6])
    own, steps = random.normal(size=(8, 3)), random.normal(size=(3, 3))
    wanted, pairs, total = np.zeros((8, 3)), np.zeros((3, 3)), 0.0
    for states in product(range(3), repeat=8):
        inner = [(states[p], states[i]) for i, p in enumerate(parents) if p >= 0]
        weight = np.exp(own[range(8), states].sum() + sum(steps[x] for x in inner))
        total += weight
        wanted[range(8), states] += weight
        for x in inner:
            pairs[x] += weight
    found = marginals(parents, own, steps)
    assert np.allclose(found[0], wanted / total) and np.allclose(found[1], pairs / total)


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "x"
    pages = odd_rows(spark).select("text").union(spark.createDataFrame([(deep,), ("<p",), ("</div></p>&#xx;",), ("<article>",)], "text string"))
    found = pages.select("text", main_text(F.col("text")).alias("main")).collect()
    assert len(found) == 16 and all(r.main is not None for r in found)
    assert all(r.main == "" for r in found if not (r.text or "").strip())
