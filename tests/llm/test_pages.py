"""Main text of pages and web archives."""

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from starmart.llm import main_text, warc

# Made-up pages for these tests.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">The Site</a><h1>Site name</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- ad --><article><h1>Storm &amp; calm</h1><p><b>First
   words&nbsp;here.<br><p>Second <a href="/x">linked</a> block.</p><div class="ad">Buy now</div><ul><li>One<li>Two</ul>
<form><label>Mail</label><input></form><p>Last.</p></article><section id="comments"><h3>Comments</h3><p>Nice one!</p></section>
<aside><p>Read next</p></aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_without_the_rest():
    model = main_text.default_model()
    assert main_text.main_text(PAGE, model) == "Storm & calm\nFirst words here.\nSecond linked block.\nOne\nTwo\nLast."


STORY = "<h2>A long wait</h2><p>No one could say when it would open.</p><p>So they waited.</p><p>Then it did.</p>"


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("name", [
    "", "x7 css-1ab", "post has-sidebar", "post comments-open", "with-sidebar content", "legal-news", "news-alert", "ad-free",
    "post tag-promotion", "post category-legal", "ad-free post has-sidebar",
])
def test_joined_class_names_hide_no_text(tag, name):
    html = f'<header>The Site</header><nav><a href="/">Home</a></nav><{tag} class="{name}">{STORY}</{tag}><footer>The Site</footer>'
    assert main_text.main_text(f"<body>{html}</body>", main_text.default_model()).count("\n") == 3


@pytest.mark.parametrize("name", ["comments", "sidebar", "advert", "cookie-notice", "comment-list", "related-posts", "sidebar-widget"])
def test_other_blocks_go_even_if_they_look_like_text(name):
    other = f'<div class="{name}"><h3>More here</h3><p>Nice one, thanks for sharing.</p><p>I liked it. Very much so.</p></div>'
    assert main_text.main_text(f"<body><article>{STORY}</article>{other}</body>", main_text.default_model()).endswith("Then it did.")


def test_unclosed_elements_take_linear_time():
    start = time.process_time()
    main_text.read_page("<div>" * 12_000 + "</p>" * 12_000)
    assert time.process_time() - start < 1


@pytest.mark.parametrize("html, blocks", [
    ("<html><head><title>t</title><meta name=a><body><p>One<p>Two", ["One", "Two"]),
    ("<head><title>t</title><style>p{}</style><p>One", ["One"]),
    ("<head><title>t<body><p>One", ["One"]),
    ("<head><title>t</title>One", ["One"]),
    ("<body><div><button>Menu</div><p>One", ["One"]),
    ("<body><button>Menu<article><p>One</article><button>Top</button>Two", ["One", "Two"]),
    ("<body><select><option>A<p>One", ["One"]),
    ("<div><svg><path d=x></div>One<svg><title>t</title><p>Two", ["One", "Two"]),
    ("<div><object>Old</div>One", ["One"]),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> be.", ["Let x=1 be."]),
    # What has an end tag stays unseen up to it.
    ("<div><button><div>Menu</div>more</button><noscript></div>no</noscript><template><p>t</div>t</template>One</div>", ["One"]),
    ("<svg><svg><a>t</a></svg>t<foreignObject><p>t</p></foreignObject></svg>One", ["One"]),
])
def test_left_out_end_tags_hide_no_text(html, blocks):
    assert [text for _, text in main_text.read_page(html).blocks] == blocks


def test_marginals_equal_those_of_all_labellings():
    import itertools
    import math

    page = main_text.read_page("<div><p>a</p><section><p>b</p><p>c</p></section></div><p>d</p>")
    random.seed(1)
    found = [[str(i)] for i in range(len(page.elements))]
    model = main_text.ContentModel({str(i): random.uniform(-2, 2) for i in range(len(found))}, 0.7, 1.1, -0.4)
    pair = {(1, 1): 0.7, (0, 0): 1.1, (1, 0): -0.4, (0, 1): 0.0}  # parent, child
    total, main = 0.0, [0.0] * len(found)
    for labels in itertools.product((0, 1), repeat=len(found)):
        score = sum(model.weights[str(i)] for i, y in enumerate(labels) if y)
        score += sum(pair[labels[e.parent], labels[i]] for i, e in enumerate(page.elements) if i)
        total += math.exp(score)
        main = [m + y * math.exp(score) for m, y in zip(main, labels)]
    beliefs, _, _ = model.beliefs(page, found)
    assert [1 / (1 + math.exp(-b)) for b in beliefs] == pytest.approx([m / total for m in main])


def test_pages_with_odd_html(spark):
    rows = [(1, "u", None, 0), (2, None, "", 0), (None, "u", PAGE, 0), (None, "u", PAGE, 0), (3, "u", "<p>a<", 0), (4, "u", "<div>" * 3000 + "x", 0)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [r["page_id"] for r in found] == [r[0] for r in rows]
    assert [r["text"] for r in found][:2] == ["", ""] and all(r["n_chars"] == len(r["text"]) for r in found)


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges_in_order(runs):
    random.seed(runs)
    parts = [sorted(random.choices(range(30), k=random.randrange(12))) for _ in range(runs)]
    order = list(warc.merge(parts))
    assert sorted(order) == [(r, i) for r in range(runs) for i in range(len(parts[r]))]
    assert [(parts[r][i], r, i) for r, i in order] == sorted((parts[r][i], r, i) for r, i in order)


def test_archives_store_shared_payloads_once(spark, workdir):
    big, other = "x" * 1500, "é" * 500
    pages = [(1, "http://a.org/b", big), (2, "http://a.org/a", big), (9, "https://www.a.org/b", big), (3, None, None),
             (4, "http://[bad", other), (5, "u\r\nv", other), (6, "http://b.org", "small"), (7, "http://b.org", "small"), (None, "n", big)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, offset int").repartition(3)
    found = warc.archived(table, F.timestamp_seconds(F.lit(100) - F.col("page_id")), workdir).collect()
    keys = [(r["url_key"], r["captured"]) for r in found]
    assert keys == sorted(keys) and len(found) == len(pages)
    by_id = {r["page_id"]: r for r in found}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (by_id[i]["payload_bytes"], by_id[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r["refers_to"] for i, r in by_id.items() if r["record_type"] == "revisit"} == {1: 9, 2: 9, 4: 5}
    assert [r["page_id"] for r in found if r["url_key"] == "org,a)/b"] == [9, 1]
    with warc.reading(by_id[9]["archive"]) as source:  # any record can be read by its place
        source.seek(by_id[9]["offset"])
        assert next(warc.records(source))[3].endswith(big.encode())


def test_no_pages_give_an_empty_index(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived(empty, F.timestamp_seconds("page_id")).count() == 0
