"""Tests for main-text extraction, using entropy where semantic markup is absent. All sites are synthetic."""

from __future__ import annotations

import html
import math
import random
import re
import time

import pytest
from pyspark.sql.functions import lit

from martflow.llm import queries
from martflow.llm.outline import Outline
from martflow.llm.style_tree import PruningConfig, extract_main_text, site_style_trees
from tests.llm import corpus

PAGES_SCHEMA = "doc_id long, url string, html string"
LEGAL_BOILERPLATE = (
    "All rights reserved, and more of them than anyone could wish for. " * 30
)

# No tag, class or ID identifies the article, and the first two layouts also have no headline.
NON_SEMANTIC_LAYOUTS = [
    "<div><div>Home News Sport</div><div>{body}<div>Tell a friend</div></div><div>{legal}</div></div>",
    "<table><tr><td>Home News<td>{body}<td><p>{slogan}</table><p class=q>{legal}",
    "<div id=x><h1>The Site</h1></div><div class=k7><h1>{title}</h1><div class=k8>{body}</div><div class=k9>Print</div>"
    "</div><div class=k2><p>{chatter}</p></div><div class=k3>{legal}<span>{slogan}</span></div>",
]
SEMANTIC_LAYOUTS = [
    "<header><h1>Site</h1></header><nav>Home</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{chatter}</aside></article><section id=comments><article>{legal}</article></section></main><footer>Us",
    "<div class='cookieBar'>{legal}</div><div class='page with-sidebar'><h1><a href=/>{title}</a></h1>{body}"
    "<div class=ad>{chatter}</div><form><p>Sign up</form><ul><li><a href=/a>{chatter}</a></ul></div>",
    "<form><div role=navigation>Home</div><div><h1>{title}</h1><div>{body}</div></div><p>Imprint</form>",
]


def make_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text."""
    title, filler, *paragraphs = (
        " ".join(corpus.generate_words(rng, rng.randint(8, 16)))
        for _ in range(rng.randint(5, 9))
    )
    paragraphs += ["A line that many articles end with."] * (rng.random() < 0.7)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    parts = {
        "title": title,
        "body": body,
        "chatter": filler,
        "legal": LEGAL_BOILERPLATE,
        "slogan": rng.choice(["Buy", "Sell"]),
    }
    return layout.format(**parts), "\n\n".join(
        [title] * ("{title}" in layout) + paragraphs
    )


def extract_texts(
    spark, pages: list[tuple], *pruning: PruningConfig, **options: object
) -> list[str]:
    pages_df = corpus.table(
        spark, [(doc_id, *page) for doc_id, page in enumerate(pages)], PAGES_SCHEMA
    ).withColumn("text", lit(0))
    return corpus.collect_by_doc_id(
        extract_main_text(pages_df, *pruning, **options), "text"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "a<b>b</b> &amp;lt; &eacute;&#x41;&nbsp;\n c<br>d<br> <BR/>e",
            ["ab &lt; éA c d", "e"],
        ),
        (
            "<title>t</title><script>'</p>'</script><STYLE>p{}</style >x<!-- <p>no --> < y<?pi?>",
            ["x < y"],
        ),
        (
            "<p title='a>b'>one<p><b>two<br><ul><li>three<li>four</ul>five</div></p>six",
            "one two three four five six",
        ),
        (
            "a<button>b<span>c</span></button><span hidden><span>d</span>e</span><svg/>f<div hidden>g</div>",
            ["af"],
        ),
        ("<table><tr><td>a<td>b<p>c<tr><th>d</table>e<p class='cut", "a b c d e"),
        ("kept<script>never closed", ["kept"]),
        pytest.param(
            f"&#{'9' * 5000};&#xD800;", ["\ufffd\ufffd"], id="impossible references"
        ),
    ],
)
def test_parses_blocks_from_malformed_and_hidden_markup(markup, blocks):
    assert [block.text for block in Outline(markup).blocks] == (
        blocks.split() if isinstance(blocks, str) else blocks
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a b='", "<", "<!--", "</p>", "<script ", "<td><p>x", "<i hidden>"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    Outline(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_node_importance_equals_style_and_text_entropy(spark):
    menus = ["<p>a", "<p>a", "<p>a", "<p>a<p>b"] * 2
    slogans = "xxxxyyzw"
    pages = [
        (n, "//x://Site/", f"<div>{menus[n]}</div><ul>{slogans[n]}</ul><dl>{n}</dl>")
        for n in range(8)
    ]
    trees_df = site_style_trees(
        corpus.table(
            spark, [*pages, *[pages[0]] * 20, (9, "x://other", "<dl>0")], PAGES_SCHEMA
        )
    )

    def entropy(*counts: int) -> float:
        return -sum(count / 8 * math.log(count / 8, 8) for count in counts)

    menu_content_importance = 1 - (8 * math.log(8, 8) + 2 * math.log(2, 8)) / 10
    assert {(row.host, row.pages) for row in trees_df.collect()} == {("site", 8)}
    expected = [
        (1, 0, entropy(4, 2, 1, 1)),
        (1, 0, 1),
        (1, 0, 1),
        (2, entropy(6, 2), menu_content_importance),
    ]
    assert sorted(
        trees_df.select("styles", "presentation", "content").collect()
    ) == list(map(pytest.approx, expected))


@pytest.mark.parametrize("options", [{}, {"broadcast_nodes": 0}])
def test_entropy_alone_removes_boilerplate(spark, options):
    rng = random.Random(12)
    sites = [
        (f"http://site{n}.test/{page_id}", layout)
        for n, layout in enumerate(NON_SEMANTIC_LAYOUTS)
        for page_id in range(25)
    ]
    pages = [(url, *make_page(rng, layout)) for url, layout in sites]
    pages += [pages[0]] * 100
    actual = extract_texts(
        spark, [page[:2] for page in pages], PruningConfig(use_markup=False), **options
    )
    assert actual == [article for _, _, article in pages]


@pytest.mark.parametrize("options", [{}, {"broadcast_nodes": 0}])
def test_stored_trees_remove_boilerplate_with_one_page_per_host(
    spark, tmp_path, options
):
    rng = random.Random(8)
    entropy_only_config = PruningConfig(use_markup=False)
    path = str(tmp_path / "trees")
    sites = [
        (f"http://site{n}.test/", layout)
        for n, layout in enumerate(NON_SEMANTIC_LAYOUTS)
    ]
    previous_crawl = [
        (doc_id, url, make_page(rng, layout)[0])
        for url, layout in sites
        for doc_id in range(25)
    ]
    site_style_trees(
        corpus.table(spark, previous_crawl, PAGES_SCHEMA), entropy_only_config
    ).write.parquet(path)
    new_crawl = [(url, *make_page(rng, layout)) for url, layout in sites]
    new_crawl += [
        ("http://unheard.test/", "<p>Only this", "Only this"),
        (None, None, ""),
    ]
    pages = [page[:2] for page in new_crawl]
    articles = [page[2] for page in new_crawl]
    assert (
        extract_texts(
            spark, pages, entropy_only_config, trees=spark.read.parquet(path), **options
        )
        == articles
    )
    assert extract_texts(spark, pages, entropy_only_config) != articles


def test_templates_are_learned_per_host(spark):
    rng = random.Random(5)
    urls = ["http://lone.test/"] * 2 + ["http://busy.test/"] * 7
    pages = [(url, make_page(rng, NON_SEMANTIC_LAYOUTS[0])[0]) for url in urls]
    assert ["Home News Sport" in text for text in extract_texts(spark, pages)] == [
        True
    ] * 2 + [False] * 7


def test_semantic_markup_identifies_articles_on_single_page_hosts_and_excludes_comments(
    spark,
):
    rng = random.Random(7)
    pages = [
        (f"http://{min(page_id, 1)}.site{n}.test", *make_page(rng, layout))
        for n, layout in enumerate(SEMANTIC_LAYOUTS)
        for page_id in range(12)
    ]
    assert extract_texts(spark, [page[:2] for page in pages]) == [
        article for _, _, article in pages
    ]


def test_preserves_duplicate_articles_with_different_ads_or_titles(spark):
    body = " ".join(corpus.generate_words(random.Random(1), 60))
    template = (
        "<article><h1>Title {}</h1><div><p>{}</div></article><div class=ad>{}</div>"
    )
    pages = [
        ("http://a.test", template.format(0, body, variant)) for variant in range(9)
    ]
    pages += [
        ("http://b.test", template.format(variant, body, 0)) for variant in range(9)
    ]
    assert extract_texts(spark, pages) == [
        f"Title {variant}\n\n{body}" for variant in [0] * 9 + [*range(9)]
    ]


@pytest.mark.parametrize("options", [{}, {"broadcast_nodes": -1}])
def test_handles_edge_cases_and_empty_input(spark, options):
    pages = [
        (url, text)
        for url in (None, "no host", "http://a.test")
        for text in corpus.EDGE_CASE_TEXTS
    ]
    pages += [
        ("http://b.test", "<div>" * 5000 + "deep"),
        ("http://c.test", "<nav>Only a menu</nav>"),
    ]
    expected = [" ".join((text or "").split()) for _, text in pages[:-2]]
    assert extract_texts(spark, pages, **options) == [*expected, "deep", ""]
    assert extract_texts(spark, [], **options) == []


def test_query_returns_the_article_of_every_sample_page(spark, sample_data):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{sample_data}/pages.parquet").collect()
    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in pages
    ]
    assert sorted(
        map(tuple, queries.page_texts(spark, sample_data).collect())
    ) == sorted(expected)
