"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import re
from functools import reduce
from html import unescape
from random import Random

import pytest

from lineflow.llm import frames, queries
from lineflow.llm.articles import find_article_slots
from lineflow.llm.extraction import extract_main_text, induce_wrappers
from lineflow.llm.markup import TextBlock, tokens
from lineflow.llm.wrappers import (
    Term,
    generalise,
    build_page_wrapper,
    annotate_from_wrapper,
)
from lineflow.session import create_small_df
from tests.llm.support import (
    assert_colliding_columns_preserved,
    prose,
    add_colliding_columns,
)
from tests.support import connect_duckdb, collect_as_dicts, values

PAGES_SCHEMA = "page_id long, url string, html string"

# Only the first template identifies the article with semantic markup.
TEMPLATES = {
    "marked": """<header><h1>Site</h1><nav>{menu}</nav></header><div class=cookie-bar>{fixed}</div>
        <div class="page has-sidebar"><main><article><header><h1>{title}</h1></header>{first}
        <div class="ad-slot">{advert}</div>{rest}<footer>{fixed}</footer></article>
        <section id="comments">{comments}</section></main><aside>{advert}</aside></div>""",
    "opaque": """<div class=xa>{menu}</div><div class=xb><p>{fixed}<p>{fixed} {fixed}</div>{promo}
        <div class=xc><div class=xd><h1>{title}</h1>{first}<div class=xe>{fixed}</div>{rest}
        <div class=xf>{menu}</div></div><div class=xg>{comments}</div></div>
        <div class=xh>{advert}</div>""",
    "split": """<div>{menu}</div><div id=k><div class=t><h1>{title}</h1></div>
        <div class=b>{first}{rest}</div><div class=z>{advert}</div></div><div>{fixed}</div>""",
    "table": """<table><tr><td colspan=2>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <td>{advert}</table>""",
    "framed": """<form id=whole><div class=nav>{menu}</div><div class="page sidebar-left">
        <div class=xa><h1>{title}</h1>{first}{rest}</div><div class=sidebar>{advert}</div>
        <div class=comments>{comments}</div></div></form><div>{fixed}</div>""",
}


def generate_site_pages(
    template_name: str, num_pages: int
) -> list[tuple[str, str, str]]:
    """Generate a (URL, HTML, expected article text) tuple for each page of a site."""
    rng, pages = Random(template_name), []
    boilerplate = prose(rng, 150)
    for page_index in range(num_pages):
        title, *blocks = [
            prose(rng, rng.randint(4, 60)) for _ in range(rng.randint(2, 9))
        ]
        block_templates = ["<p>{}</p>"] * 4 + [
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
            "<pre>{}</pre>",
        ]
        links = (
            f"<li><a href='/{n}'>{prose(rng, 9)}</a>" for n in range(rng.randint(3, 9))
        )
        comment_template = "<div class=xi><div class=xj>{}</div><p>{}</p></div>"
        html = TEMPLATES[template_name].format(
            title=title,
            first=f"<p>{blocks[0]}</p>",
            rest="".join(
                rng.choice(block_templates).format(block) for block in blocks[1:]
            ),
            fixed=boilerplate,
            menu=f"<ul>{''.join(links)}</ul>",
            advert=prose(rng, 15),
            promo=f"<div class=xk>{prose(rng, 10)}</div>" * (page_index % 2),
            comments="".join(
                comment_template.format(n, prose(rng, 30))
                for n in range(page_index % 7)
            ),
        )
        pages.append(
            (
                f"https://{template_name}.example/{page_index}",
                html,
                "\n".join([title, *blocks]),
            )
        )
    return pages


def sample(html: str) -> tuple[Term, list[TextBlock]]:
    page_wrapper, blocks = build_page_wrapper(tokens(html))
    for term in page_wrapper.walk():
        text = "".join(blocks[index].text for index in term.blocks)
        term.pages, term.chars, term.digest = 1, len(text), hash(text)
        term.linked = sum(blocks[index].linked for index in term.blocks)
    return page_wrapper, blocks


def extract_articles_sequentially(pages: list[str]) -> list[str]:
    """Extract one site's articles using a wrapper induced sequentially, one page at a time."""
    site_wrapper = reduce(generalise, (sample(html)[0] for html in pages))
    articles = []
    for page_wrapper, blocks in map(sample, pages):
        slots = find_article_slots(annotate_from_wrapper(site_wrapper, page_wrapper))
        block_indices = sorted(index for slot in slots for index in slot.blocks)
        articles.append("\n".join(blocks[index].text for index in block_indices))
    return articles


def run_extraction(spark, *sites: list[str]) -> list[str]:
    pages = [
        (f"http://{host}.example", html)
        for host, site_pages in enumerate(sites)
        for html in site_pages
    ]
    pages_df = create_small_df(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA
    ).repartition(5)
    return [text for _, text in values(extract_main_text(pages_df), "page_id", "text")]


def test_distributed_induction_matches_sequential_induction(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    sites = [
        [html for _, html, _ in generate_site_pages(name, size)]
        for name in TEMPLATES
        for size in (2, 4, 60)
    ]
    actual = run_extraction(spark, *sites)
    assert actual == [
        article for pages in sites for article in extract_articles_sequentially(pages)
    ]
    assert actual != [
        extract_articles_sequentially([html])[0] for pages in sites for html in pages
    ]


def test_variable_text_overrides_misleading_class_name(spark):
    fragments = [
        "<section id=related-work><h2>Earlier</h2><p>{}</p></section>",
        "<section id=social-policy><h2>Earlier</h2><p>{}</p></section>",
        "<h2>Earlier</h2><p class=share-price>{}</p>",
        "<h2>Earlier</h2><ul><li><a href=/paper>{}</a></ul>",
    ]
    template = """<article><h1>title {n}</h1><p>story {n}</p>{part}
        <div class=share-this><p>Tell a friend</p></div><div class=ad-slot><p>offer {n}</p></div>
        <div class=related-reading><p><a href=/more>more {n}</a></p></div>
        <div class=reader-comments><p>opinion {n}</p></div></article>"""
    sites = [
        [template.format(n=n, part=fragment.format(f"own {n}")) for n in range(10)]
        for fragment in fragments
    ]
    articles = [f"title {n}\nstory {n}\nEarlier\nown {n}" for n in range(10)]
    assert run_extraction(spark, *sites) == articles * len(fragments)


def test_removes_boilerplate_at_any_nesting_depth(spark):
    template = "<nav>MENU</nav><article><h1>T</h1><p>body {}</p></article><footer>FOOT</footer>"
    sites = [
        ["<div>" * depth + template.format(n) for n in range(2)]
        for depth in (70, 85, 20_000)
    ]
    assert run_extraction(spark, *sites) == ["T\nbody 0", "T\nbody 1"] * 3


def test_removes_all_fixed_text_for_host_with_thousands_of_terms(spark):
    class_names = prose(Random(4), 700, 10**9).split()
    template = (
        "<article class=x{0}><p>story {1}<div class=y{0}>Printed daily</div></article>"
    )
    pages = [template.format(name, n) for name in class_names for n in range(3)]
    assert run_extraction(spark, pages) == ["story 0", "story 1", "story 2"] * len(
        class_names
    )


def test_wrapper_excludes_classes_unique_to_one_page(spark):
    class_names = prose(Random(5), 50, 10**9).split()
    rows = [
        (1, "http://a.example", f"<h1>Site</h1><div class=x{name}>{name}")
        for name in class_names
    ]
    (wrapper,) = values(
        induce_wrappers(create_small_df(spark, rows, PAGES_SCHEMA)), "wrapper"
    )
    assert str(Term.from_json(wrapper)) == "<h1>#fixed</h1>"


def test_extracts_articles_with_and_without_semantic_markup(spark):
    pages = [page for name in TEMPLATES for page in generate_site_pages(name, 40)]
    pages_df = create_small_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(pages)], PAGES_SCHEMA
    )
    actual = values(
        extract_main_text(pages_df.repartition(5)), "page_id", "url", "text"
    )
    assert [row[1:] for row in actual] == [(url, article) for url, _, article in pages]


@pytest.mark.parametrize("copies", [3, 30])
def test_duplicate_articles_keep_their_unique_elements(spark, copies):
    unique_elements = "<blockquote><p>a quote</blockquote><table><tr><td>a cell</table><ol><li>a step</ol>"
    bodies = [(f"<p>story {n}", f"story {n}") for n in range(10)]
    bodies += [
        (f"<p>much copied{unique_elements}", "much copied\na quote\na cell\na step")
    ] * copies
    template = "<article>{}<div class=xa><p>Printed daily</div></article><aside>offer {}</aside>"
    rows = [
        (n, "http://a.example", template.format(body, n))
        for n, (body, _) in enumerate(bodies)
    ]
    actual = values(
        extract_main_text(create_small_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    )
    assert [text for _, text in actual] == [article for _, article in bodies]


def test_mismatches_become_slots_optionals_and_repeats(spark):
    pages = [
        "<h1>Books</h1><dl><dt>A<dd>1</dl>",
        "<h1>Books</h1><h2>New</h2><dl><dt>B<dd>2<dt>C<dd>3</dl>",
    ]
    pages_df = create_small_df(
        spark,
        [(1, "HTTP://me@Shop.example:80/a", html) for html in pages],
        PAGES_SCHEMA,
    )
    ((host, wrapper),) = values(induce_wrappers(pages_df), "host", "wrapper")
    assert (host, str(Term.from_json(wrapper))) == (
        "shop.example",
        "<h1>#fixed</h1>(<h2>#fixed</h2>)?<dl>(<dt>#variable</dt><dd>#variable</dd>)+</dl>",
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;lt; b\n\t&#233;&nbsp;<b>c</b>d <i> e</i></p>",
            "a &lt; b é\xa0cd e",
        ),
        (
            "<P>one<br>two<p title='a > b'>1 < 2</div></p>three<p",
            "one\ntwo\n1 < 2\nthree",
        ),
        ('<title>t</title><script>x="</p>"</script>a<!-- <p> -->b<style>p{}', "ab"),
        (
            "<article>a<div hidden>b</div><form><p>c</form><h2><a href=x>d</a></article>",
            "a\nd",
        ),
        ("<nav>menu</nav><article><h1></h1></article><div>left over</div>", ""),
        ("<form><main><p>inside</p></main></form>", "inside"),
        ("<div>" * 5000 + "deep", "deep"),
        ('<a b="' * 20_000, ""),
        (
            "<article class='post comments-open'><h2 id=related-work>a</h2><p>b</article>",
            "a\nb",
        ),
        (
            "<div class=banner><h1>a</h1>buy it</div><p>a story, untitled",
            "a story, untitled",
        ),
        (
            "<div hidden><h1>a</h1><p>not shown</div><aside><h1>b</h1><p>beside it</aside>",
            "",
        ),
    ],
    ids=range(11),
)
def test_extracts_text_from_single_page(html, text):
    assert extract_articles_sequentially([html]) == [text]


def test_handles_edge_case_rows_duplicates_and_sites_without_template(spark):
    rng = Random(3)
    blocks = [f"block {index}" for index in range(20_000)]
    block_templates = ["<p>{}", "<h3>{}</h3>", "<pre>{}</pre>"]
    long_html = "".join(rng.choice(block_templates).format(block) for block in blocks)
    cases = [
        (None, "<p>no address", "no address"),
        ("http://a.example", None, ""),
        ("http://a.example", "", ""),
        ("::", "plain", "plain"),
        ("http://long.example", long_html, "\n".join(blocks)),
        *[
            (
                "http://copies.example",
                "<h1>Same</h1><p>on every page",
                "Same\non every page",
            )
        ]
        * 6,
    ]
    class_names = prose(rng, 30, 10**9).split()
    cases += [
        ("http://wild.example", f"<div class=x{name}><p>{name}", name)
        for name in class_names
    ]
    pages_df = create_small_df(
        spark, [(None, *case) for case in cases], f"{PAGES_SCHEMA}, expected string"
    )
    actual = collect_as_dicts(
        extract_main_text(add_colliding_columns(pages_df, "text", "n_chars"))
    )
    assert len(actual) == len(cases)
    for row in actual:
        assert (row["text"], row["n_chars"]) == (row["expected"], len(row["expected"]))
    assert_colliding_columns_preserved(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_text_of_article_elements(spark, odd_dir):
    expected = []
    for page_id, html in (
        connect_duckdb(odd_dir).sql("SELECT page_id, html FROM pages").fetchall()
    ):
        article = "".join(re.findall("<article>(.*)</article>", html or "", re.DOTALL))
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected.append((page_id, "\n".join(filter(None, blocks))))
    assert values(queries.page_texts(spark, odd_dir), "page_id", "text") == sorted(
        expected
    )
