"""Test main text extraction on synthetic pages with known article text."""

import math
from collections import Counter, defaultdict
from random import Random
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.config import MAX_BROADCAST_ROWS
from daybook.llm.html_extraction import extract_main_text, build_site_style_trees
from daybook.llm.page_pruning import Importance, compute_main_text_mask
from daybook.llm.page_tree import PageTree
from daybook.llm.queries import page_texts
from daybook.session import default_settings
from tests.llm.corpora import collect_by_id, make_df, random_text, with_edge_case_rows

TEASER_CARD_HTML = (
    "<article><h3><a href=/other>Other</a></h3><p>Its start.</p></article>"
)
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("<html><head><title>Only a title</title></head><body> </body></html>", ""),
    ("<nav><a href='/'>Home</a></nav><footer>Imprint</footer>", ""),
    ("plain 1 < 2 &amp;amp; &#x1FA7A; &eacute;", "plain 1 < 2 &amp; 🩺 é"),
    (
        "<P TITLE='a > b'>un<B>closed<BR>tags<p>and\n\t white&nbsp;space",
        "unclosed tags and white space",
    ),
    (
        '<script>var t="</p>";</script><style>p{}</style><p>a<!-- <p>b</p> -->c</p><script>d',
        "ac",
    ),
    (
        """<header><h1>Site</h1></header><div class="cookie-notice">We use cookies.</div>
        <div class="page has-sidebar"><main><p>Trending now</p><article>
        <header><h1>Title</h1></header><p>One <a href="/x">link</a>.</p>
        <div class="adSlot">Buy!</div>
        <ul><li>Two<li>three</ul><table><tr><td>4<td>5</table><p hidden>Hidden</p>
        <form><label>Mail</label><input></form><footer>Share</footer></article>
        <section id="comments"><article><p>A comment that is far longer than the whole article is.
        </article></section></main><aside>More</aside></div>""",
        "Title One link. Two three 4 5",
    ),
    (
        """<form><div><a href="/a">Start</a> <a href="/b">About us</a></div>
        <div><h1>Title</h1><p>A page that is wrapped in a form.</p></div></form>""",
        "Title A page that is wrapped in a form.",
    ),
    (
        '<article class="post comments-open"><h2>Title</h2><p>Text.</p></article>',
        "Title Text.",
    ),
    (
        '<nav>Menu</nav><article class="sponsored"><h2>Title</h2><p>Text.</article>',
        "Title Text.",
    ),
    (
        """<article><p>Intro.</p><section id="related-work"><p>Others did.</p></section>
        <h2 id="social-effects">Effects</h2><section id="advertising"><h2 id="cookies">Cookies</h2>
        </section><div class="related-posts">More</div><section id="comments">First!</section>""",
        "Intro. Others did. Effects Cookies",
    ),
    (
        """<article><pre>x = 1 <span class="hljs-comment"># set x</span></pre>
        <p><code>y<span class="token comment">#z</span></code><span class="ad">Buy!</span>""",
        "x = 1 # set x y#z",
    ),
    (
        '<a href=/>Home</a><div class="sidebar-wrap"><h2>Title</h2><p>Text, all.',
        "Title Text, all.",
    ),
    (
        f'<article>Hi</article><div class="related"><article>{"Teaser. " * 50}</article></div>',
        "Hi",
    ),
    (
        """<div id="header">Site</div><div><div class="post-header"><h2>Title</h2></div>
        <p>Some text.</p><table><tr class="header"><th>Column<tr><td>1</table></div>""",
        "Title Some text. Column 1",
    ),
    (
        '<div class="cookie-banner">We use cookies.</div><div id="comments"><p>First!</div>',
        "",
    ),
    (
        f"<p>a&#{'9' * 5000};b&#{'0' * 5000}233;c&#x{'f' * 5000};d&#{'0' * 5000}",
        "a�béc�d�",
    ),
    (
        '<form><div id="nav"><a href=/>Home</a></div><div><h2>Title</h2><p>Text.',
        "Title Text.",
    ),
    (
        "<form><table><tr><td><a href=/>Home</a><td><b>Title</b><p>Some text.",
        "Title Some text.",
    ),
    ("<form><nav>Home</nav><article><p>Text.</p></article></form>", "Text."),
    ("<form><h2>Sign in</h2><p>Your name, please.</p><input></form>", ""),
    ('<p>A <span style="display:none">x <span>y</span> z<br></span>B</p>', "A B"),
    ('<p>A <span class="ad"><span>Advert:</span> buy this now</span> B</p>', "A B"),
    (
        "<p>See <a href=/x>it<svg><g>icon</g></svg></a>, a wo<b hidden>x</b>rd.",
        "See it, a word.",
    ),
    ("<div>One<div hidden><p>x</div>two<p hidden>y<p>three</div>", "One two three"),
    (
        "<p>A film.<video><source src=a><p>No player.</p></video><noframes>No frames.",
        "A film.",
    ),
    ('<p>a<script src=//b.example/>b()</script>c<script src="d.js"/>e', "ace"),
    ('<article><p>Open.</p><section hidden="until-found"><p>Folded.', "Open. Folded."),
    (
        '<div>Slogan</div><div role="main"><header><h1>Title</h1></header>Text.</div>',
        "Title Text.",
    ),
    (
        "<header>Site</header><section><header><h1>Title</h1></header><p>Texts.",
        "Title Texts.",
    ),
    (
        "<h1>Site</h1><main><h1>Title</h1><p>Trending</p><article><p>Text.",
        "Title Text.",
    ),
    (
        """<article><p>Text.</p><ins class="adsbygoogle">Buy!</ins><p class="ad-300x250">Buy!</p>
        <div aria-label="Advertisement">Buy!</div><div class="js-cookie-banner">Cookies!</div>
        <ol class="commentlist"><li>First!</ol><article itemprop="comment">Second!</article>""",
        "Text.",
    ),
    (
        f"<div><h1>Title</h1><p>The page's own text.</div>{TEASER_CARD_HTML * 9}",
        "Title The page's own text.",
    ),
    (
        f"<main><h1>Title</h1><p>The page's own text.</p>{TEASER_CARD_HTML * 2}",
        "Title The page's own text.",
    ),
    (f"<h1>Archive</h1>{TEASER_CARD_HTML * 2}", "Other Its start. Other Its start."),
    (
        '<div style="display:none"><h1>Title</h1><p>Text.<p hidden>Hidden</div>',
        "Title Text.",
    ),
    (
        "<header><h1>Site</h1></header><p>Loading</p><main hidden><p>The text.",
        "The text.",
    ),
    (
        '<x-app style="visibility: hidden"><nav>Menu</nav><article>Text.</article></x-app>',
        "Text.",
    ),
    (
        "<h2>Title</h2><p>Texts.</p><div hidden><h1>Terms</h1><p>Far longer terms.",
        "Title Texts.",
    ),
    ("<article>Hi</article><article hidden>Another tab of the page.</article>", "Hi"),
    (
        "<p>More text than is hidden.</p><div hidden><h1>Error</h1>",
        "More text than is hidden.",
    ),
    (
        '<div class="modal" hidden><h1>Sign up</h1></div><template><h1>Name</h1></template>',
        "",
    ),
    ("<div>" * 20_000 + "deep", "deep"),
    ("<article>" + "<p>long" * 30_000, " ".join(["long"] * 30_000)),
]
HTML_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "div main article form nav h1 h3 p".split()
        for slash in ("", "/")
    ),
    *(
        "<div hidden>",
        "<main hidden>",
        "<a href=/>",
        '<div class="ad">',
        "<p hidden>unseen</p>",
    ),
    *("2 comments", "Advertisement", "Text. " * 30),
]


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def make_non_semantic_page(title: str, paragraphs: list[str], slogan: str) -> str:
    """Build a page with no tags, class names or links that distinguish article from boilerplate."""
    return (
        f"<div><div>The Daily Example, since 1901</div><div>{slogan}</div></div>"
        f"<div><h2>{title}</h2>{''.join(f'<p>{text}</p>' for text in paragraphs)}"
        f"<div>Tell your friends about this story.</div></div>"
        f"<div><p>{'All rights reserved by the publisher. ' * 30}</p></div>"
    )


def test_extracts_pages_without_site_statistics(spark):
    urls = [
        None,
        "",
        *(f"http://site{n}.example/" for n in range(len(SINGLE_PAGE_CASES))),
    ]
    rows = with_edge_case_rows(
        (n, urls[n], html) for n, (html, _) in enumerate(SINGLE_PAGE_CASES)
    )
    result_df = extract_main_text(make_pages_df(spark, rows))
    actual = collect_by_id(result_df)
    assert actual.pop(None) == actual[len(SINGLE_PAGE_CASES) - 1]
    assert actual == {
        n: (urls[n], text) for n, (_, text) in enumerate(SINGLE_PAGE_CASES)
    }
    assert result_df.count() == len(rows)


@pytest.mark.parametrize(
    ("trust_markup", "max_broadcast_rows"), [(True, "0"), (False, "100")]
)
def test_entropy_alone_removes_site_boilerplate(
    spark, trust_markup, max_broadcast_rows
):
    rng = Random(15)
    articles = [
        (random_text(rng, 4), [random_text(rng, 30) for _ in range(rng.randint(1, 4))])
        for _ in range(20)
    ]
    articles += [articles[0]] * 10
    rows = [
        (
            n,
            f"https://News.example:80/{n}",
            make_non_semantic_page(*article, f"Slogan {n % 3}"),
        )
        for n, article in enumerate(articles)
    ]
    with default_settings(spark, {MAX_BROADCAST_ROWS: max_broadcast_rows}):
        actual = collect_by_id(
            extract_main_text(make_pages_df(spark, rows), trust_markup=trust_markup)
        )
    expected = [" ".join([title, *paragraphs]) for title, paragraphs in articles]
    assert [actual[n][1] for n in range(30)] == expected


@pytest.mark.parametrize(
    "other",
    [
        "<table><tr><td>Archive of the whole site, year by year</td><td>Entry %d</td></table>",
        "<div><div>Entry %d</div></div><div><p>Archive of the whole site, year by year</p></div>",
    ],
    ids=["other places", "the same places with opposite roles"],
)
def test_removes_section_boilerplate_regardless_of_host_size(spark, tmp_path, other):
    """Neither layout has semantic markup, so correct extraction depends on the style tree."""
    rng = Random(32)
    articles = [
        (random_text(rng, 4), [random_text(rng, 30), random_text(rng, 20)])
        for _ in range(20)
    ]
    pages_df = make_pages_df(spark, []).select("page_id", "url", "html")
    for n_other_pages in (100, 1100, 50_000):
        url = f"http://site{n_other_pages}.example/"
        section_rows = [
            (-1 - n, url, make_non_semantic_page(*article, "Slogan"))
            for n, article in enumerate(articles)
        ]
        other_pages_df = spark.range(n_other_pages).selectExpr(
            "id", f"'{url}'", f"printf('{other}', id)"
        )
        pages_df = pages_df.union(
            spark.createDataFrame(section_rows, pages_df.schema)
        ).union(other_pages_df)
    pages_df.coalesce(4).write.parquet(str(tmp_path / "pages.parquet"))
    actual = page_texts(spark, str(tmp_path)).toArrow().to_pydict()
    expected = {
        -1 - n: " ".join([title, *texts]) for n, (title, texts) in enumerate(articles)
    }
    assert actual["text"] == [expected.get(n, f"Entry {n}") for n in actual["page_id"]]
    assert len(actual["text"]) == 51_260


def test_layouts_too_large_to_broadcast_need_no_extra_parse(spark, capsys):
    rng = Random(40)
    texts = [random_text(rng, 30) for _ in range(12)]
    rows = [
        (n, "a.example", make_non_semantic_page("Title", [t], "Slogan"))
        for n, t in enumerate(texts)
    ]
    pages_df = make_pages_df(
        spark, [(-1, None, "<p>No host."), *with_edge_case_rows(rows)]
    )
    with default_settings(spark, {MAX_BROADCAST_ROWS: "0"}):
        result_df = extract_main_text(pages_df).drop("url")
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "Broadcast" not in plan
    expected = {
        n: (f"Title {text}",) for n, text in [*enumerate(texts), (None, texts[-1])]
    }
    assert collect_by_id(result_df) == {-1: ("No host.",), **expected}


def test_section_of_duplicate_pages_falls_back_to_site_statistics(spark):
    rng = Random(37)
    texts = [random_text(rng, 40) for _ in range(40)]
    pages = [f"<div><p>{text}</p></div>" for text in texts]
    pages += [f"<div><p>{texts[0]}</p></div><figure></figure>"] * 10
    footer = f"<div>{'All rights reserved. ' * 30}</div><div>Day %d</div>"
    rows = [
        (n, "http://a.example/", html + footer % (n % 5))
        for n, html in enumerate(pages)
    ]
    actual = collect_by_id(extract_main_text(make_pages_df(spark, rows)))
    assert [actual[n][1] for n in range(50)] == texts + texts[:1] * 10


def test_importance_scores_override_class_names(spark):
    rng = Random(33)
    boilerplate = "All rights reserved. " * 20
    # In each layout, {0} is the article and {1} is non-article text that also varies by page.
    layouts = [
        f'<div>{boilerplate}</div><div class="sidebar"><p>{{0}}</div><div class="ad">{{1}}</div>',
        f'<div>{boilerplate}</div><div id="comments"><p>{{0}}</p></div><footer>{{1}}</footer>',
        '<div><p>{0}</p></div><div class="sidebar"><p>{1}</div><div class="comments"><p>{1}</div>',
    ]
    rows, expected = [], []
    for n in range(8):
        for site, layout in enumerate(layouts):
            expected.append(random_text(rng, 20))
            rows.append(
                (
                    f"http://{site}.example/",
                    layout.format(expected[-1], random_text(rng, 90)),
                )
            )
        text, note, ad_text = (random_text(rng, 20) for _ in range(3))
        text_by_class = {"notice": note, "share": "Share this", "promo": ad_text}
        inner_html = "".join(
            f'<div class="{name}">{content}</div>'
            for name, content in text_by_class.items()
        )
        rows.append(
            ("http://notes.example/", f"<article><p>{text}</p>{inner_html}</article>")
        )
        rows.append(
            ("http://copies.example/", f'<article>Hi</article><p class="ad">{ad_text}')
        )
        rows.append(
            ("http://blank.example/", f'<article></article><p class="ad">{ad_text}')
        )
        expected += [f"{text} {note}", "Hi", ""]
    actual = collect_by_id(
        extract_main_text(
            make_pages_df(spark, [(n, *row) for n, row in enumerate(rows)])
        )
    )
    assert [actual[n][1] for n in range(len(rows))] == expected


def test_captioned_container_is_pruned_only_if_caption_repeats_across_site(spark):
    rng, cases = Random(39), []
    for n in range(12):
        title, text, extra_text, ad_text = (
            random_text(rng, n_words) for n_words in (4, 40, 30, 12)
        )
        posts = [random_text(rng, 90) for _ in range(1 + n % 3)]
        thread_html = "".join(f"<div><p>{post}</p></div>" for post in posts)
        story_html = f"<h1>{title}</h1><p>{text}</p>"
        story_text = f"{title} {text}"
        ad_html = f"<div><div><p>Advertisement</p></div><p>{ad_text}</p></div>"
        topic = random_text(rng, 2) if n else "Comments"
        cases += [
            (
                "thread",
                f"<div>{story_html}</div><div><h3>{n} comments</h3>{thread_html}</div>",
                story_text,
            ),
            (
                "inner",
                f"<article>{story_html}<section><h2>Replies ({n})</h2>{thread_html}",
                story_text,
            ),
            (
                "advert",
                f"{ad_html}<div>{story_html}{ad_html}<p>{extra_text}</p></div>",
                f"{story_text} {extra_text}",
            ),
            (
                "slot",
                f"<div>{story_html}<div>Advertisement</div><p>{extra_text}",
                f"{story_text} {extra_text}",
            ),
            (
                "top",
                f"<h1>{title}</h1><div><div>Advertisement</div><p>{text}",
                story_text,
            ),
            (
                "manual",
                f"<div>{story_html}<div><h2>{topic}</h2><p>{extra_text}",
                f"{story_text} {topic} {extra_text}",
            ),
            ("forum", f"<div><div>Replies</div><p>{text}</p></div>", text),
            (
                "copies",
                "<main><p>Code.</p><div><h2>Comments</h2><p>#",
                "Code. Comments #",
            ),
            (
                "parts",
                f"<div>{story_html}</div><div><div>Advertisement</div><p>{extra_text}<p>{ad_text}</div>"
                f"<div><p>{posts[0]}</p></div>",
                f"{story_text} {extra_text} {ad_text} {posts[0]}",
            ),
        ]
    rows = [
        (n, f"http://{site}.example/", html) for n, (site, html, _) in enumerate(cases)
    ]
    actual = collect_by_id(extract_main_text(make_pages_df(spark, rows)))
    assert {
        site for n, (site, _, text) in enumerate(cases) if actual[n][1] != text
    } == set()


@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40),
    st.randoms(use_true_random=True),
)
@settings(deadline=None, max_examples=500)
def test_prunes_arbitrary_markup_and_excludes_hidden_paragraphs(fragments, rng):
    page = PageTree("".join(fragments))
    importance_by_node = {
        element.node: Importance(rng.random(), rng.random(), 2)
        for element in page.elements
    }
    assert len(
        compute_main_text_mask(page.elements, importance_by_node, {}, trust_markup=True)
    ) == len(page.elements)
    assert not any("unseen" in text for _, text in page.blocks)


def test_main_text_ties_break_by_document_order(spark):
    pages = [
        f'<div class="menu">one {n}</div><div class="share">two {n}</div>'
        for n in range(3)
    ]
    rows = [(n, "http://tie.example/", html) for n, html in enumerate(pages)]
    actual = extract_main_text(make_pages_df(spark, rows)).collect()
    assert sorted(row.text for row in actual) == ["one 0", "one 1", "one 2"]


def test_style_trees_match_reference_merge_of_parsed_pages(spark):
    rng = Random(34)

    def generate_markup(depth: int) -> str:
        tag = rng.choice(["div", "div", "section", "blockquote"])
        children = "".join(
            generate_markup(depth - 1) for _ in range(rng.randint(0, depth))
        )
        return f"<{tag}>{rng.choice(['', 'same', random_text(rng, 1, 'ab')])}{children}</{tag}>"

    def merge_element(element: ElementTree.Element, path: tuple, page_id: int) -> None:
        styles[path].setdefault(page_id, {}).update(
            dict.fromkeys(child.tag for child in element)
        )
        texts[path] |= {(page_id, element.text)} if element.text else set()
        for n, child in enumerate(element):
            tag_index = [sibling.tag for sibling in element[:n]].count(child.tag)
            merge_element(
                child,
                (*path, child.tag, tag_index * (child.tag != "blockquote")),
                page_id,
            )

    def compute_importance(features: list, n_pages: int) -> float:
        entropies = [
            math.log(k, n_pages) for k in Counter(features).values() for _ in range(k)
        ]
        return round(1 - sum(entropies) / (len(entropies) or 1), 6)

    rows = [
        (n, f"site{n % 2}", generate_markup(3) + generate_markup(2)) for n in range(80)
    ]
    styles = defaultdict(dict)
    texts = defaultdict(set)
    for page_id, host, html in rows:
        merge_element(ElementTree.fromstring(f"<body>{html}</body>"), (host,), page_id)
    expected = Counter()
    for path, style_by_page in styles.items():
        if len(page_styles := list(map(tuple, style_by_page.values()))) >= 3:
            content = compute_importance(
                [text for _, text in texts[path]], len(page_styles)
            )
            expected[
                path[0],
                len(set(page_styles)),
                content,
                compute_importance(page_styles, len(page_styles)),
            ] += 1
    actual = build_site_style_trees(make_pages_df(spark, rows)).drop("node").collect()
    assert (
        Counter((*row[:2], round(row[2], 6), round(row[3], 6)) for row in actual)
        == expected
    )


def test_site_of_duplicate_pages_keeps_article(spark):
    html = "<nav>Menu</nav><article><h1>Title</h1><p>Text.</p><pre>Code</pre></article>"
    duplicates_df = make_pages_df(
        spark, [(n, f"http://copies.example/{n}", html) for n in range(5)]
    )
    assert {row.text for row in extract_main_text(duplicates_df).collect()} == {
        "Title Text. Code"
    }


def test_importance_is_entropy_across_site_pages(spark):
    pages = [f"<h1>same</h1><h2>{n % 2}</h2><h3>{n}</h3>" for n in range(4)]
    rows = [(n, "http://a.example/", html) for n, html in enumerate(pages)]
    nodes = build_site_style_trees(
        make_pages_df(spark, [*rows, (9, "http://b.example/", pages[0])])
    ).collect()
    assert {(row.host, row.n_styles, row.presentation) for row in nodes} == {
        ("a.example", 1, 0)
    }
    assert sorted(row.content for row in nodes) == pytest.approx([0, 0.5, 1, 1])


def test_empty_table(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
