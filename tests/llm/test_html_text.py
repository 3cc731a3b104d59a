"""Tests that HTML extraction renders visible text without loss for any markup. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, plan, read_records
from tillworks.llm import queries
from tillworks.llm.html_text import extract_text, render
from tillworks.llm.html_tree import MAX_DEPTH

BLOCK_CASES = {
    "<h1>Title</h1><p>one\n  two <b> three</b>!<p>next": "Title\n\none two three!\n\nnext",
    "a<div>b<div>c</div></div>d<span>e</span>": "a\nb\nc\nde",
    "a<br>b<br><br>c</br>d<br><p>e": "a\nb\n\nc\nd\n\ne",
    "co&shy;op<button>yes</button><button>no</button>": "coop yes no",
    "a</p>b<hr>c": "a\n\nb\n\nc",
    "<pre>\n x\t y\r\n\n  <b>z</b></pre>end": " x\t y\n\n  z\n\nend",
    "<blockquote><p>a<p>b</blockquote><dl><dt>t<dd>d<dt>u</dl>": "  a\n\n  b\n\nt\n  d\nu",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "a<span style='display:block'>b</span><div style='display: inline'>c</div>d": "a\nb\ncd",
    "1 < 2 &amp;&lt; &#x41;&#066;&nbsp;&copy &bogus; <a title='x>y'>z</a><i": "1 < 2 &< AB © &bogus; z",
}
LIST_CASES = {
    "<ul><li>a<li>b<br>c<ul><li>d</ul><li>e</ul>f": "- a\n- b\n  c\n  - d\n- e\n\nf",
    "<ol start=9><li>a<li>b<br>c<li hidden>x<li value=3>d<li>e</ol>": "9. a\n10. b\n    c\n3. d\n4. e",
    "<ol reversed><li>a<ol><li>i</ol><li>b</ol>": "2. a\n   1. i\n1. b",
}
TABLE_CASES = {
    "<table><caption>c<tr><th>name<th>n<tr><td>a<td>10<tr><td><td>2</table>": (
        "c\nname  n\na     10\n      2"
    ),
    "<table><td colspan=2>a wide one<td>z<tr><td>b<td>c<td>d": "a wide one  z\nb  c        d",
    "<table><tr><td>a</td></tr><table><tr><td>b</table>c": "a\n\nb\n\nc",
    "<table><tr><td rowspan=2>aa<td>b<tr><td>c<tr><td>d<td>e": "aa  b\n    c\nd   e",
    "<table><tr><td>日本<td>x<tr><td>é<td>y": "日本  x\né     y",
    "<table><tr><td>a<br>bb<td><table><tr><td>1<td>2<tr><td>3<td>4</table></table>": (
        "a   1  2\nbb  3  4"
    ),
    "<table><tfoot><tr><td>f<tbody><tr><td>b</td>stray<thead><tr><td>h</table>": "stray\n\nh\nb\nf",
}
VISIBILITY_CASES = {
    "<head><title>t</title><script>if (a<b) x='</p>'</script><meta charset=x>a<!-- <p>b -->c": "ac",
    "<script><!-- write('<script>x</script>') --></script>a<script><!-- y </script>b": "ab",
    "<p hidden>a<b>b<p>c<div style='DISPLAY : None'>d<div>e</div>f</div>g": "c\n\ng",
    "<div style=visibility:hidden>a<i style='visibility:visible'>b</i>c</div>": "b",
    "<template><p>a</template><noscript>b</noscript><dialog>c</dialog><video>d</video>e": "e",
    "<details><summary>s</summary>a<p>b</details><details open><summary>t</summary>c</details>": (
        "s\nt\nc"
    ),
    "<input type=hidden value=a><input type=submit value=Go><svg><title/><text>b</text></svg>c": (
        "Go bc"
    ),
    "<p class='x y'>a<p class=y id=k>b<i class=z>c</i>"
    "<style>#k{display:block}.y,i.z{display:none}</style>": ("b"),
    "<style>@media print{p{display:none}}/*p{display:none}*/.a{display:none!important}</style><p>a"
    "<p class=a style=display:block>b": "a",
}

TAGS = """
    p div b a li ul ol table tbody thead tr td th caption colgroup col br pre h1 dd select option form
""".split()
MARKUP = st.lists(
    st.sampled_from(
        [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")] + ["{}"] * 20
    ),
    max_size=60,
)


@pytest.mark.parametrize(
    ("page", "text"),
    (BLOCK_CASES | LIST_CASES | TABLE_CASES | VISIBILITY_CASES).items(),
)
def test_renders_expected_layout(page, text):
    assert render(page)[1] == text


def test_layout_table_cells_are_not_interleaved():
    article = "word " * 30 + "end"
    assert (
        render(f"<table><td>a<br>b<td>{article}<br>more")[1] == f"a\nb\n{article}\nmore"
    )


@settings(deadline=None, max_examples=1000)
@given(MARKUP, st.sampled_from([0, *range(MAX_DEPTH - 6, MAX_DEPTH + 2)]))
def test_preserves_all_words_in_malformed_html(fragments, depth):
    words = [f"w{i};" for i in range(fragments.count("{}"))]
    _, text = render("<span>" * depth + "".join(fragments).format(*words))
    assert Counter(re.findall(r"w\d+;", text)) == Counter(words)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<table>", "<b><div></b>", "</x><i>"],
)
def test_deep_nesting(opening):
    _, text = render(f"{opening}x " * 5000 + "<p hidden>y</p>z")
    assert Counter(re.findall("[xyz]", text)) == {"x": 5000, "z": 1}


@pytest.mark.parametrize(
    "junk",
    ["<", "<a ", "<!--", "<a b='", "&#1", "0", "<style>a{", "<td colspan=999999999>"],
)
def test_long_runs_of_malformed_markup(junk):
    assert render("start <table>&#" + junk * 50_000)[1].startswith("start")


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (200, "<title> A &amp;\nB </title>" + "<p>x" * 100_000)]
    pages_df = make_documents_df(spark, rows).selectExpr(
        "doc_id AS page_id", "text AS html", "*"
    )
    actual = extract_text(pages_df).collect()
    assert_same_rows(actual, [(page_id, *render(page or "")) for page_id, page in rows])
    assert {(0, None, ""), (200, "A & B", "\n\n".join("x" * 100_000))} <= set(actual)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_full_table_extracts_exactly_the_visible_characters(spark, medium_dir):
    result_df = queries.page_texts(spark, medium_dir)
    assert "Exchange" not in plan(result_df)
    text_by_page_id = {row.page_id: row.text for row in result_df.collect()}
    for page in read_records(medium_dir, "pages"):
        visible_text = html.unescape(
            re.sub(r"(?s)<head>.*?</head>|<[^>]*>", "", page["html"])
        )
        assert re.sub(r"[\s-]", "", text_by_page_id.pop(page["page_id"])) == re.sub(
            r"[\s-]", "", visible_text
        )
    assert not text_by_page_id
