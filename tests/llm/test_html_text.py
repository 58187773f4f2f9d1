import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.html_text import visible_text, with_visible_text

LAYOUT_CASES = {
    "<h1>Title</h1>a\n  <b>bold</b>ly <i> put </i> <div>b</div>c": "Title\n\na boldly put\nb\nc",
    "<p><b>one<br><p>two</p>three<br><br>four": "one\n\ntwo\n\nthree\n\nfour",
    "a</p>b": "a\n\nb",
    "<b><p>one</b> two</p>": "one two",
    "x &lt; y &amp z&nbsp;&#233; 1 < 2": "x < y & z é 1 < 2",
    '<a title="a > b" href=c/d>link</a><!-- <p>no --><?no?>!<img src="': "link!",
    "<pre>\n a  b\n\n c</pre>d": " a  b\n\n c\n\nd",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li><p>f</ul>": (
        "* a\n* b\n  9. c\n  10. d\n      e\n\n* f"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said": "term\n  meaning\nnext\n\n  said",
    "<table><caption>T<tr><th>name<th>n<tr><td>a<td>1<tr><td>日本語<td>22</table>z": (
        "T\nname    n\na       1\n日本語  22\n\nz"
    ),
    "<table>stray<td rowspan=2>a<br>b<td>c<td>d<tr><td colspan=2>wide one<tr><td><td>e<td>f": (
        "stray\na  c  d\nb\n   wide one\n   e  f"
    ),
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
    '<title>t</title><script>"</p><b>"</script><style>p{}</style><template><p>t</template>a': "a",
    '<p hidden>a<p>b<span style="color:red; DISPLAY: none">c</span><dialog>d</dialog>': "b",
    '<div style="visibility:hidden">a<b style="visibility:visible">b</b></div>': "b",
    "<table><tr hidden><td>a<tr><td hidden>b<td>c</table><svg><desc>d</desc><g/>e</svg>": "c\n\ne",
    '<div style="display:inline">a</div>b<span style="display:block">c</span>': "ab\nc",
}

TAGS = "p div b a ul ol li dl dd table tbody tr td th caption pre br h1 h2 option body x".split()


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_layout(markup):
    assert visible_text(markup) == LAYOUT_CASES[markup]


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        (".ad { display: none }", "a d"),
        ("@import 'x'; /* { */ I.ad, #top { color: red; DISPLAY: none }", "b d"),
        (
            ".open { display: inline } .ad { display: none } i.ad { display: inline }",
            "a c d",
        ),
        ("u { display: none } #top { visibility: hidden }", "b c d"),
        ("u { display: none !important; display: block }", "a b c"),
        ("b { display: block", "a\nb\nc d"),
        (
            "nav .ad { display: none } @media print { #top { display: none } }",
            "a b c d",
        ),
        (".ad { display: none } p > .ad.open { display: block }", "a c d"),
        (
            ".ad { display: none } @media (min-width: 9px) { .ad { display: block } }",
            "a b c d",
        ),
        (".ad { display: none } p:hover .ad { display: block }", "a d"),
    ],
)
def test_stylesheets_remove_only_unambiguously_hidden_text(sheet, shown):
    body = '<p><a id=top>a</a> <b class=ad>b</b> <i class="ad open">c</i> <u style="display:inline">d'
    assert visible_text(f"{body}<style>{sheet}</style>") == shown
    assert visible_text(f"<style media=print>{sheet}</style>{body}") == "a b c d"


@pytest.mark.parametrize(
    "piece", ["{", "/*", "a,", "[a", ":not(", ".a{display:block}", ";display "]
)
def test_pathological_stylesheets_are_parsed_in_one_pass(piece):
    sheet = piece * (100_000 // len(piece))
    assert visible_text(
        f"<style>{sheet}{{display:block}}</style>" + "<p class=a>w" * 2000
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<", "<", "</"]), st.sampled_from(TAGS), st.booleans()
        )
    )
)
def test_nested_visible_tags_preserve_each_word_exactly_once(parts):
    words = [f"w{i}" if has_text else "" for i, (_, _, has_text) in enumerate(parts)]
    markup = "".join(
        f"{prefix}{tag}> {word} " for (prefix, tag, _), word in zip(parts, words)
    )
    visible_words = [
        word for word in visible_text(markup).split() if word.startswith("w")
    ]
    assert sorted(visible_words) == sorted(filter(None, words))


@pytest.mark.parametrize(
    "piece", ["<div>w ", "<table><td>w ", "<b>w </i>", "<ul><li>w "]
)
def test_deeply_nested_pages_preserve_all_text(piece):
    assert visible_text(piece * 3000).count("w") == 3000


@pytest.mark.parametrize("wrapper", ["<font>", "<div>"])
@pytest.mark.parametrize("depth", [127, 128, 3000])
def test_layout_is_independent_of_nesting_depth(wrapper, depth):
    assert {
        markup: visible_text(wrapper * depth + markup) for markup in LAYOUT_CASES
    } == LAYOUT_CASES


def test_deeply_nested_tables_lists_and_hidden_elements_preserve_semantics():
    assert visible_text("<table><td>" * 3000 + "12<td>34") == "12  34"
    assert visible_text("<ol><li>w" * 300).split("\n") == [
        "   " * n + "1. w" for n in range(300)
    ]
    hidden = (
        "<p class=ad>" + "<b>" * 3000 + "a<style>.ad { display: none }</style></p>b"
    )
    assert visible_text(hidden) == "b"


def test_distant_end_tags_are_parsed_in_one_pass():
    assert (
        visible_text("<b>" * 30_000 + "<div>" * 30_000 + "</b></i>" * 30_000 + "w")
        == "w"
    )


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<!--", "<!", "&#" + "9" * 5000])
def test_unterminated_markup_is_parsed_in_one_pass(piece):
    assert visible_text("start" + piece * (500_000 // len(piece))).startswith("start")


def test_extracts_text_for_every_row(spark):
    rows = [
        (1, "<p>a", 0),
        (1, "<p>a", 0),
        (None, None, 0),
        (2, "", None),
        (3, "<p>b" * 50_000, 0),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    texts = [row.text for row in with_visible_text(pages).collect()]
    assert texts == ["a", "a", "", "", "\n\n".join("b" * 50_000)]
    assert with_visible_text(pages.limit(0)).collect() == []
