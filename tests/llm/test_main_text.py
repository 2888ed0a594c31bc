import pytest

from tarmac.llm.main_text import LABELLED_BLOCKS, block_tree, is_article, main_text, with_main_text

LONG = "Made-up words that go on for a while so that this is a real paragraph of an article. " * 3
ONE = LONG.strip()


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""), ("   ", ""), ("<p>", ""), ("<nav><a href=x>Home</a></nav>", ""),
        (f"<nav><a>Home</a></nav><div class='ad'>{LONG}</div><article><h1>Title</h1><p>Yes.<br><p>{LONG}</article><footer>&copy; x</footer>", f"Title\nYes.\n{ONE}"),
        ("<article><p>a &amp; b&nbsp;&lt;c&gt;\n\t d<script>var t='</p>'</script></p><!-- no --><p>Un<b>bro</b>ken</p></article>", "a & b <c> d\nUnbroken"),
        (f"<article><p>Text.</p><aside>{LONG}</aside><div id='comments'><p>{LONG}</p></div><form>Name <input></form></article>", "Text."),
        (f"<div class='cookie-notice'>{LONG}</div><div><p>{LONG}</p><p>{LONG}</p></div><ul><li><a>One</a><li><a>Two</a></ul>", f"{ONE}\n{ONE}"),
        ("<body class='has sidebar'><main><header><h1>T</h1></header><p>Body</p></main>", "T\nBody"),
        ("<article><p>cut off &am", "cut off &am"), ("<article><p hidden>no</p><p style='display: none'>no</p><p>yes", "yes"),
    ],
)
def test_page(html, text):
    assert main_text(html, block_tree()) == text


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<div class='content-sidebar-wrap'><main><p>{LONG}</p></main><div class='sidebar'><p>{LONG}</p></div></div>", ONE),
        (f"<div class='site has-sidebar'><article><p>{LONG}</p></article><div id='comments'><article class='comment'>{LONG}</article></div></div>", ONE),
        (f"<div class='site has-sidebar'><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><div class='related'>{LONG}</div></div>", f"Title\n{ONE}\n{ONE}"),
        (f"<form id='page'><nav><a>Home</a></nav><div><p>{LONG}</p><p>{LONG}</p></div><footer>x</footer></form>", f"{ONE}\n{ONE}"),
        (f"<article><p>Text.</p></article><div class='related'><article><p>{LONG}</p></article></div>", "Text."),
    ],
)
def test_wrappers_of_the_layout_hold_the_article(html, text):
    assert main_text(html, block_tree()) == text


@pytest.mark.parametrize("link", [False, True])
def test_paragraphs_of_every_length_are_kept(link):
    """Made-up articles of two paragraphs, 1 to 500 words each."""
    for words in range(1, 501):
        paragraph = " ".join(["word"] * words)
        inner = f"<a href=x>word</a>{paragraph[4:]}" if link else paragraph
        kept = f"Title here\n{paragraph}\n{paragraph}"
        page = f"<nav><a>Home</a></nav><article><h1>Title here</h1><p>{inner}</p><p>{inner}</p></article><div>Beside it</div><footer>x</footer>"
        assert main_text(page, block_tree()) == kept
        if words >= 20:  # a page that does not mark its article
            page = f"<nav><a>Home</a></nav><div><p>{inner}</p><p>{inner}</p></div><ul><li><a>More</a></ul>"
            assert main_text(page, block_tree()) == f"{paragraph}\n{paragraph}"


def test_tree_fits_the_table():
    assert all(is_article(row[:-1], block_tree()) == bool(row[-1]) for row in LABELLED_BLOCKS)


def test_pages(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "<article>a</article>"), (3, None, "<article>a</article>"), (4, "u", "<article>" + "<p>x</p>" * 20000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'t' as text", "1 as words")
    found = with_main_text(pages).orderBy("page_id").collect()
    assert [r.text for r in found] == ["", "", "a", "a", "\n".join("x" * 20000)] and found[0].words == 1
    assert with_main_text(pages.limit(0)).count() == 0
