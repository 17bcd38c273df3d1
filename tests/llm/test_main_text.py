"""Main text of made-up web pages, and the alignment of lines against a plain table of all prefixes."""

import random

from tillsight.llm.main_text import main_text, page_lines, unshared

PAGES = "page_id long, url string, html string, text string, lines int, host string, path string"


def common_length(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def is_subsequence(part, whole):
    rest = iter(whole)
    return all(line in rest for line in part)


def test_only_a_longest_common_subsequence_goes():
    draw = random.Random(4)
    for _ in range(500):
        a, b = (draw.choices("abcde", k=draw.randint(0, 9)) for _ in range(2))
        left = unshared(a, b)
        assert is_subsequence(left, a) and len(left) == len(a) - common_length(a, b)


def texts(spark, rows):
    pages = spark.createDataFrame([(*row, "other", 1, "h", "p") for row in rows], PAGES)
    return {row.page_id: row.text for row in main_text(pages).collect()}


def test_markup_names_the_main_part():
    page = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><li>Menu</nav>
      <!-- note --><div class="top ad">Buy</div><article><h1>On &amp; on</h1><p><b>One<br>two<p> three \t four</b>
      <form>Mail</form><div id="comments">First!<div>Second</div></div><p>a&lt;b&nbsp;c</p></article><footer>&copy; x</footer>"""
    assert page_lines(page) == ["On & on", "One two", "three four", "a<b c"]
    assert page_lines("<div class='cookie-notice'>Accept</div><span class=ad>x</span>Free <i>te</i>xt") == ["Free text"]
    assert page_lines("<article>cut off in the <b>mid") == ["cut off in the mid"]


def test_lines_of_the_site_go_where_no_markup_tells(spark):
    def page(i):
        return f"<div>The site</div><div>Home</div><div>Story {i}<p>It ends well {i}.</div><div>Home</div><p>Imprint"

    rows = [(i, f"http://h.example/{'ab'[i % 2]}/{i}?page={i}", page(i)) for i in range(40)]
    rows += [
        (50, "http://H.example/a/2/#top", page(2)),
        (51, "http://single.example/a", "<p>alone<p>here"),
        (52, None, "<p>no address"),
        (53, "http://h.example/a/0", None),
        (54, "http://h.example/a/0", ""),
        (55, "http://h.example/c", "<main>" + "long " * 200_000 + "</main>"),
        (None, "http://h.example/a/9", "<article>no number</article>"),
        (56, "http://copies.example/1", "<p>same<p>text"),
        (57, "http://copies.example/2", "<p>same<p>text"),
    ]
    found = texts(spark, rows + rows[:1])
    assert all(found[i] == f"Story {i}\nIt ends well {i}." for i in range(40))
    assert found[50] == found[2] and found[51] == "alone\nhere" and found[52] == "no address"
    assert found[53] == found[54] == "" and len(found[55]) == 999_999 and found[None] == "no number"
    assert found[56] == found[57] == "same\ntext"


def test_shared_menus_go_from_marked_articles_but_prose_and_copies_stay(spark):
    menu = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"

    def page(i):
        return f"<article><h1>Story {i}</h1>{menu}<p>Noted.<p>See <a href='/'>Home</a><p><a href='/{i}'>Part {i}</a></article>"

    rows = [(i, f"http://m.example/{i}", page(i)) for i in range(4)] + [(i, f"http://copies.example/{i}", page(9)) for i in (8, 9)]
    found = texts(spark, rows)
    assert all(found[i] == f"Story {i}\nNoted.\nSee Home\nPart {i}" for i in range(4))
    assert found[8] == found[9] == "Story 9\nHome\nNews\nNoted.\nSee Home\nPart 9"


def test_repeated_rows_return_and_no_pages_give_none(spark):
    pages = spark.createDataFrame([(1, "http://h.example/a", "<p>x")] * 3, "page_id long, url string, html string")
    assert [(r.page_id, r.text, r.n_chars) for r in main_text(pages).collect()] == [(1, "x", 1)] * 3
    assert main_text(pages.limit(0)).collect() == []
