"""Main texts of pages made up for the test: what the site's tree decides, and what names decide."""

import pytest

from pubtrace.llm import page_text

SCHEMA = "page_id long, url string, html string"


def _texts(spark, pages):
    rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    return [r["text"] for r in page_text.main_texts(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


@pytest.mark.parametrize("n", [1, 2, 19, 20])
def test_repeated_notices_go_from_two_pages_on(spark, n):
    # Only the tree can tell the notice from the text: both are plain paragraphs.
    pages = [("a.b", f"<body><div><p>Same notice</p></div><section><p>text {i}</p></section></body>") for i in range(n)]
    assert _texts(spark, pages) == ([f"text {i}" for i in range(n)] if n > 1 else ["Same notice\ntext 0"])


def test_articles_stay_whatever_their_class_says(spark):
    pages = [("a", '<body class="home has-sidebar"><article class="post comments-open"><p>One</p></article></body>'),
             ("b", '<div class="with-sidebar"><div class="sidebar">links</div><article><p>Two</p><div class="comments"><article class="comment">me</article></div></article></div>'),
             ("c", "<nav><article>menu</article></nav><main role=main class=search>Three</main>")]
    assert _texts(spark, pages) == ["One", "Two", "Three"]


def test_scripts_inside_a_line_do_not_end_it(spark):
    pages = [("a", "<p>One <script>var x='</p>'</script>two <svg><title>t</title><path d=1></svg>three <svg/>four</p><p>five <svg><g></p><p>six</p>")]
    assert _texts(spark, pages) == ["One two three four\nfive\nsix"]


def test_pages_that_repeat_as_a_whole_are_kept(spark):
    assert _texts(spark, [("a", "<div><p>All of it</p></div>")] * 3) == ["All of it"] * 3
