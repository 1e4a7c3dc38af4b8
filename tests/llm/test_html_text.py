"""Layout of small pages made up for the tests."""

import time

import pytest

from campaignkit.llm.html_text import extract_text, visible_text

CASES = {
    None: None,
    "": "",
    "<p>one<p>two": "one\n\ntwo",
    "<title>t</title><script>x</script><div hidden>no</div><div style='display: none'>no</div>yes": "yes",
    "<ul><li>a<li>b</ul>": "- a\n- b",
    "<ol start=3><li>a</li><li>b</li></ol>": "3. a\n4. b",
    "<table><tr><td>a<td>bb<tr><td>ccc<td>d</table>": "a    bb\nccc  d",
    "a <b>bold</b> word &amp; more": "a bold word & more",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>ddd<td>e</table>": "a    b\n     c\nddd  e",
    "<table><tr><th colspan=2>Names<th>Age<tr><td>Ann<td>Bo<td>3</table>": "Names    Age\nAnn  Bo  3",
    "<table><tr><th colspan=2>A long heading<th>B<tr><td>a<td>b<td>c</table>": "A long heading  B\na  b            c",
    "<table><tr><td colspan=0>a<td rowspan=x>b<tr><td>c</table>": "a  b\nc",
    "<p><li>" + "<b>" * 70 + "a</p>b": "- ab",
    "1 < 2 <a href=": "1 < 2",
}


@pytest.mark.parametrize("html,text", CASES.items())
def test_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html", ["<div>" * 50_000 + "x", "<a " * 50_000, "<p>" * 50_000 + "x", "</a " * 50_000, "<!--" * 50_000, "<b>" * 50_000 + "</p>" * 50_000])
def test_time_grows_with_length(html):
    """Deep nesting and unfinished tags; comparing each tag with all others would take minutes."""
    start = time.process_time()
    visible_text(html)
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (None, "<p>a", None)], "page_id int, html string, text string")
    assert sorted(map(str, (tuple(r) for r in extract_text(pages).collect()))) == ["(1, None, None)", "(1, None, None)", "(None, '<p>a', 'a')"]
    assert extract_text(pages.limit(0)).count() == 0
