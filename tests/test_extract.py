"""HTML extraction on pages built for the test (hosts and names are made up)."""

from poilens.operators.extract import (element_texts, extract_elements, extract_table_column,
                                       table_column_texts)

PAGE = """<!DOCTYPE html><html><head><script>var t = "</p><span class='toctext'>x</span>";</script></head>
<body><div class="ad">Sponsored</div><p>Open paragraph
<ul><li><span class="tocnumber">1</span> <span class="toctext">Major chains</span></li>
<li><span class="a toctext">A&amp;<b>W</b></span></li>
<li><span class="toctext"> Padded </span></li>
<li><span class="TOCTEXT">Wrong case</span></li></ul>
<table><tr><th>#</th><th>Chain</th></tr>
<tr><td>1</td><td>Caf&eacute; <i>Uno</i></td><td>3</td></tr>
<tr><td colspan="3">Section</td></tr>
<tr><td>2<td>Implicit close<td>9</tr>
<tr><th>3</th><td>Only one td</td></tr>
</table></body></html>"""


def test_toc_entries():
    assert element_texts(PAGE) == ["Major chains", "A&W", " Padded "]


def test_table_second_cells():
    assert table_column_texts(PAGE) == ["Café Uno", "Implicit close"]


def test_other_class_and_empty_pages():
    assert element_texts(PAGE, "div", "ad") == ["Sponsored"]
    assert element_texts(None) == [] and table_column_texts("") == []


def test_distributed_extraction(spark):
    pages = spark.createDataFrame([(1, "https://example.invalid/a", PAGE), (2, "https://example.invalid/b", "<p>none")],
                                  "page_id long, url string, html string")
    toc = sorted((r["page_id"], r["pos"], r["text"]) for r in extract_elements(pages).collect())
    assert toc == [(1, 0, "Major chains"), (1, 1, "A&W"), (1, 2, " Padded ")]
    tab = sorted((r["page_id"], r["pos"], r["text"]) for r in extract_table_column(pages).collect())
    assert tab == [(1, 0, "Café Uno"), (1, 1, "Implicit close")]


def test_malformed_declarations_cost_nothing():
    for odd in ("<![foo[x]]>", "<![if !IE]>", "<![ x>", "<!>", "<!-"):
        assert element_texts(odd + PAGE)[:2] == ["Major chains", "A&W"]
    for end in ("<![ x", "<![foo[", "<!", "</", "<span class=toctext"):
        assert element_texts(PAGE + end) == element_texts(PAGE)
        assert table_column_texts(PAGE + end) == table_column_texts(PAGE)


def test_an_unclosed_element_ends_with_its_parent():
    entries = "<li><span class=toctext>A{0}<li><span class=toctext>B{0}"
    for end in ("</li>", ""):
        assert element_texts(f"<div><ul>{entries.format(end)}</ul>tail</div>") == ["A", "B"]
    assert element_texts("<b><span class=toctext>x</b>y</span>z") == ["xy"]
    assert element_texts("<div>" * 10_000 + "<span class=toctext>deep") == ["deep"]
