"""Nested elements, HTML entities and JSON documents, on pages and texts made up for the tests."""

import html

import pytest

from tastebase.functions.jsontext import is_json_document
from tastebase.functions.markup import select_inner
from tastebase.functions.text import decode_entities
from tastebase.operators import captures, links
from tastebase.operators.providers import grubhub, ubereats
from tests.pages import capture, captures_df


def column(spark, values, function):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(function("v")).collect()]


def test_entities_are_decoded_once(spark):
    texts = ["caf&eacute; &#8217;x&#x1F600; &amp;#38; &amp;lt;", "&quot;a&quot;&nbsp;&apos;&gt;", "a & b &; c", "", "&&amp;", "Joe&#146;s &#128; &#x99;"]
    assert column(spark, texts, decode_entities) == [html.unescape(t) for t in texts]
    assert column(spark, [None, "&nosuch; &#55296; &#0;"], decode_entities) == [None, "&nosuch; � �"]


@pytest.mark.parametrize("page, want", [
    ("<div class='x'><p>no</p></div><div class=\"x\"><div>a</div><b>b</b></div>c", ["<div>a</div><b>b</b>"]),
    ("<div class=\"x\"><div class=\"x\">in</div></div><div class=\"x\">cut <i>", ["<div class=\"x\">in</div>", "cut <i>"]),
    ("<!-- <div class=\"x\"> --><script>'<div class=\"x\">'</script></div></p>", []),
    ("", []),
])
def test_selected_elements_keep_what_is_nested(page, want):
    assert select_inner(page, [("div", "class=\"x\"")]) == want


def test_links_after_an_inner_element(spark):
    page = "<div class=\"_list_item\"><div>x</div><a href=\"/r?a=1&amp;amp;b\">y</a></div><a href=\"/other\">z</a>"
    pane = "<div jsaction=\"mouseover:pane.q\"><div></div><a href=\"/p\"></a></div>"
    rows = captures_df(spark, [capture(1, "tripadvisor", "search", page), capture(2, "google_restaurant", "search", pane),
                               capture(3, "google_restaurant", "search", pane)])
    found = links.extract_links(rows)
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, "detail", "https://host.test/r?a=1&amp;b"), (2, 0, "detail", "https://host.test/p"),
        (3, 0, "detail", "https://host.test/p")]
    assert sorted(map(tuple, links.distinct_links(found).collect())) == [
        ("https://host.test/p", 2, 0, "detail", 2), ("https://host.test/r?a=1&amp;b", 1, 0, "detail", 1)]


def test_script_directly_inside_the_main_element(spark):
    page = "<main id=\"main-content\"><div><script>[1]</script></div><script>[2]</script></main>"
    rows = captures.extract_embedded_json(captures_df(spark, [capture(1, "ubereats", "detail", page)])).collect()
    assert [(r.source, r.payload, r.is_valid) for r in rows] == [("json_ld", "[2]", True)]


def test_python_gets_large_pages_in_small_batches(spark):
    def size(batches):
        for batch in batches:
            yield batch[["v"]].map(len).sum().to_frame("size")

    pages = spark.range(0, 200, 1, 1).selectExpr("repeat(cast(id % 10 AS string), 100000) AS v")
    sizes = [r["size"] for r in pages.mapInPandas(size, "size long").collect()]
    assert sum(sizes) == 20_000_000 and max(sizes) < 5_000_000


def test_store_pages_are_walked_once(spark):
    page = "<main id=\"main-content\"><script>{\"@id\": \"u\"}</script></main>"
    found = ubereats.structured_data(captures_df(spark, [capture(1, "ubereats", "detail", page, parent_key="k")]))
    assert [r.ld["@id"] for r in found.collect()] == ["u"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_null_uuid_of_a_menu_item_is_not_its_id(spark):
    body = ('{"restaurant": {"menu_category_list": [{"name": "c", "menu_item_list": '
            '[{"uuid": null, "id": 1}, {"id": 2}, {"uuid": "u", "id": 3}]}]}}')
    rows = grubhub.menu(captures_df(spark, [capture(1, "grubhub", "detail", body)])).collect()
    assert [r.uuid for r in sorted(rows, key=lambda r: r.item_pos)] == [None, "2", "u"]


def test_only_one_complete_json_document_counts(spark):
    texts = ["{}", " [1, 2] ", "1", "", "1,2", "1],[2", "{} x", "{'a': 1}", "NaN", '{"a": {"b": [null]}}', "[", None, "[+1]", "[-Infinity]", "[01]",
             "[1,]", '{"it\'s": "a \\" \'NaN\'"}', "// x\n1", "{a: 1}", '["\t"]']
    assert column(spark, texts, is_json_document) == [True, True, True] + [False] * 6 + [True] + [False] * 6 + [True] + [False] * 3
    large = spark.range(1).selectExpr("concat('[', repeat('\"abcdefgh\",', 13000000), '0]') AS v")
    assert large.select(is_json_document("v")).first()[0]


def test_next_page_may_come_from_another_host(spark):
    page = "<a class=\"nav next\" data-page=\"2\" href=\"/r-oa30?a=1&amp;b=2\">Next</a>"
    rows = [capture(i, "tripadvisor", "search", body, url=url, page_no=n) for i, body, url, n in (
        (1, page, "https://www.host.test/r", 1), (2, "<p>last</p>", "https://eu.host.test/r-oa30?a=1&b=2", 2))]
    found = links.next_pages(captures_df(spark, rows)).collect()
    assert [(r.capture_id, r.next_cursor, r.captured) for r in found] == [(1, "/r-oa30?a=1&b=2", True)]
