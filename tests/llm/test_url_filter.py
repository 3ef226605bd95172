"""Tests for URL filter rules, link resolution and aliases. All URLs and pages are synthetic."""

import random
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from tests.llm.corpora import assert_query_matches, sort_rows
from tests.support import collect_sorted_rows
from tillwatch.llm import queries, statements
from tillwatch.llm.components import find_component_roots, with_root
from tillwatch.llm.url_filter import filter_urls
from tillwatch.llm.urls import address, extract_alias_targets, resolve_link
from tillwatch.sources.literals import create_literal_df

RULES = [
    ("Bad.test", "/", "block"),
    ("bad.test", "/open/", "allow"),
    ("deep.bad.test", "/o", "block"),
    ("tie.test", None, "block"),
    ("tie.test", "", "allow"),
    (None, "/", "block"),
    ("test", "/", "perhaps"),
]


def run_url_filter(spark, pages: list[tuple], redirects: list[tuple] = ()):
    pages_df = create_literal_df(
        spark, pages, "page_id bigint, url string, html string"
    )
    conflicting_columns = dict.fromkeys(
        ["address", "host", "rule", "target", "verdict"], F.lit("extra")
    )
    return filter_urls(
        pages_df.withColumns(conflicting_columns),
        create_literal_df(spark, RULES, "host string, path string, verdict string"),
        create_literal_df(spark, redirects, "url string, target string"),
    )


def make_canonical_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_query_matches_reference_sql(spark):
    assert_query_matches(
        spark, queries.url_verdicts, statements.URL_VERDICTS_WITHOUT_ALIASES
    )


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "bad.test"
    cases = [
        (
            "HTTP://WWW.BAD.test/X?to=://a/#b",
            "www.bad.test",
            "/X",
            "bad.test/",
            "block",
        ),
        ("http://bad.test/open/1", "bad.test", "/open/1", "bad.test/open/", "allow"),
        (
            "http://deep.bad.test/open/1",
            "deep.bad.test",
            "/open/1",
            "deep.bad.test/o",
            "block",
        ),
        (f"http://{long_host}/", long_host, "/", "bad.test/", "block"),
        ("http://notbad.test/", "notbad.test", "/", None, "allow"),
        ("http://bad.test?/", "bad.test", "", None, "allow"),
        ("://É.tie.test#/", "É.tie.test", "", "tie.test", "allow"),
        ("bad.test/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    verdicts_df = run_url_filter(spark, [(None, url, None) for url, *_ in cases])
    assert collect_sorted_rows(verdicts_df) == sort_rows(
        (None, *case[1:], None) for case in cases
    )
    assert run_url_filter(spark, []).isEmpty()


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(
    spark, checkpoints
):
    pages = [
        (1, "http://mirror.test/1", make_canonical_html("https://short.test/x#top")),
        (2, "https://mirror.test/2", '<META HTTP-EQUIV=Refresh CONTENT="0; URL=/1">'),
        (
            3,
            "http://mirror.test/1?other",
            make_canonical_html("mailto:someone@bad.test"),
        ),
        (4, "http://bad.test/4", make_canonical_html("http://target.test/")),
        (5, "http://target.test/", None),
        (6, "http://bad.test/6", make_canonical_html("http://shared.test/")),
        (7, "http://bad.test/open/7", make_canonical_html("http://shared.test/")),
        (8, "http://shared.test/", make_canonical_html("")),
        (9, None, make_canonical_html("http://bad.test/4")),
        (
            10,
            "http://mirror.test/" + "x/" * 100_000,
            make_canonical_html("../y/" * 100),
        ),
    ]
    redirects = [("http://short.test/x", "//bad.test/never-crawled"), (None, None)]
    assert collect_sorted_rows(
        run_url_filter(spark, pages, redirects).select(
            "page_id", "verdict", "alias_rule"
        )
    ) == [
        (1, "block", "bad.test/"),
        (2, "block", "bad.test/"),
        (3, "allow", None),
        (4, "block", None),
        (5, "block", "bad.test/"),
        (6, "block", None),
        (7, "allow", None),
        (8, "allow", "bad.test/open/"),
        (9, "allow", None),
        (10, "allow", None),
    ]
    assert not any(
        "Python" in checkpoint.plan or "Arrow" in checkpoint.plan
        for checkpoint in checkpoints
    )


def test_alias_extraction_handles_html_variants_and_ignores_comments_and_scripts(spark):
    html = f"""<!-- {make_canonical_html("/comment")} --><script>x = '{make_canonical_html("/script")}'</script>
        <link href='/a?x=1&amp;y="2"' REL=canonical><link rel="stylesheet" href="/style">
        <link data-href="/decoy" rel="alternate canonical" href=/b>
        <meta content="5;url='/c'" http-equiv="refresh"><meta http-equiv="refresh" content="30">"""
    pages_df = create_literal_df(spark, [(html + "<p>" * 100_000,)], "html string")
    assert collect_sorted_rows(
        pages_df.select(extract_alias_targets(F.col("html")))
    ) == [(['/a?x=1&y="2"', "/b", "/c"],)]


def test_link_resolution_matches_urljoin(spark):
    links = [
        "c",
        "./c/",
        "../c",
        "../../../c",
        "..",
        "/c/./d",
        "?q",
        "#f",
        "",
        "//o.test",
        ".x",
    ]
    cases = [
        (base, link)
        for base in ("http://h.test/a/b?p", "http://h.test")
        for link in links
    ]
    links_df = create_literal_df(spark, cases, "base string, link string")
    resolved_df = links_df.select(
        "*", resolve_link(address(F.col("base")), F.col("link")).alias("target")
    )
    expected = [(*case, *urlsplit(urljoin(*case))[1:4]) for case in cases]
    url_parts = ("target.host", "target.path", "substring(target.query, 2)")
    assert collect_sorted_rows(
        resolved_df.selectExpr("base", "link", *url_parts)
    ) == sorted(expected)


def test_connected_components_match_reference_for_chain_star_and_cycle(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(60)] + [(n, 100) for n in range(100, 200)]
    edges += [
        (201, 202),
        (202, 201),
        *(rng.sample(range(210, 300), 2) for _ in range(50)),
    ]
    component_by_node = {node: frozenset([node]) for node in range(300)}
    for src, dst in edges:
        component_by_node.update(
            dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
        )

    roots = find_component_roots(
        create_literal_df(spark, edges, "src bigint, dst bigint")
    )
    nodes_df = with_root(spark.range(300), roots, "id", "root")
    components_df = nodes_df.groupBy("root").agg(F.collect_set("id"))
    assert {frozenset(members) for _, members in components_df.collect()} == set(
        component_by_node.values()
    )
