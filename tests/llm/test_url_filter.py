"""Tests for URL filtering rules and path templates. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from cheatsift.llm.queries import URL_RULES
from cheatsift.llm.url_filter import (
    RULES_SCHEMA,
    filter_urls,
    is_junk_page,
    create_rule_table,
)
from cheatsift.runtime import create_local_df
from tests.compare import assert_rows
from tests.llm.made_up import generate_text, with_clashing_columns


def _filter(spark, rows, rules=URL_RULES):
    pages_df = create_local_df(spark, rows, "page_id bigint, url string, junk boolean")
    rules = create_local_df(spark, rules, RULES_SCHEMA)
    return filter_urls(with_clashing_columns(pages_df), rules, F.col("junk"))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es" + "/x" * 20_000
    cases = [
        ("http://Example.COM/en/a?b#c", "example.com", "/en/a", "example.com/en/"),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("https://notexample.com/en/a", "notexample.com", "/en/a", "com/"),
        ("https://example.com/EN/a", "example.com", "/EN/a", "com/"),
        ("https://example.com?x=/en/", "example.com", "", None),
        ("https://example.com:80/en/", "example.com:80", "/en/", None),
        ("a://net/fr/\nb://com/#", "net", "/fr/\nb://com/", "net/fr/"),
        ("https://É.internet/es/", "É.internet", "/es/", None),
        (f"ftp://a.net{long_path}", "a.net", long_path, "net/es/"),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    rules = [*URL_RULES, *URL_RULES, ("allow", "net", "/fr/"), ("block", None, "/")]
    result_df = _filter(spark, [(None, case[0], None) for case in cases], rules)
    verdicts = {host + path: verdict for verdict, host, path in URL_RULES}
    expected = [(*case[1:], verdicts.get(case[3], "allow")) for case in cases]
    assert_rows(result_df.select("host", "path", "rule", "verdict"), expected)


def test_handles_thousands_of_nested_rules_for_one_host(spark):
    verdicts = {f"/{n}": "block" if n % 2 else "allow" for n in range(3, 30_000, 3)}
    rules = [(verdict, "Hot.org", path) for path, verdict in verdicts.items()]
    expected = []
    for n in range(0, 100_000, 37):
        matching_prefixes = [
            f"/{n}"[:end] for end in range(7) if f"/{n}"[:end] in verdicts
        ]
        expected += [
            (n, f"hot.org{path}", verdicts[path]) for path in matching_prefixes[-1:]
        ]
    pages = [
        (n, f"https://s{n % 5}.hot.org/{n}/x", None) for n in range(0, 100_000, 37)
    ]
    result_df = _filter(spark, pages, rules).select("page_id", "rule", "verdict")
    assert_rows(result_df.dropna(), expected)


@pytest.mark.parametrize(
    "rules, decision",
    [([], (None, "allow")), ([("block", "org", "")], ("org", "block"))],
)
def test_handles_empty_rule_table_and_host_only_rule(spark, rules, decision):
    pages_df = create_local_df(
        spark, [(1, "a://b.org"), (2, "a://org/")], "page_id bigint, url string"
    )
    result_df = filter_urls(pages_df, create_rule_table(spark, rules), F.lit(False))
    assert_rows(result_df.select("rule", "verdict"), [decision] * 2)


@pytest.mark.parametrize("plan", ["many_tasks", "nothing_fits_broadcast"])
def test_classifies_unlabelled_urls_by_path_template(spark, request, plan):
    request.getfixturevalue(plan)
    names = sorted(set(generate_text(0, 80).split()))
    labelled = [("d.org/once/1", True)]
    for name in names:
        labelled += [
            (f"b.org/user/{name}/ads", True),
            (f"b.org/user/{name}/bio", False),
        ]
    for n in range(30):
        labelled += [(f"a.org/news/{n}.html", False), (f"a.org/sport/{n}.html", False)]
        labelled += [(f"c.org/tag/{n}", True), (f"c.org/post/{n}", False)]
        labelled += [(f"e.com/spam/{n}", True)]
    held_out = [
        ("a.org/sport/777.html", "/*/{n}.html", "allow"),
        ("b.org/user/newcomer/ads", "/user/*/ads", "block"),
        ("b.org/user/newcomer/bio", "/user/*/bio", "allow"),
        ("c.org/tag/777", "/tag/{n}", "block"),
        ("c.org/post/777", "/post/{n}", "allow"),
        ("d.org/once/2", "/once/{n}", "allow"),
        ("e.com/spam/777", "/spam/{n}", "allow"),
        ("f.org/tag/123e4567-e89b-12d3-a456-426614174000", "/tag/{id}", "allow"),
        ("g.org", "/", "allow"),
    ]
    rows = [(None, f"https://{url}", is_junk) for url, is_junk in labelled]
    rows += [(n, f"https://{case[0]}", None) for n, case in enumerate(held_out)]
    result_df = (
        _filter(spark, rows)
        .dropna(subset="page_id")
        .select("page_id", "template", "verdict")
    )
    assert_rows(result_df, [(n, *case[1:]) for n, case in enumerate(held_out)])


@pytest.mark.parametrize("n_shared", [6, 2000])
def test_distinguishes_path_branches_at_any_depth(spark, n_shared):
    prefix = "/x" * n_shared
    rows, expected = [], []
    for host, n_junk, n_clean in [("even.org", 1000, 1000), ("uneven.org", 900, 100)]:
        for segment, n_pages, verdict in [
            ("ads", n_junk, "block"),
            ("docs", n_clean, "allow"),
        ]:
            rows += [
                (n, f"https://{host}{prefix}/{segment}/{n}", segment == "ads")
                for n in range(n_pages)
            ]
            expected += [(host, f"{prefix}/{segment}/{{n}}", verdict, n_pages)]
    assert_rows(
        _filter(spark, rows).groupBy("host", "template", "verdict").count(), expected
    )


@pytest.mark.parametrize("plan", ["many_tasks", "nothing_fits_broadcast"])
def test_infers_templates_for_deep_paths_that_merge_branch_or_end_early(
    spark, request, plan
):
    request.getfixturevalue(plan)
    prefix = "/a/b/c/d/e/f/g"
    cases = [("a.org", "/a/b//", None, "/a/b"), ("a.org", prefix, None, prefix)]
    for segment in "pqrstuvwé":
        cases += [("a.org", f"{prefix}/{segment}/h/i/ads", True, f"{prefix}/*/h/i/ads")]
        cases += [
            ("a.org", f"{prefix}/{segment}/h/i/bio/j", False, f"{prefix}/*/h/i/bio/j")
        ]
        cases += [("a.org", f"{prefix}/{segment}/h", None, f"{prefix}/*/h")]
    cases += [("nested.org", "/x" * n, None, "/x" * n) for n in range(1, 300)]
    rows = [
        (n, f"https://{host}{path}", is_junk)
        for n, (host, path, is_junk, _) in enumerate(cases)
    ]
    result_df = _filter(spark, rows).select(
        "page_id", "template", F.col("verdict") == "block"
    )
    assert_rows(
        result_df, [(n, case[3], bool(case[2])) for n, case in enumerate(cases)]
    )


def test_handles_path_that_branches_at_every_segment(spark):
    cases = [("/x" * depth + "/ads", "block") for depth in range(9)]
    cases += [("/x" * 9, "allow")] * 9
    rows = [
        (n, f"a://b.org{path}", verdict == "block")
        for path, verdict in cases
        for n in range(20)
    ]
    assert_rows(_filter(spark, rows).select("template", "verdict"), cases * 20)


def test_detects_junk_pages_from_visible_text(spark):
    text = generate_text(0, 40)
    pages = [
        (f"<style>a{{width:100%}}{'#' * 50}</style><p>{text} &#38;</p>", False),
        (f"<p>{text.replace(' ', ' | ')}</p>", True),
        (f"<p>Short.</p><script>{text}", True),
        (None, None),
    ]
    html_df = create_local_df(spark, [page[:1] for page in pages], "html string")
    assert_rows(html_df.withColumn("junk", is_junk_page("html")), pages)
