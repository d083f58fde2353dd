import random
import re
from fnmatch import fnmatchcase

from flagfall.llm.url_filters import index_rules, apply_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    sort_rows,
    make_df,
    with_conflicting_columns,
)

RULE_SCHEMA = "rule string, verdict string"


def match_rules_brute_force(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")

    def matches_url(rule):
        rule_host, slash, rule_path = rule.partition("/")
        host_patterns = rule_host.lower(), f"*.{rule_host.lower()}"
        return any(fnmatchcase(host, h) for h in host_patterns) and fnmatchcase(
            path, f"{slash}{rule_path}*"
        )

    matches = [
        (len(r), verdict == "block", r, verdict)
        for r, verdict in rules
        if matches_url(r)
    ]
    return url, host, path, *max(matches, default=(0, 0, None, "allow"))[2:]


def test_indexed_rule_lookup_matches_brute_force(
    spark, many_partitions, nothing_is_small
):
    rng = random.Random(0)

    def join_random_parts(separator, parts, min_parts):
        return separator.join(rng.choices(parts, k=rng.randint(min_parts, 3)))

    def generate_address(extra_parts):
        host = join_random_parts(".", ["a", "ab", "b-c", "Org", *extra_parts], 1)
        return host + join_random_parts(
            "", ["/", "/x", "/x1", ".y", "+(", "/é", *extra_parts], 0
        )

    rules = [
        (generate_address(["*", "a*"]), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [
        f"https://{generate_address([])}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(600)
    ]
    result_df = apply_url_rules(
        make_df(spark, zip(urls), "url string"), make_df(spark, rules, RULE_SCHEMA)
    )
    assert sort_rows(result_df) == sort_rows(
        match_rules_brute_force(url, rules) for url in urls
    )


def test_edge_case_urls(spark):
    rules = [("org/", "allow"), ("example.org/en/1", "block"), ("tie.net", "allow")]
    rules += [("tie.net", "block"), ("org/", "allow")]
    urls = [None, None, "", "example.org/en/1", "://"]
    urls += ["http://example.org", "x://Example.ORG/en/19"]
    urls += [
        "http://notexample.org/en/1",
        "http://example.org:80/en/1",
        "http://a.org/EN/1\n",
    ]
    urls += [
        "http://a.net/?u=http://a.org/",
        "http://É.tie.net",
        "http://a.org/" + "b/" * 100_000,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, zip(urls), "url string"), "target", "rule"
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, [*rules, (None, "block"), ("net", None)], RULE_SCHEMA)
    )
    expected = (match_rules_brute_force(url, rules) for url in urls)
    assert sort_rows(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(result_df.first())


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules_df = make_df(
        spark, [(r, "block") for r in ("shop.com/de/x", "ad*.com/", "*/a")], RULE_SCHEMA
    )
    url_tokens_df = make_df(
        spark, zip(["com"] * 3 + ["shop"] * 2 + ["de"]), "token string"
    )
    token_by_rule = dict(
        index_rules(rules_df, url_tokens_df).select("rule", "token").collect()
    )
    assert token_by_rule == {"shop.com/de/x": "de", "ad*.com/": "com", "*/a": ""}


def test_empty_tables(spark):
    pages_df = make_df(spark, [("http://a.org/",)], "url string")
    rules_df = make_df(spark, [], RULE_SCHEMA)
    assert (
        apply_url_rules(pages_df, rules_df, default="block").first().verdict == "block"
    )
    assert apply_url_rules(
        pages_df.limit(0), make_df(spark, [("org", "block")], RULE_SCHEMA)
    ).isEmpty()
