"""URL allowlist and blocklist matching, with rules indexed by their rarest literal token.

A rule consists of a host and a path, such as `example.org/es/`, where `*` matches any text within
the host or the path. It matches URLs on that host or its subdomains by path prefix.

A token is a sequence of letters and digits. A matching URL must contain all of a rule's literal
tokens, so each rule is indexed only by the token found in the fewest input URLs. Joining on token
yields a few candidate rules per URL, and only their regular expressions are evaluated. Neither the
rules nor the URLs need to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.rows import column, join_decisions, materialize_lookup, unpack_row
from flagfall.llm.urls import lower_ascii, url_host, url_path
from flagfall.sources.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_TOKEN = "[A-Za-z0-9]+"

# Skip tokens next to a wildcard or at the end of the path, which may match only part of a URL token.
_LITERAL_TOKEN = f"(?<![A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])"

# Added to every URL as the join key for rules that have no literal token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, and its `verdict` (`default` if unmatched).

    `rules` has the columns `rule` and `verdict`; rows containing a null are ignored. Ties on length
    prefer block rules, then the last rule in sort order. A URL that is null or has no `://` gets an
    empty host and path. URLs are deduplicated by host and path for matching.
    """
    url = column(url_column)
    target = F.concat(url_host(url), url_path(url)).alias("target")
    targets = materialize_to_parquet(pages.select(target).distinct())
    tokens = F.array_union(
        _find_all("target", _TOKEN), F.array(F.lit(_CATCH_ALL_TOKEN))
    )
    url_tokens = targets.select("target", F.explode(tokens).alias("token"))

    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = (
        url_tokens.join(materialize_lookup(index_rules(rules, url_tokens)), "token")
        .filter(F.regexp_like("target", F.col("regex")))
        .groupBy("target")
        .agg(F.max(precedence).alias("winner"))
        .select("target", "winner.rule", "winner.verdict")
    )
    keyed_pages = pages.select(
        F.struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        target,
    )
    output_columns = {name: F.col(name) for name in ("host", "path", "rule")}
    output_columns["verdict"] = F.coalesce("verdict", F.lit(default))
    return unpack_row(
        join_decisions(keyed_pages, best_matches, "target", "left"), output_columns
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and rarest `token`, by URL count and then rule count."""
    rules = rules.select("rule", "verdict").dropna().distinct()
    host = lower_ascii(F.substring_index("rule", "/", 1))
    path = F.substr("rule", F.length(host) + 1)
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, wildcard=".*"),
    )
    literals = F.array_distinct(
        _find_all(F.concat(host, F.lit("/"), path), _LITERAL_TOKEN)
    )
    rule_tokens = rules.select(
        "*", regex.alias("regex"), F.explode_outer(literals).alias("token")
    )
    rule_tokens = materialize_to_parquet(
        rule_tokens.fillna({"token": _CATCH_ALL_TOKEN})
    )

    rule_counts = materialize_lookup(
        rule_tokens.groupBy("token").agg(F.count("*").alias("n_rules"))
    )
    url_counts = url_tokens.join(rule_counts, "token").groupBy("token").count()
    frequency_order = F.struct(F.zeroifnull("count"), "n_rules", "token")
    return (
        rule_tokens.join(rule_counts, "token")
        .join(materialize_lookup(url_counts), "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(F.min(frequency_order)["token"].alias("token"))
    )


def _find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard))
