"""URL allow and block rules, indexed by their least frequent token.

Rules match a URL's address, which is its host followed by its path. A token is a run of characters
delimited by ASCII punctuation and spaces. Each rule lists tokens that every matching address must
contain, and is indexed by the one that occurs in the fewest addresses. An equi-join on an address's
tokens retrieves its candidate rules, and only their regular expressions are evaluated.

A rule like `*banner*` has no whole token, so it uses character trigrams instead, or shorter n-grams
if it has no trigrams. N-grams are extracted from addresses only if a rule needs them.

Rules are stored as DataFrame rows, so block lists can be any size. Build them with `site_rules`
and `wildcard_rules`, and combine them with `union`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    least,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from linewatch.llm.columns import ascii_lower, unpack_row, url_host, url_path, pack_row
from linewatch.operators.lookup import join_aggregate
from linewatch.sources.scratch import materialize, materialize_all, release

ALLOW, BLOCK = "allow", "block"

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TOKEN = f"[^{_SEPARATORS}]+"
# Exclude pattern tokens adjacent to a wildcard, as they may match only part of an address token.
_WHOLE_TOKEN = rf"(?<![^{_SEPARATORS}])(?<!\*){_TOKEN}+(?!\*)"
_MAX_NGRAM_LENGTH = 3


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules, named like `example.org/news/`, from (`action`, `host`, `path`) rows.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    or empty path matches every URL on the site. Rows with a null action or host are dropped.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit("(?![^/])"),
        _escape_regex(path),
    )
    tokens = concat(
        _extract_whole_tokens(host), _extract_whole_tokens(concat(path, lit("*")))
    )
    return _build_rules(sites, concat(host, path), regex, tokens)


def wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from (`action`, `pattern`) rows, with patterns such as `*/banners/*.gif`.

    A pattern must match the whole address, and `*` matches any sequence of characters. Rows with a
    null action or pattern are dropped.
    """
    literals = transform(split("pattern", r"\*+"), _escape_regex)
    last_index = size(literals) - 1

    def to_regex(literal: Column, index: Column) -> Column:
        # The first occurrence of an inner literal is enough, so an atomic group avoids backtracking.
        inner = format_string("(?>.*?%s)", literal)
        final = format_string(".*%s", literal)
        return (
            when(index == 0, literal).when(index < last_index, inner).otherwise(final)
        )

    regex = concat(
        lit(r"(?s)\A"), array_join(transform(literals, to_regex), ""), lit(r"\z")
    )
    return _build_rules(
        patterns, col("pattern"), regex, _extract_whole_tokens(col("pattern"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns to `pages`, based on each row's `url`.

    The matching rule with the longest name takes precedence; ties go to `block`, then to the
    greater name. If no rule matches, `rule` is null and `verdict` is `default`. Each distinct
    address is evaluated once, and the join key is the full address, so a dominant host causes no skew.

    A URL that is null, empty or missing `://` has an empty host and path. URLs are never truncated.
    Duplicate rows are preserved, and empty input gives empty output. Existing columns with one of
    the four output names are replaced; all others are kept.
    """
    host, path = url_host("url"), url_path("url")
    address = concat(host, path).alias("address")
    addresses, rules = materialize_all(
        pages.select(address).distinct(), rules.distinct()
    )
    matches = candidate_rules(addresses, rules).where(
        regexp_like("address", col("regex"))
    )
    top_rule = F.max(struct(F.length("rule"), "action", "rule"))
    best_matches = materialize(matches.groupBy("address").agg(top_rule.alias("winner")))
    release(addresses, rules)

    packed_pages = pages.select(
        pack_row(), host.alias("host"), path.alias("path"), address
    )
    with_verdicts = packed_pages.join(best_matches, "address", "left").withColumns(
        {"rule": col("winner.rule"), "verdict": coalesce("winner.action", lit(default))}
    )
    return unpack_row(with_verdicts, "host", "path", "rule", "verdict")


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `address` to the rules indexed by any of its tokens."""
    (ngram_lengths,) = rules.agg(collect_set("fragment_length")).first()
    ngrams = (_extract_ngrams(col("address"), lit(length)) for length in ngram_lengths)
    whole_tokens = regexp_extract_all("address", lit(_TOKEN), 0)
    distinct_tokens = array_distinct(concat(whole_tokens, *ngrams))
    address_tokens = addresses.select(
        "address", explode(distinct_tokens).alias("token")
    )
    rule_tokens = rules.select(
        "rule", "action", "regex", explode("tokens").alias("token")
    )
    frequencies = address_tokens.groupBy("token").count()
    sort_key = struct(coalesce("count", lit(0)), -F.length("token"), "token")
    rule_index = (
        join_aggregate(rule_tokens, frequencies, "token", how="left")
        .groupBy("rule", "action", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    return address_tokens.join(materialize(rule_index), "token")


def _build_rules(
    source: DataFrame, name: Column, regex: Column, tokens: Column
) -> DataFrame:
    """Return `rule`, `action`, `regex`, `tokens` and, for n-gram tokens, their `fragment_length`.

    An action other than `ALLOW` or `BLOCK` fails the job.
    """
    action = col("action")
    action_error = raise_error(format_string("rule %s must allow or block", name))
    max_literal_length = array_max(transform(split(name, r"\*"), F.length))
    ngram_length = when(
        size(tokens) == 0, least(max_literal_length, lit(_MAX_NGRAM_LENGTH))
    )
    return source.where(name.isNotNull() & action.isNotNull()).select(
        name.alias("rule"),
        when(action.isin(ALLOW, BLOCK), action).otherwise(action_error).alias("action"),
        regex.alias("regex"),
        when(ngram_length.isNull(), tokens)
        .otherwise(_extract_ngrams(name, ngram_length))
        .alias("tokens"),
        ngram_length.alias("fragment_length"),
    )


def _extract_whole_tokens(pattern: Column) -> Column:
    return regexp_extract_all(pattern, lit(_WHOLE_TOKEN), 0)


def _extract_ngrams(text: Column, length: Column) -> Column:
    """Extract all overlapping character n-grams of the given length that contain no `*`."""
    return regexp_extract_all(text, format_string("(?=([^*]{%d}))", length), 1)


def _escape_regex(text: Column) -> Column:
    """Escape `text` so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
