"""URL allow and block rules, indexed by token to avoid evaluating every rule against every URL.

A pattern is a host and a path prefix, such as `example.org/en/`. It matches that host and all its
subdomains. `*` matches any text within the host or within the path. Each rule is indexed by its
whole token that occurs in the fewest URLs. Joining on a URL's tokens finds the few candidate rules,
and only their regular expressions are evaluated. Everything runs inside the JVM.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    format_string,
    inline,
    lit,
    nvl,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    zeroifnull,
)

from clickledger.llm.expressions import nested_literal
from clickledger.operators.joins import salted_join
from clickledger.sources.store import materialize

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# An alphanumeric run next to a wildcard or at the end of a pattern may be a partial token.
_WHOLE_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?=[^A-Za-z0-9*])"
# Added to every URL as the fallback join key for rules that have no whole token.
_WILDCARD_TOKEN = ""
_BYTES_PER_INDEX_ROW = 100


class UrlRule(NamedTuple):
    """A rule that allows or blocks URLs matching a pattern."""

    verdict: str
    pattern: str
    priority: int = 0


# Hosts and paths that serve advertising, gambling, tracking or account forms instead of prose.
BOILERPLATE_RULES = tuple(
    UrlRule(BLOCK, pattern, priority=-1)
    for pattern in (
        "ads.*",
        "ads-*",
        "adserver.*",
        "casino.*",
        "casino-*",
        "tracker.*",
        "tracking.*",
        "*/wp-admin/",
        "*/wp-login.php",
        "*/cgi-bin/",
        "*/cart/",
        "*/checkout/",
        "*/*/adclick/",
    )
)


def build_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert rules to the DataFrame expected by `classify_urls`."""
    rows = [rule._asdict() for rule in rules]
    rule_array = nested_literal(
        rows, "array<struct<verdict string, pattern string, priority int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased `host` and the `path` after the first `://` (both empty if absent)."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule to a `regex`, its `tokens` and a `rank` that sets its precedence."""

    def glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
        return replace(escaped, lit("*"), lit(wildcard_regex))

    host = _ascii_lower(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    # Atomic groups match each path literal at its first occurrence, preventing backtracking there.
    regex = format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])(?>%s)",
        glob_to_regex(host, "[^/]*"),
        glob_to_regex(path, ")(?>.*?"),
    )
    tokens = regexp_extract_all(
        concat_ws(" ", host, path), lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rank = expr(
        "struct(coalesce(priority, 0) AS priority, length(pattern) AS length, verdict, pattern)"
    )
    valid_rules = rules.filter(
        (col("pattern") != "") & col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.select(
        regex.alias("regex"), tokens.alias("tokens"), rank.alias("rank")
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per rule, keyed by its `token` that occurs in the fewest URLs."""
    frequencies = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    rule_tokens = _compile_rules(rules).select(
        "regex", "rank", explode_outer("tokens").alias("token")
    )
    rarest = F.min(struct(zeroifnull("urls"), "token"))["token"]
    joined = salted_join(rule_tokens, frequencies, ["token"], "left")
    return joined.groupBy("regex", "rank").agg(
        nvl(rarest, lit(_WILDCARD_TOKEN)).alias("token")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    `rules` has `verdict`, `pattern` and `priority`. Among matching rules, the highest priority
    wins, then the longest pattern, then `block`. If none matches, `rule` is null and the verdict is
    `default`. Rules without a pattern or a known verdict are ignored, and a null priority is 0.
    A null URL has an empty host and path. Pages are deduplicated by id, host and path.
    Other columns are ignored, and either table may be empty.

    An index of up to `broadcast_bytes` is broadcast; a larger one uses a salted join on token.
    """
    urls = pages.select("page_id", *extract_host_and_path("url"))
    host_path = concat("host", "path")
    tokens = array_union(
        regexp_extract_all(host_path, lit(_TOKEN_PATTERN), 0), lit([_WILDCARD_TOKEN])
    )
    url_tokens = urls.withColumn("token", explode(tokens))

    index = materialize(_build_rule_index(rules, url_tokens), "rule-index")
    row_bytes = 3 * octet_length("regex") + _BYTES_PER_INDEX_ROW
    if (index.select(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        candidates = url_tokens.join(broadcast(index), "token")
    else:
        candidates = salted_join(url_tokens, index, ["token"])

    matches = candidates.filter(regexp_like(host_path, "regex")).select(
        *urls.columns, "rank"
    )
    matches_and_urls = matches.unionByName(urls, allowMissingColumns=True)
    best_matches = matches_and_urls.groupBy(*urls.columns).agg(
        F.max("rank").alias("winner")
    )
    return best_matches.select(
        *urls.columns,
        col("winner.pattern").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
