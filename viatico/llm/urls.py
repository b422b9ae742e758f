"""URL filtering with allowlist and blocklist rules, without evaluating every rule against every URL.

Each rule is indexed by one of the tokens that a matching URL must contain: the one that occurs in the fewest input
URLs. An equi-join on token finds the candidate rules for each URL, and only their regular expressions are evaluated.
Rules are stored as DataFrame rows, so rule lists can be arbitrarily large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from viatico.llm.corpus import ascii_lower, text_or_empty
from viatico.storage.scratch import ScratchFolder

_TOKEN_PATTERN = "[a-z0-9]+"

# A rule's token is only guaranteed to be a complete URL token if the rule has a delimiter on both sides of it.
_WHOLE_TOKEN_PATTERN = "(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])"

# Added to every URL's tokens. Used as the index key for rules that have no other token.
_WILDCARD_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``action``, ``host`` and ``path``.

    A site rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null path is
    treated as empty.
    """
    host = ascii_lower(col("host"))
    path = text_or_empty("path")
    regex = concat(
        lit(r"^(?:[^/?#]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?#])"),
        _escape_regex(path),
    )
    token_source = concat(lit("."), host, when(path == "", "/").otherwise(path))
    return _build_rules(sites, "site", concat(host, path), regex, token_source)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of ``action`` and ``pattern``.

    Patterns are case-insensitive and may match anywhere after ``://``. ``*`` matches any text, and ``^`` matches the
    start, the end or any character other than an ASCII letter or digit.
    """
    pattern = col("pattern")
    regex = replace(_escape_regex(pattern), lit(r"\^"), lit(r"(?:\A|[^a-z0-9]|\z)"))
    # The first match of each segment between wildcards is sufficient, so use atomic groups to avoid backtracking.
    regex = concat(
        lit(r"(?is)\A(?>.*?"), replace(regex, lit(r"\*"), lit(")(?>.*?")), lit(")")
    )
    return _build_rules(patterns, "pattern", pattern, regex, pattern)


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _build_rules(
    source: DataFrame, kind: str, name: Column, regex: Column, token_source: Column
) -> DataFrame:
    tokens = array_distinct(
        regexp_extract_all(ascii_lower(token_source), lit(_WHOLE_TOKEN_PATTERN), 0)
    )
    return source.filter((name != "") & col("action").isin("allow", "block")).select(
        lit(kind).alias("kind"),
        name.alias("rule"),
        "action",
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_WILDCARD_TOKEN)))
        .alias("tokens"),
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, lower-cased ``host``, ``path`` and ``address``.

    Rules are matched against ``address``, which is the host and everything after it.
    """

    def extract_group(group: int) -> Column:
        return regexp_extract(
            text_or_empty("url"), "(?s)://([^/?#]*)([^?#]*)(.*)", group
        )

    parts = pages.select(
        "page_id",
        ascii_lower(extract_group(1)).alias("host"),
        extract_group(2).alias("path"),
        extract_group(3).alias("rest"),
    )
    return parts.select(
        "page_id", "host", "path", concat("host", "path", "rest").alias("address")
    )


def tokenize_addresses(urls: DataFrame) -> DataFrame:
    """Explode each distinct ``address`` into one row per distinct ``token``, including the wildcard token."""
    tokens = array_distinct(
        regexp_extract_all(ascii_lower(col("address")), lit(_TOKEN_PATTERN), 0)
    )
    return (
        urls.select("address")
        .distinct()
        .withColumn("token", explode(array_append(tokens, _WILDCARD_TOKEN)))
    )


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Deduplicate rules and index each by its least frequent ``token`` in ``tokens``, breaking ties alphabetically."""
    rule_tokens = rules.withColumn("token", explode("tokens")).join(
        tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    return rule_tokens.groupBy("kind", "rule", "action", "regex").agg(
        rarest_token.alias("token")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``verdict`` and the ``rule`` that determined it.

    Matching rules are ranked by ``kind`` (site before pattern), then length (longest first), then action (``block``
    first), then alphabetically. If no rule matches, the verdict is ``default``. A URL that is null or has no ``://``
    gets an empty host and path. Rules that are null or empty, or whose action is neither allow nor block, are
    ignored. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    scratch = ScratchFolder(pages.sparkSession)
    urls = parse_urls(pages)
    tokens = tokenize_addresses(urls)
    matches = tokens.join(scratch.save(index_rules(rules, tokens)), "token").filter(
        regexp_like("address", "regex")
    )
    precedence = [col("kind") != "site", -length("rule"), col("action") != "block"]
    best_matches = matches.groupBy("address").agg(
        F.min(struct(*precedence, "rule", "kind", "action")).alias("winner")
    )
    return urls.join(scratch.save(best_matches), "address", "left").select(
        *("page_id", "host", "path", "winner.rule"),
        coalesce("winner.action", lit(default)).alias("verdict"),
        "winner.kind",
    )
