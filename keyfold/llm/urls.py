"""URL filtering using a short list of host rules and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among unwanted URLs, and those with enough support and confidence become
blocking rules. An inverted index keys each rule by its rarest token, so a URL is compared only with the rules keyed
by one of its own tokens.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from keyfold.columns import ColumnOrName
from keyfold.llm.rows import salted_lookup
from keyfold.llm.text import ascii_lower, null_to_empty
from keyfold.plans.staging import Staging

ALLOW = "allow"
BLOCK = "block"
# Broadcast an index of up to this many rules or tokens. Larger indexes use a salted shuffle join.
MAX_BROADCAST_RULES = 200_000
# Longer runs of letters or digits are identifiers rather than words, and are split into multiple tokens.
MAX_TOKEN_LENGTH = 40
_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


class HostRule(NamedTuple):
    """A ``verdict`` for a ``host`` and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _PARTS, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _PARTS, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Extract distinct lowercased runs of letters or digits, prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(part: str, group: int) -> Column:
        text = lower(regexp_extract(null_to_empty(url), _PARTS, group))
        tokens = regexp_extract_all(
            text, lit(rf"\p{{L}}{{1,{MAX_TOKEN_LENGTH}}}|\d{{1,{MAX_TOKEN_LENGTH}}}"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.005,
    min_urls: int = 5,
    min_confidence: float = 0.7,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine blocking rules from ``labelled_urls`` (``url``, boolean ``unwanted``). Runs eagerly.

    A rule must match at least a ``min_support`` fraction of the unwanted URLs and at least ``min_urls`` of them, and
    at least a ``min_confidence`` fraction of its matches must be unwanted. It may have any number of tokens, but is
    dropped as redundant if a rule with a proper subset of its tokens has equal or higher confidence.

    A URL's basket contains all its frequent tokens. FP-growth enumerates every subset of a frequent basket, which is
    exponential for long, often repeated URLs. Itemsets from baskets with more than ``basket_tokens`` tokens are
    therefore grown level by level and pruned once they cannot lead to a rule. ``basket_tokens`` affects only
    performance.

    Returns each rule's sorted ``tokens``, its index ``key``, ``n_unwanted`` and ``confidence``. Rows with a null URL
    or label are ignored, and duplicate rows count once. The result is empty if there are too few unwanted URLs.
    """
    if not 0 < min_support <= 1 or min_urls < 1:
        raise ValueError(
            "min_support must be above 0 and at most 1, and min_urls at least 1"
        )
    staging = Staging(labelled_urls.sparkSession, "url-rules")
    examples = labelled_urls.select("url", "unwanted").dropna().distinct()
    examples = staging.stage(examples.withColumn("url_tokens", url_tokens("url")))
    n_unwanted = examples.filter("unwanted").count()
    min_count = max(min_urls, math.ceil(min_support * n_unwanted))

    tokens = examples.select("url", "unwanted", explode("url_tokens").alias("token"))
    frequent_tokens = staging.stage(
        tokens.groupBy("token")
        .agg(*_rule_aggregates())
        .filter(col("n_unwanted") >= min_count)
    )
    rarest_first = sort_array(collect_list(struct("n_urls", "token")))["token"]
    baskets = (
        _join_index(tokens, frequent_tokens, "token")
        .groupBy("url", "unwanted")
        .agg(rarest_first.alias("items"))
    )
    baskets = staging.stage(
        baskets.select(
            "unwanted", "items", (size("items") > basket_tokens).alias("is_long")
        )
    )

    # A frequent itemset either occurs in a long unwanted basket or gets all its support from the short ones.
    itemsets = _mine_frequent_itemsets(
        baskets.filter("unwanted AND NOT is_long").select("items"), min_count
    )
    levels = list(_grow_itemsets(baskets, frequent_tokens, min_count, staging))
    if levels:
        itemsets = itemsets.union(
            staging.union(*levels)
            .filter(col("confidence") >= min_confidence)
            .select("tokens")
        )
    itemset_tokens = itemsets.select(
        sort_array("items").alias("tokens"), explode("items").alias("token")
    )
    rarest_token = F.min(struct("n_urls", "token"))["token"]
    candidates = staging.stage(
        itemset_tokens.join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(rarest_token.alias("key"))
    )
    rule_stats = (
        _match_rules(examples, candidates)
        .groupBy("tokens", "key")
        .agg(*_rule_aggregates())
        .drop("n_urls")
    )
    strong_rules = staging.stage(
        rule_stats.filter(
            (col("n_unwanted") >= min_count) & (col("confidence") >= min_confidence)
        )
    )
    rules = staging.stage(_drop_redundant_rules(strong_rules))
    staging.release(
        examples, frequent_tokens, baskets, candidates, strong_rules, *levels
    )
    return rules


def classify_urls(
    pages: DataFrame, rules: DataFrame, host_rules: Sequence[HostRule] = ()
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    The longest matching host rule takes precedence, with ties broken by list order. If none matches, a URL is blocked
    when it contains all the tokens of one of the mined ``rules``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the host ``rule`` or null, the ``verdict``, and
    the highest-confidence matching ``mined_rule`` with its ``confidence``, or nulls. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Duplicate rows get identical results, and null ids are
    preserved. URLs of any length are processed in full. Empty input gives empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in host_rules):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}")
    keyed_pages = pages.select(
        struct("page_id", xxhash64("url").alias("url_hash")).alias("page"), "url"
    )
    matches = _match_rules(
        keyed_pages.withColumn("url_tokens", url_tokens("url")), rules
    ).select("page", "tokens", "confidence")
    rank = row_number().over(
        Window.partitionBy("page").orderBy(desc("confidence"), "tokens")
    )
    best_matches = matches.withColumn("rank", rank).filter(col("rank") == 1)

    url_parts = keyed_pages.select(
        "page", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_match = _longest_matching_host_rule(host_rules)
    mined_verdict = when(isnotnull("tokens"), BLOCK).otherwise(ALLOW)
    return url_parts.join(best_matches, "page", "left").select(
        *("page.page_id", "host", "path"),
        host_match["rule"].alias("rule"),
        coalesce(host_match["verdict"], mined_verdict).alias("verdict"),
        array_join("tokens", " ").alias("mined_rule"),
        "confidence",
    )


def _rule_aggregates() -> list[Column]:
    n_urls = count("*")
    n_unwanted = count_if("unwanted")
    return [
        n_urls.alias("n_urls"),
        n_unwanted.alias("n_unwanted"),
        (n_unwanted / n_urls).alias("confidence"),
    ]


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return baskets.limit(0)
    # FP-growth rounds minSupport * n_baskets up, so subtract 0.5 to stop floating-point error from adding one.
    return (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets)
        .fit(baskets)
        .freqItemsets.select("items")
    )


def _grow_itemsets(
    baskets: DataFrame, frequent_tokens: DataFrame, min_count: int, staging: Staging
) -> Iterator[DataFrame]:
    """Yield frequent candidate itemsets (``tokens``) from long unwanted baskets by size, counted over all baskets.

    Each token of an itemset must exclude a wanted URL that the remaining tokens match. Otherwise the itemset is
    pruned, because it and all its supersets have at least the same confidence without that token.
    """
    is_long_unwanted = col("unwanted") & col("is_long")
    if baskets.filter(is_long_unwanted).isEmpty():
        return
    baskets = baskets.withColumnRenamed("items", "url_tokens")
    tokens = col("tokens")
    n_wanted = (col("n_urls") - col("n_unwanted")).alias("n_wanted")
    suffix = F.slice(
        "url_tokens",
        array_position("url_tokens", element_at(tokens, -1)) + 1,
        size("url_tokens"),
    )
    subsets = transform(tokens, lambda token: array_remove(tokens, token))
    level = staging.stage(
        frequent_tokens.select(array("token").alias("tokens"), n_wanted, "confidence")
    )
    yield level
    while not (frontier := level.filter("n_wanted > 0")).isEmpty():
        matches = _match_rules(
            baskets, frontier.select(tokens, tokens[0].alias("key"))
        ).withColumn("token", explode(suffix))
        extensions = matches.groupBy(array_append(tokens, col("token")).alias("tokens"))
        itemset_stats = extensions.agg(
            *_rule_aggregates(), bool_or(is_long_unwanted).alias("has_source")
        )
        candidates = itemset_stats.filter(
            col("has_source") & (col("n_unwanted") >= min_count)
        )
        candidates = staging.stage(
            candidates.select(
                tokens, n_wanted, "confidence", explode(subsets).alias("part")
            )
        )
        subset_stats = frontier.select(
            tokens.alias("part"), col("n_wanted").alias("part_wanted")
        )
        more_selective = _join_index(candidates, subset_stats, "part").filter(
            "n_wanted < part_wanted"
        )
        subset_counts = more_selective.groupBy(*level.columns).count()
        level = staging.stage(
            subset_counts.filter(col("count") == size(tokens)).drop("count")
        )
        staging.release(candidates)
        yield level


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``url_tokens``, using the inverted index."""
    candidates = _join_index(
        urls.withColumn("key", explode_outer("url_tokens")), rules, "key"
    )
    return candidates.filter(size(array_except("tokens", "url_tokens")) == 0)


def _join_index(df: DataFrame, index: DataFrame, join_key: str) -> DataFrame:
    """Join to the index by broadcast or salting to avoid skew, as a large host's token may occur in most URLs."""
    if index.count() <= MAX_BROADCAST_RULES:
        return df.join(broadcast(index), join_key)
    return salted_lookup(df, index, [join_key], xxhash64(*df.columns))


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    supersets = rules.select(
        col("tokens").alias("url_tokens"), col("confidence").alias("own_confidence")
    )
    is_redundant = (size("tokens") < size("url_tokens")) & (
        col("confidence") >= col("own_confidence")
    )
    redundant_rules = (
        _match_rules(supersets, rules)
        .filter(is_redundant)
        .select(col("url_tokens").alias("tokens"))
    )
    return rules.join(redundant_rules, "tokens", "anti")


def _longest_matching_host_rule(host_rules: Sequence[HostRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    cases = []
    for rule in sorted(host_rules, key=lambda rule: -len(rule.host + rule.path)):
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(
            when(host.endswith(f".{rule.host}") & path.startswith(rule.path), result)
        )
    return coalesce(*cases, lit(None).cast("struct<rule:string,verdict:string>"))
