import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import format_string, lit

from keyfold.llm import urls
from keyfold.llm.queries import HOST_RULES, url_verdicts
from keyfold.llm.urls import classify_urls, mine_rules
from tests.llm.corpus import ascii_lower
from tests.support import (
    assert_rows_equal_unordered,
    make_df,
    max_partition_fraction,
    collect_rows,
    sql_rows,
)

LABELLED_URL_SCHEMA = "url string, unwanted boolean"
# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/",
        "://",
        "://net/",
        "http://net",
        "http://a.NET/x",
        "http://planet/",
        "http://a.net:80/",
    ),
    *(
        "http://example.net/en/",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "x://example.com/de/a?b#c",
    ),
    *(
        "http://example.com?/de/",
        "http://É.org/fr/#x",
        "a?b://c.net/\n/d://e.org/fr/",
        "http://a.org/" + "é/" * 20_000,
    ),
]


def expected_rule_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        r
        for r in HOST_RULES
        if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def generate_labelled_urls(seed, count):
    """Yield (url, true label, noisy label). A URL is unwanted if its host is ``spam``, or ``free`` with a ``prize`` path."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["news", "shop", "free", "wiki", "spam"])
        segment = rng.choice(["prize", "about", "help", "jobs"])
        unwanted = host == "spam" or (host, segment) == ("free", "prize")
        yield f"https://{host}.example.com/{segment}/{seed}{i}", unwanted, unwanted != (
            rng.random() < 0.03
        )


def expected_patterns(examples):
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, label in set(examples):
        parts = zip(("host", "path"), expected_rule_match(url))
        tokens = sorted(
            {
                f"{part}:{word}"
                for part, text in parts
                for word in re.findall("[a-z]+|[0-9]+", text)
            }
        )
        for itemset in (
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ):
            total_counts[itemset] += 1
            unwanted_counts[itemset] += label
    confidences = {
        tokens: n / total_counts[tokens]
        for tokens, n in unwanted_counts.items()
        if n >= 5 and n / total_counts[tokens] >= 0.7
    }
    non_redundant = [
        a
        for a in confidences
        if not any(
            set(b) < set(a) and confidences[b] >= confidences[a] for b in confidences
        )
    ]
    return [
        (list(tokens), unwanted_counts[tokens], confidences[tokens])
        for tokens in non_redundant
    ]


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(make_df(spark, [], LABELLED_URL_SCHEMA))


@pytest.fixture(scope="module")
def rules(spark):
    examples = [(url, label) for url, _, label in generate_labelled_urls(1, 1500)]
    return mine_rules(
        make_df(
            spark,
            [*examples, *examples[:9], (None, True), ("http://a/b", None)],
            LABELLED_URL_SCHEMA,
        )
    )


def test_query_applies_host_rules(spark, generated_dir):
    url_by_page_id = dict(sql_rows(generated_dir, "SELECT page_id, url FROM pages"))
    verdict_rows = collect_rows(url_verdicts(spark, str(generated_dir)))
    assert_rows_equal_unordered(
        [row[:4] for row in verdict_rows],
        [
            (page_id, *expected_rule_match(url)[:3])
            for page_id, url in url_by_page_id.items()
        ],
    )
    for page_id, _, _, rule, verdict, mined_rule, _ in verdict_rows:
        assert verdict == (
            "block"
            if mined_rule and not rule
            else expected_rule_match(url_by_page_id[page_id])[3]
        )


@pytest.mark.parametrize(
    "rows",
    [[*enumerate(EDGE_CASE_URLS), *[(None, "a://net/")] * 2, (0, "a://org/fr/")], []],
)
def test_handles_edge_case_rows(spark, rules, no_rules, rows):
    pages_df = make_df(spark, rows, "page_id long, url string")
    pages_df = pages_df.withColumns(
        {name: lit(name) for name in ("host", "path", "page", "key", "tokens", "rule")}
    )
    for rules_df in (rules, no_rules):
        verdicts_df = classify_urls(pages_df, rules_df, HOST_RULES)
        assert_rows_equal_unordered(
            verdicts_df,
            [(page_id, *expected_rule_match(url), None, None) for page_id, url in rows],
        )


def test_mined_rules_match_brute_force(rules):
    expected = expected_patterns(
        (url, label) for url, _, label in generate_labelled_urls(1, 1500)
    )
    assert_rows_equal_unordered(
        rules.select("tokens", "n_unwanted", "confidence"), expected
    )


def test_low_confidence_tokens_combine_into_rule_in_long_urls(spark):
    long_path = "/".join("abcdefghij")
    examples = [(f"http://free/prize/{long_path}/{n}", True) for n in range(3)]
    examples += [(f"http://free/prize/{n}", True) for n in range(3, 6)]
    examples += [(f"http://spam/{long_path}/{n}", n > 10) for n in range(10, 16)]
    examples += [
        (f"http://{site}/{n}", False)
        for site in ("free/help", "news/prize")
        for n in range(20, 40)
    ]
    mined_rules = collect_rows(
        mine_rules(make_df(spark, examples, LABELLED_URL_SCHEMA)).select(
            "tokens", "n_unwanted", "confidence"
        )
    )
    assert_rows_equal_unordered(mined_rules, expected_patterns(examples))
    assert ["host:free", "path:prize"] in [list(tokens) for tokens, _, _ in mined_rules]


@pytest.mark.parametrize("basket_tokens", [0, 10])
def test_mines_four_token_rule(spark, basket_tokens):
    paths = [
        "/".join(segments) for size in (3, 4) for segments in combinations("abcd", size)
    ]
    examples = [
        (f"http://site/{path}/{n}", path == "a/b/c/d")
        for n, path in enumerate(paths * 6)
    ]
    rules_df = mine_rules(
        make_df(spark, examples, LABELLED_URL_SCHEMA), basket_tokens=basket_tokens
    )
    assert_rows_equal_unordered(
        rules_df.select("tokens", "n_unwanted", "confidence"),
        [([f"path:{name}" for name in "abcd"], 6, 1.0)],
    )


@pytest.mark.parametrize("basket_tokens, max_broadcast", [(0, 1000), (5, 0)])
def test_mined_rules_are_independent_of_basket_size(
    spark, monkeypatch, basket_tokens, max_broadcast
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_RULES", max_broadcast)
    rng = random.Random(3)
    paths = ["/".join(rng.sample("abcdefg", rng.randint(1, 6))) for _ in range(120)]
    examples = [
        (f"http://site/{path}/{n}", rng.random() < 0.55) for n, path in enumerate(paths)
    ]
    rules_df = mine_rules(
        make_df(spark, examples, LABELLED_URL_SCHEMA), basket_tokens=basket_tokens
    )
    assert_rows_equal_unordered(
        rules_df.select("tokens", "n_unwanted", "confidence"),
        expected_patterns(examples),
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_classifies_held_out_urls_by_token_combinations(
    spark, rules, monkeypatch, as_if_large, max_broadcast
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_RULES", max_broadcast)
    held_out = list(generate_labelled_urls(2, 300))
    verdicts_df = classify_urls(
        make_df(
            spark, enumerate(row[0] for row in held_out), "page_id long, url string"
        ),
        rules,
    )
    assert_rows_equal_unordered(
        verdicts_df.select("page_id", "verdict"),
        enumerate("block" if row[1] else "allow" for row in held_out),
    )


def test_large_rule_index_avoids_partition_skew_on_hot_host(
    spark, rules, monkeypatch, as_if_large
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_RULES", 0)
    pages_df = spark.range(4000).withColumn(
        "url_tokens", urls.url_tokens(format_string("http://spam.org/%d", "id"))
    )
    assert max_partition_fraction(urls._match_rules(pages_df, rules)) < 0.35


def test_host_rule_overrides_mined_rule(spark, rules):
    pages_df = make_df(
        spark,
        [(1, "http://spam.org/fr/"), (2, "http://spam.org/de/")],
        "page_id long, url string",
    )
    assert_rows_equal_unordered(
        classify_urls(pages_df, rules, HOST_RULES).select("page_id", "verdict"),
        [(1, "allow"), (2, "block")],
    )


def test_similar_long_urls_do_not_cause_combinatorial_explosion(spark):
    long_path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rules_df = mine_rules(
        make_df(
            spark,
            [(f"http://spam/{long_path}/{n}", True) for n in range(50)],
            LABELLED_URL_SCHEMA,
        )
    )
    assert {len(tokens) for (tokens,) in collect_rows(rules_df.select("tokens"))} == {1}
