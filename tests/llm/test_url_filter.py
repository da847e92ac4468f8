"""Tests for URL filtering. All URLs and labels are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from roadflow.llm import queries
from roadflow.llm.url_filter import classify_urls, mine_rules
from roadflow.llm.urls import url_tokens
from tests.llm.samples import (
    collect_sorted_by_id,
    generate_words,
    uses_python_worker,
    create_partitioned_df,
    add_conflicting_columns,
)

EXAMPLE = "page_id bigint, url string, unwanted boolean"
SITE_SCHEMA = "verdict string, host string, path string"
MINED_RULE_SCHEMA = "tokens array<string>, index_token string, confidence double"


def generate_labelled_urls(seed: int, count: int, noise_rate: float) -> list[tuple]:
    """Generate URLs labelled unwanted for the casino host or paths with both "free" and "pills", with label noise."""
    rng = random.Random(seed)
    rows = []
    for page_id in range(count):
        host = rng.choice(["news", "shop", "blog", "wiki", "casino"])
        path = rng.sample(["free", "pills", "books", "maps", "music"], 2)
        is_unwanted = host == "casino" or set(path) == {"free", "pills"}
        rows.append(
            (
                page_id,
                f"https://{host}.example/{'-'.join(path)}/{page_id}",
                is_unwanted != (rng.random() < noise_rate),
            )
        )
    return rows


def listed(url: str | None) -> tuple[str, str, str | None, str]:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.SITE_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    examples_df = create_partitioned_df(
        [
            *generate_labelled_urls(1, 1500, 0.03),
            (None, None, True),
            (0, "http://x/", None),
        ],
        EXAMPLE,
    )
    rules_df = mine_rules(
        add_conflicting_columns(examples_df, "tokens", "basket"), min_support=0.05
    )

    total_counts = Counter()
    unwanted_counts = Counter()
    transactions = (
        examples_df.dropna().select(url_tokens(col("url")), "unwanted").collect()
    )
    for tokens, is_unwanted in transactions:
        itemsets = [
            itemset for size in range(1, 5) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * is_unwanted)
    min_count = 0.05 * sum(is_unwanted for _, is_unwanted in transactions)
    confident_rules = [
        rule
        for rule, n in unwanted_counts.items()
        if n >= min_count and n / total_counts[rule] >= 0.8
    ]
    expected = {
        (rule, unwanted_counts[rule], total_counts[rule])
        for rule in confident_rules
        if not any(set(other) < set(rule) for other in confident_rules)
    }
    assert {
        (tuple(rule.tokens), rule.n_unwanted, rule.n_examples)
        for rule in rules_df.collect()
    } == expected
    assert {rule for rule, *_ in expected} == {
        ("host:casino",),
        ("path:free", "path:pills"),
    }

    classified_df = classify_urls(
        create_partitioned_df(generate_labelled_urls(2, 500, 0), EXAMPLE),
        create_partitioned_df([], SITE_SCHEMA),
        rules_df,
    )
    assert not uses_python_worker(classified_df)
    assert all(
        (row.verdict == "block") == row.unwanted for row in classified_df.collect()
    )


@pytest.mark.parametrize("n_fillers", [0, 30])
def test_rules_mined_from_long_urls_match_brute_force(spark, either_scale, n_fillers):
    """Filler tokens occur in every URL, so they appear in no rule but make enumerating all itemsets infeasible."""
    rng = random.Random(4)
    fillers = generate_words(rng, n_fillers)
    paths = [sorted(rng.sample("abcdefghijklmno", 10)) for _ in range(300)]
    labels = [
        ({*"ab"} <= {*path} or {*"cdefg"} <= {*path}) != (rng.random() < 0.03)
        for path in paths
    ]
    rows = [
        (n, f"http://x/{'/'.join(path + fillers)}", labels[n])
        for n, path in enumerate(paths)
    ]

    def list_itemsets(tokens: list[str]) -> list[tuple]:
        return [
            itemset
            for size in range(1, len(tokens) + 1)
            for itemset in combinations(tokens, size)
        ]

    total_counts = Counter()
    unwanted_counts = Counter()
    for path, is_unwanted in zip(paths, labels, strict=True):
        itemsets = list_itemsets([f"path:{word}" for word in path])
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * is_unwanted)
    confident_rules = {
        rule
        for rule, n in unwanted_counts.items()
        if n >= 10 and n / total_counts[rule] >= 0.8
    }
    expected = [
        (
            list(rule),
            min(rule, key=lambda token: total_counts[(token,)]),
            unwanted_counts[rule],
            total_counts[rule],
        )
        for rule in confident_rules
        if confident_rules.isdisjoint(list_itemsets(rule)[:-1])
    ]
    assert {"ab", "cdefg"} <= {
        "".join(rule).replace("path:", "") for rule, *_ in expected
    }
    assert sorted(
        rule[:4] for rule in mine_rules(create_partitioned_df(rows, EXAMPLE)).collect()
    ) == sorted(expected)


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    words = generate_words(random.Random(3), 60)
    spam_url = f"http://spam.example/{'/'.join(words)}"
    examples_df = create_partitioned_df(
        [
            (n, spam_url if n % 3 == 0 else "http://fine.example/", n % 3 == 0)
            for n in range(90)
        ],
        EXAMPLE,
    )
    expected = [["host:spam"], *([f"path:{word}"] for word in sorted(set(words)))]
    assert sorted(rule.tokens for rule in mine_rules(examples_df).collect()) == expected


def test_mines_token_pairs_from_long_url_when_single_tokens_have_low_confidence(spark):
    words = sorted(set(generate_words(random.Random(3), 60)))
    rows = [(0, f"http://x/{'/'.join(words)}", True)] * 10 + [
        (1, f"http://x/{word}", False) for word in words
    ] * 3
    rules_df = mine_rules(create_partitioned_df(rows, EXAMPLE))
    assert sorted(tuple(rule.tokens) for rule in rules_df.collect()) == [
        *combinations([f"path:{w}" for w in words], 2)
    ]
    unseen_df = create_partitioned_df(
        [
            (0, f"http://y/{words[0]}", False),
            (1, f"http://y/{words[0]}/{words[1]}", True),
        ],
        EXAMPLE,
    )
    assert [
        row.verdict
        for row in collect_sorted_by_id(
            classify_urls(unseen_df, create_partitioned_df([], SITE_SCHEMA), rules_df),
            "page_id",
        )
    ] == ["allow", "block"]


def test_site_rules_take_precedence_and_malformed_urls_are_allowed(spark, either_scale):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://example.org?x=/es/",
        ),
        *(
            "HTTP://A.Example.ORG/es/1#top",
            "http://notexample.org/es/",
            "http://example.org/ES/",
            "http://É.com/de/",
        ),
        *(
            "http://example.org/en/12",
            "http://example.org:80/es/",
            "a://b.com/fr/x://c.com/de/",
            "http://x.com/de/\nb",
        ),
        *(
            "http://casino.org/",
            f"http://{'a.' * 50_000}com/de/{'b' * 200_000}",
            "http://x.com/de/",
            "http://x.com/de/",
        ),
    ]
    pages_df = create_partitioned_df(
        list(enumerate([*urls, "http://casino.net/"])), "page_id bigint, url string"
    )
    mined_rules_df = create_partitioned_df(
        [(["host:casino"], "host:casino", 0.9)], MINED_RULE_SCHEMA
    )
    site_rules_df = create_partitioned_df(
        [*queries.SITE_RULES, ("allow", "com", "/de/"), (None, None, None)], SITE_SCHEMA
    )
    *rows, casino_row = collect_sorted_by_id(
        classify_urls(
            add_conflicting_columns(pages_df, "host", "decision", "verdict"),
            site_rules_df,
            mined_rules_df,
        ),
        "page_id",
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        map(listed, urls)
    )
    assert {(row.decision, row.mined_rule) for row in rows} == {("decision", None)}
    assert (casino_row.rule, casino_row.verdict, casino_row.mined_rule) == (
        None,
        "block",
        "host:casino",
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_partitioned_df([], EXAMPLE)
    assert (
        classify_urls(
            empty_df, create_partitioned_df([], SITE_SCHEMA), mine_rules(empty_df)
        ).collect()
        == []
    )


def test_query_applies_site_rules(spark, medium_dataset):
    urls = (
        pq.read_table(f"{medium_dataset}/pages.parquet")
        .sort_by("page_id")["url"]
        .to_pylist()
    )
    for row, url in zip(
        collect_sorted_by_id(queries.url_verdicts(spark, medium_dataset), "page_id"),
        urls,
        strict=True,
    ):
        assert row[1:5] == (
            (*listed(url)[:2], None, "block") if row.mined_rule else listed(url)
        )
