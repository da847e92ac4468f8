import random
import re
from collections import Counter

import pytest

from roadflow.llm import phrase_counts, queries, queries_sql
from roadflow.llm.collocations import (
    find_collocations,
    score_phrases,
    select_top_collocations,
)
from roadflow.llm.phrase_counts import count_phrases
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_partitioned_df,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

TEXT_SCHEMA = "lang string, text string"
COUNT_SCHEMA = "lang string, words array<string>, count bigint"
SCORED_COLUMNS = (
    "lang",
    "phrase",
    "count",
    "score",
    "cut",
    "left_count",
    "right_count",
    "lang_words",
)


def compute_reference_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def compute_reference_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts = compute_reference_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= min_count
    }
    scored = []
    for (lang, words), count in candidates.items():
        frequent_phrases = [
            other
            for (other_lang, other), n in candidates.items()
            if other_lang == lang and 2 * n >= count
        ]
        if any(
            other != words and f" {' '.join(words)} " in f" {' '.join(other)} "
            for other in frequent_phrases
        ):
            continue
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        weakest_split = min(
            (10**6 * count**2 // (left * right), split, left, right)
            for split, left, right in splits
        )
        scored.append((lang, " ".join(words), count, *weakest_split, counts[lang, ()]))
    return sorted(scored)


def generate_corpus(seed: int) -> list[tuple]:
    """Generate texts with Zipf-distributed words and one hot bigram, plus edge-case and duplicate rows."""
    rng = random.Random(seed)
    words = [
        "of",
        "The",
        "the",
        "é",
        "É",
        "a b",
        "\U0001f600",
        "￿",
        *"bcdefghijklmnopq",
        "new york city",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\v", " ?! "]
    weights = [1 / rank for rank in range(1, len(words) + 1)]

    def generate_text(index: int) -> str:
        sampled_words = rng.choices(words, weights, k=rng.randint(0, 40)) + [
            "of the",
            str(index),
        ] * (index % 3)
        return "".join(word + rng.choice(separators) for word in sampled_words)

    rows = [
        (rng.choice(["en", "en", "d é", "", "und", None]), generate_text(index))
        for index in range(300)
    ]
    return (
        rows
        + [("xx", text) for text in EDGE_CASE_TEXTS] * 3
        + [("long", "la " * 20_000)]
    )


@pytest.mark.parametrize(("max_words", "min_count"), [(2, 4), (3, 1), (3, 3), (5, 2)])
def test_phrase_counts_match_reference_ngram_counts(
    spark, monkeypatch, max_words, min_count
):
    monkeypatch.setattr(phrase_counts, "_SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(phrase_counts, "_SHARD_BYTES", 900)
    rows = generate_corpus(max_words)
    expected = [
        (*key, count)
        for key, count in compute_reference_counts(rows, max_words).items()
        if count >= min_count
    ]
    assert collect_sorted_rows(
        count_phrases(create_partitioned_df(rows, TEXT_SCHEMA), max_words, min_count)
    ) == sorted(expected)


def test_counts_are_exact_when_ngram_key_exceeds_one_integer(spark):
    text = " ".join(map(str, range(3000)))
    rows = [("en", text), ("en", text[4000:])]
    expected = [
        (*key, count)
        for key, count in compute_reference_counts(rows, 8).items()
        if count >= 2
    ]
    assert collect_sorted_rows(
        count_phrases(create_partitioned_df(rows, TEXT_SCHEMA), 8, 2)
    ) == sorted(expected)


def test_plan_uses_rollup_instead_of_explode(spark):
    plan = get_physical_plan(
        count_phrases(create_partitioned_df([("en", "a b c")], TEXT_SCHEMA))
    )
    assert "Expand" in plan
    assert "Generate" not in plan


@pytest.mark.usefixtures("either_scale")
def test_scores_and_ranks_match_brute_force(spark):
    rows = generate_corpus(0)
    docs_df = add_conflicting_columns(
        create_partitioned_df(rows, TEXT_SCHEMA),
        "window",
        "count",
        "words",
        "route",
        "score",
        "rank",
    )
    expected = compute_reference_collocations(rows, 4, 3)
    result_df = find_collocations(docs_df, max_words=4, min_count=3)
    assert collect_sorted_rows(result_df, *SCORED_COLUMNS) == expected

    rank_by_lang = Counter()
    expected_ranks = []
    for lang, phrase, *_ in sorted(
        expected, key=lambda row: (-row[3], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        expected_ranks.append((lang, rank_by_lang[lang], phrase))
    for top_k in (20, 2000):
        assert collect_sorted_rows(
            select_top_collocations(result_df, top_k), "lang", "rank", "phrase"
        ) == sorted(r for r in expected_ranks if r[1] <= top_k)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**15
    counts = {
        (): 9 * large_count,
        ("a",): large_count + 1,
        ("b",): large_count,
        ("a", "b"): large_count,
    }
    counts |= {
        ("x",): 30,
        ("y",): 99,
        ("z",): 30,
        ("x", "y"): 21,
        ("y", "z"): 21,
        ("x", "y", "z"): 10,
    }
    counts_df = create_partitioned_df(
        [("en", list(words), count) for words, count in counts.items()], COUNT_SCHEMA
    )
    assert collect_sorted_rows(score_phrases(counts_df), "phrase", "score", "cut") == [
        ("a b", 999_999, 1),
        ("x y", 148_484, 1),
        ("x y z", 158_730, 1),
        ("y z", 148_484, 1),
    ]


def test_drops_subphrase_when_containing_phrase_is_at_least_half_as_frequent(spark):
    rows = [
        ("half", "a b c." * 10 + "a b." * 10),
        ("less", "a b c." * 10 + "a b." * 11),
    ]
    actual = collect_sorted_rows(
        find_collocations(create_partitioned_df(rows, TEXT_SCHEMA)), "lang", "phrase"
    )
    assert actual == [("half", "a b c"), ("less", "a b"), ("less", "a b c")]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .\n")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert (
        select_top_collocations(
            find_collocations(create_partitioned_df(rows, TEXT_SCHEMA)), 5
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_dataset):
    expected = run_corpus_sql(medium_dataset, queries_sql.TOP_COLLOCATIONS)
    assert (
        collect_sorted_rows(queries.top_collocations(spark, medium_dataset))
        == expected
        != []
    )
