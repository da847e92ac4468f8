import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm import quality, queries
from roadflow.llm.quality import (
    DEFAULT_RULES,
    Document,
    Trial,
    apply_rules,
    compute_cascade_order,
    filter_by_quality,
    profile_rules,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    add_conflicting_columns,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PROSE = generate_prose(1, 60)


def plain_measures(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a b c d ", "a b c d\n", "é\u00a0# ", "\n", "\r\n", "\x1c", "\U0001f600"]
        ),
        max_size=40,
    )
)
def test_metrics_match_reference_implementation(fragments):
    doc = Document("".join(fragments).encode())
    assert tuple(getattr(doc, metric) for metric in METRIC_COLUMNS) == plain_measures(
        "".join(fragments)
    )


# Prose that is deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("rule", "junk"),
    [
        (quality.too_short, generate_prose(1, 19)),
        (quality.repeated_passages, f"{PROSE} {PROSE}"),
        (quality.repeated_lines, PROSE + "\nclick here" * 30),
        (quality.stuttering, re.sub(r"(\w+)", r"\1 \1 \1", PROSE)),
        (quality.symbol_heavy, PROSE.replace(" ", " | ")),
        (quality.shouting, PROSE.upper()),
        (quality.few_letters, PROSE.replace(" ", " 12:30:01 ")),
        (quality.exclamatory, PROSE.replace(" ", "!! ")),
        (quality.odd_word_length, " ".join(PROSE)),
    ],
)
def test_each_rule_rejects_low_quality_text_and_accepts_prose(rule, junk):
    assert rule in DEFAULT_RULES
    assert rule(Document(junk.encode()))
    assert not rule(Document(PROSE.encode()))


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rejections = {
        frozenset({0}): 50,
        frozenset({1, 2}): 30,
        frozenset({3}): 8,
        frozenset(): 500,
    }
    assert compute_cascade_order(Trial([10, 1, 1.5, 1], rejections)) == [1, 3, 0, 2]
    assert compute_cascade_order(Trial([0, 0], {})) == [0, 1]


def test_profiling_orders_cheap_rule_before_expensive_rule(spark):
    docs_df = documents([f"{PROSE} ".replace(" ", "!! ") * 100] * 20 + [PROSE] * 5)
    rules = [quality.repeated_passages, quality.exclamatory]
    assert profile_rules(docs_df, rules, 100).rejections == {
        frozenset({0, 1}): 20,
        frozenset(): 5,
    }
    assert Counter(
        row.rejected_by for row in apply_rules(docs_df, rules).collect()
    ) == {"exclamatory": 20, None: 5}


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, PROSE, PROSE, generate_prose(2, 400_000)]
    docs_df = add_conflicting_columns(documents(texts), "kept", "row", "n_words")
    assert [
        row[-5:]
        for row in collect_sorted_by_id(apply_rules(docs_df, measures=METRIC_COLUMNS))
    ] == list(map(plain_measures, texts))
    assert (
        collect_sorted_by_id(filter_by_quality(docs_df))
        == collect_sorted_by_id(docs_df)[-3:]
    )
    assert filter_by_quality(documents([])).collect() == []


def test_query_matches_reference_metrics_and_quality_labels(spark, medium_dataset):
    texts = (
        pq.read_table(f"{medium_dataset}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, medium_dataset))
    assert [row[1:6] for row in rows] == list(map(plain_measures, texts))
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)

    labels = {
        label["doc_id"]: label["quality"]
        for label in pq.read_table(f"{medium_dataset}/labels.parquet").to_pylist()
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
