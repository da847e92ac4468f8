import json
import os
import random
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import queries
from roadflow.llm.token_counts import (
    DEFAULT_TOKENIZER,
    BpeMerges,
    TokenCounter,
    count_tokens,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    add_conflicting_columns,
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def count_reference_tokens(
    texts: list[str | None], tokenizer: Tokenizer | None = None
) -> list[int]:
    tokenizer = tokenizer or Tokenizer.from_file(str(tokenizer_path()))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert BpeMerges([("b", "c"), ("a", "b"), ("ab", "c")]).count(list("abc")) == 1
    assert BpeMerges([("a", "a"), ("aa", "a")]).count(list("aaa")) == 2
    assert BpeMerges([("a", "a"), ("a", "aa")]).count(list("aaa")) == 1
    assert BpeMerges([]).count(["a"]) == 0


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_arbitrary_text(name):
    counter = TokenCounter(tokenizer_path(name).read_bytes())
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    fragments = st.text(max_size=8) | st.sampled_from(
        [" ", "\n", "'s", "the", "<|endoftext|>", *EDGE_CASE_TEXTS[1:]]
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(fragments, max_size=8).map("".join), max_size=4))
    def assert_counts_match(texts):
        assert counter.count_texts(
            [text.encode() for text in texts]
        ) == count_reference_tokens(texts, tokenizer)

    assert_counts_match()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_european_scripts_with_trailing_punctuation(
    name,
):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x530)), *string.ascii_letters * 10]
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6)))
        + rng.choice(["", *string.punctuation])
        for _ in range(20_000)
    ]
    counter = TokenCounter(tokenizer_path(name).read_bytes())
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    assert counter.count_texts(
        [word.encode() for word in words]
    ) == count_reference_tokens(words, tokenizer)


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        generate_prose(1, 2000) * 200,
    ]
    counts_df = count_tokens(
        add_conflicting_columns(documents(texts), "N_TOKENS", "a.b")
    )
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_tokens"]
    assert [
        row.n_tokens for row in collect_sorted_by_id(counts_df.drop("text"))
    ] == count_reference_tokens(texts)
    assert count_tokens(documents([])).collect() == []


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    tokenizer_config = json.loads(tokenizer_path().read_bytes())
    tokenizer_config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents([]), str(tmp_path / "dropout.json"))


def test_query_matches_reference_tokenizer(spark, small_dataset):
    texts = (
        pq.read_table(f"{small_dataset}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(texts, count_reference_tokens(texts))
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.token_counts(spark, small_dataset))
    ] == expected
