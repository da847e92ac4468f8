"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds one word-level FM-index per shard, and runs a backward search for
the benchmark's phrases, one block at a time. The benchmark is broadcast to avoid shuffling the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A phrase is an n-gram of
`window` words from a benchmark item, or the whole item if it is shorter but not empty.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, flatten, sha2, struct

from roadflow.llm.batches import broadcast_with_worker_cache, make_text_udf
from roadflow.llm.columns import add_struct_fields, let, replace_spans
from roadflow.llm.fm_index import NO_SYMBOL, FMIndex
from roadflow.llm.words import NOT_ALPHANUMERIC, split_words, find_word_offsets
from roadflow.scaling.lookup import get_unused_column_name
from roadflow.scaling.sieve import prefiltered_join
from roadflow.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 2**20
# Limits the broadcast size and the memory used by each Python worker.
BLOCKS_PER_PASS = 32

# The ellipsis counts as a word, so the words on either side of a removed span do not form a new phrase.
CONTAMINATION_MARKER = "[\N{HORIZONTAL ELLIPSIS}]"

_FINDINGS_SCHEMA = """
    n_words bigint, n_hit bigint, item_ids array<string>,
    spans array<struct<start: int, end: int, first_word: int, end_word: int>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each document's full `text` and a benchmark (`item_id`, `text`).

    - `n_words` and `n_hit`: the total word count and the number of words covered by a phrase match;
    - `item_ids`: the distinct ids of the matching benchmark items, as sorted strings;
    - `spans`: the merged matches, as code point offsets (`start`, `end`) and word offsets (`first_word`, `end_word`).

    Null texts have no words, duplicate documents get identical findings, and empty input returns no rows. An item with
    a null id still matches but is omitted from `item_ids`. Items are deduplicated. An empty benchmark matches nothing.

    The corpus is scanned once per `BLOCKS_PER_PASS` * `block_bytes` bytes of benchmark data. The block size does not
    affect the result.
    """
    annotated, findings_col = _with_findings(docs, benchmark, window, block_bytes)
    return add_struct_fields(annotated, col(findings_col)).drop(findings_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each `find_contamination` span with `CONTAMINATION_MARKER` and drop fully contaminated documents.

    Other rows and columns are unchanged, including null texts, empty texts and duplicates. Empty input returns no rows.
    """
    annotated, findings_col = _with_findings(docs, benchmark, window, block_bytes)

    def redact(findings: Column) -> Column:
        should_keep = (findings.n_hit == 0) | (findings.n_hit < findings.n_words)
        return struct(
            replace_spans(col("text"), findings.spans, CONTAMINATION_MARKER).alias(
                "text"
            ),
            should_keep.alias(findings_col),
        )

    return (
        add_struct_fields(annotated, let(col(findings_col), redact))
        .filter(col(findings_col))
        .drop(findings_col)
    )


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Return `docs` with a findings struct column, and that column's name. The final pass merges in earlier matches."""
    if window < 1:
        raise ValueError("a phrase needs at least one word")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "binary(coalesce(text, '')) AS text"
    ).distinct()
    total_bytes = (
        items.selectExpr("sum(length(text) + coalesce(length(item_id), 0))").first()[0]
        or 0
    )
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    items = materialize(items) if n_blocks > 1 else items
    blocks = (
        items.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
        for block in range(n_blocks)
    )
    *earlier_passes, final_pass = batched(blocks, BLOCKS_PER_PASS)
    findings_col = get_unused_column_name(docs, "findings")
    if not earlier_passes:
        return (
            docs.withColumn(findings_col, _build_search_column(final_pass, window)),
            findings_col,
        )

    join_key = get_unused_column_name(docs, "text_digest")
    digest = sha2("text", 256)
    hits = reduce(
        DataFrame.union,
        (
            add_struct_fields(
                docs.select("text"), _build_search_column(pass_blocks, window)
            )
            for pass_blocks in earlier_passes
        ),
    )
    distinct_hits = (
        hits.filter("n_hit > 0")
        .select(digest.alias(join_key), "item_ids", "spans")
        .distinct()
    )
    merged = struct(
        *(flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans"))
    )
    prior_findings = materialize(
        distinct_hits.groupBy(join_key).agg(merged.alias(findings_col))
    )
    joined = prefiltered_join(
        docs.withColumn(join_key, digest),
        prior_findings,
        [join_key],
        "left",
        is_narrow=False,
    )
    return (
        joined.withColumn(
            findings_col, _build_search_column(final_pass, window, col(findings_col))
        ).drop(join_key),
        findings_col,
    )


def _build_search_column(
    blocks: Sequence[DataFrame], window: int, *prior_findings: Column
) -> Column:
    sc = blocks[0].sparkSession.sparkContext
    phrase_loaders = [
        broadcast_with_worker_cache(
            sc, Phrases._make, tuple(Phrases.of(block.collect(), window))
        )
        for block in blocks
    ]
    search_udf = make_text_udf(
        lambda *shard: _search_shard([load() for load in phrase_loaders], *shard),
        _FINDINGS_SCHEMA,
    )
    return search_udf(col("text"), *prior_findings)


class Phrases(NamedTuple):
    """The deduplicated phrases of a block of benchmark items, using about as much memory as their text.

    All items' words are concatenated into one array, and a phrase's id is the position of its first occurrence there.
    `lengths` is 0 at all other positions. `repeats` pairs a phrase id with each additional item that contains it.
    """

    item_ids: np.ndarray
    vocabulary: pa.Array
    word_ids: np.ndarray
    item_bounds: np.ndarray
    lengths: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window: int) -> "Phrases":
        words = split_words([bytes(text) for _, text in items], NOT_ALPHANUMERIC)
        positions = np.arange(len(words.ids))
        item_indices = np.repeat(np.arange(len(items)), np.diff(words.bounds))
        lengths = np.minimum(words.bounds[item_indices + 1] - positions, window).astype(
            np.min_scalar_type(window)
        )
        lengths[(lengths < window) & (positions != words.bounds[item_indices])] = 0

        starts = np.flatnonzero(lengths)
        rows = _gather_padded_rows(words.ids, starts, lengths[starts])
        _, first_indices, inverse = np.unique(
            rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), True, True
        )
        phrase_ids = starts[first_indices[inverse]]
        lengths[starts[phrase_ids != starts]] = 0
        repeats = np.unique(
            np.stack([phrase_ids, item_indices[starts]])[
                :, phrase_ids != starts
            ].astype(np.int32),
            axis=1,
        )
        return cls(
            np.array([item_id for item_id, _ in items], object),
            *words,
            lengths,
            np.ascontiguousarray(repeats),
        )

    def items_with(self, phrase_id: int) -> np.ndarray:
        """Return the ids of the items that contain the given phrase."""
        other_items = self.repeats[
            1,
            slice(
                *np.searchsorted(self.repeats[0], np.int32([phrase_id, phrase_id + 1]))
            ),
        ]
        return self.item_ids[
            np.append(
                other_items,
                np.searchsorted(self.item_bounds, phrase_id, side="right") - 1,
            )
        ]

    def find_in(
        self, index: FMIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase id and position of every match, given a shard's index and vocabulary."""
        symbols = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(NO_SYMBOL)
            .to_numpy()[self.word_ids]
        )
        n_missing = np.r_[0, np.cumsum(symbols == NO_SYMBOL)]
        starts = np.flatnonzero(self.lengths)
        candidates = starts[
            n_missing[starts] == n_missing[starts + self.lengths[starts]]
        ]
        match_indices, positions = index.find(
            _gather_padded_rows(symbols, candidates, self.lengths[candidates])
        )
        return candidates[match_indices], positions


def _gather_padded_rows(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    offsets = np.arange(lengths.max(initial=1), dtype=np.int32)
    rows = symbols.take(starts.astype(np.int32)[:, None] + offsets, mode="clip")
    return np.where(offsets < lengths[:, None], rows, NO_SYMBOL)


def _search_shard(
    blocks: list[Phrases], texts: list[bytes], prior_findings: list[dict | None] = ()
) -> list[tuple]:
    shard = split_words(texts, NOT_ALPHANUMERIC)
    # End each text with a unique sentinel so that matches cannot cross document boundaries.
    index = FMIndex(
        np.insert(
            shard.ids, shard.bounds[1:], len(shard.vocabulary) + np.arange(len(texts))
        )
    )
    text_starts = shard.bounds[:-1] + np.arange(len(texts))

    ranges = defaultdict(list)
    item_ids = defaultdict(set)
    for phrases in blocks:
        phrase_ids, positions = phrases.find_in(index, shard.vocabulary)
        doc_indices = np.searchsorted(text_starts, positions, side="right") - 1
        starts = positions - text_starts[doc_indices]
        for doc_index, start, end in zip(
            doc_indices.tolist(),
            starts.tolist(),
            (starts + phrases.lengths[phrase_ids]).tolist(),
        ):
            ranges[doc_index].append((start, end))
        for doc_index, phrase_id in set(zip(doc_indices.tolist(), phrase_ids.tolist())):
            item_ids[doc_index].update(phrases.items_with(phrase_id))
    for doc_index, prior in enumerate(prior_findings):
        if prior:
            ranges[doc_index] += [
                (span["first_word"], span["end_word"]) for span in prior["spans"]
            ]
            item_ids[doc_index].update(prior["item_ids"])

    findings = [(n_words, 0, [], []) for n_words in np.diff(shard.bounds).tolist()]
    for doc_index, word_ranges in ranges.items():
        spans = _merge_spans(texts[doc_index], word_ranges)
        n_hit = sum(end_word - first_word for _, _, first_word, end_word in spans)
        findings[doc_index] = (
            findings[doc_index][0],
            n_hit,
            sorted(item_ids[doc_index] - {None}),
            spans,
        )
    return findings


def _merge_spans(
    text: bytes, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their code point offsets."""
    starts, ends = np.array(sorted(word_ranges)).T
    running_max_end = np.maximum.accumulate(ends)
    is_gap = starts[1:] > running_max_end[:-1]
    starts = starts[np.r_[True, is_gap]]
    ends = running_max_end[np.r_[is_gap, True]]

    word_starts, word_ends = find_word_offsets(text, NOT_ALPHANUMERIC)
    byte_offsets = (
        np.column_stack([word_starts[starts], word_ends[ends - 1]]).ravel().tolist()
    )
    char_offsets = np.cumsum(
        [
            len(text[start:end].decode(errors="replace"))
            for start, end in pairwise([0, *byte_offsets])
        ]
    )
    return list(
        zip(
            char_offsets[::2].tolist(),
            char_offsets[1::2].tolist(),
            starts.tolist(),
            ends.tolist(),
        )
    )
