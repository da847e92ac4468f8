"""Count n-grams of every length using only the longest sliding windows.

Each word starts one window of `max_words` columns: the word and its leads, padded at the end of its text segment. The
count of a shorter phrase equals the total count of the windows it prefixes, so only the windows are counted, and a
ROLLUP over their columns aggregates every prefix.

Most windows occur once. Partitioning them by their first two words lets each task determine which of its prefixes are
rare across the whole corpus. Those are replaced with padding, so the ROLLUP shuffles little more than its result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, desc, expr, unhex, when

from roadflow.llm.batches import to_utf8_bytes, split_by_weight
from roadflow.llm.words import split_words

UNKNOWN_LANGUAGE = "und"

# Word separators, and segment delimiters that a phrase cannot span.
_SPACES = b" \t"
_BREAKS = b".,;:!?\n\v\f\r"
_BREAK = b"\n"
_PADDING = ""

_SHARD_BYTES = 8 * 2**20
_WINDOWS_PER_BATCH = 2**16
_BATCHES_PER_RUN = 16
_SAMPLED_SHARE = 0.01
_MOST_SPREAD_PAIRS = 10_000


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10
) -> DataFrame:
    """Return `lang`, `words` and exact `count` for phrases of up to `max_words` words seen at least `min_count` times.

    Texts are split into segments at `.,;:!?` and line breaks, then into words at spaces and tabs. A to Z are
    lowercased, and occurrences may overlap. The empty phrase holds the total word count of its language.

    A null `text` is treated as empty and a null `lang` as `UNKNOWN_LANGUAGE`. Duplicate rows are all counted, and
    other columns are ignored. Empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "a window needs at least two words, and a phrase at least one occurrence"
        )
    # Hex-encode the language so it has no spaces and can be stored as the first word of each window.
    texts = docs.selectExpr(
        f"hex(coalesce(string(lang), '{UNKNOWN_LANGUAGE}')) AS lang",
        "string(text) AS text",
    )
    is_hot_key = _starts_with_frequent_bigram(
        _count_windows(texts.sample(_SAMPLED_SHARE, seed=0), max_words)
    )
    leads = [f"word_{position}" for position in range(max_words)]
    windows = _build_padded_leads(
        _count_windows(texts, max_words), leads, is_hot_key, min_count
    )

    prefixes = windows.rollup("lang", *leads).agg(F.sum("count").alias("count"))
    is_phrase = " AND ".join(
        [
            "lang IS NOT NULL",
            *(f"{lead} IS DISTINCT FROM '{_PADDING}'" for lead in leads),
        ]
    )
    phrases = prefixes.filter(is_phrase).filter(col("count") >= min_count)
    words = array_compact(array(*leads))
    return phrases.select(
        unhex("lang").cast("string").alias("lang"), words.alias("words"), "count"
    )


def _count_windows(texts: DataFrame, max_words: int) -> DataFrame:
    """Count each `window` per shard. Its language and words form one space-delimited string for a cheaper shuffle."""
    return texts.mapInArrow(
        partial(_count_in_batches, max_words), "window string, count bigint"
    )


def _count_in_batches(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in split_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _SHARD_BYTES
        ):
            yield from _count_in_shard(
                batch["lang"][shard], to_utf8_bytes(batch["text"][shard]), max_words
            )


def _count_in_shard(
    langs: pa.Array, texts: list[bytes], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Count a shard's windows. Words are already ordered, so lead columns are shifted arrays and need no shuffle."""
    # Turn every segment delimiter into a separate token, which also serves as the padding.
    delimiter_table = bytes.maketrans(_BREAKS, _BREAK * len(_BREAKS))
    words = split_words(
        [
            (text.translate(delimiter_table) + _BREAK).replace(_BREAK, b" \n ")
            for text in texts
        ],
        _SPACES,
    )
    padding_id = words.ids[-1]
    languages = langs.cast(pa.binary()).dictionary_encode()

    starts = np.flatnonzero(words.ids != padding_id)
    language_ids = np.repeat(languages.indices.to_numpy(), np.diff(words.bounds))[
        starts
    ]
    leads = [words.ids[starts]]
    for offset in range(1, max_words):
        leads.append(
            np.where(
                leads[-1] == padding_id,
                padding_id,
                words.ids.take(starts + offset, mode="clip"),
            )
        )

    unique_indices, group_ids = _factorize_rows([language_ids, *leads])
    counts = np.bincount(group_ids)
    vocabulary = pc.replace_substring(
        words.vocabulary.cast(pa.binary()), _BREAK, _PADDING
    )
    for chunk_start in range(0, len(unique_indices), _WINDOWS_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_BATCH)
        language = languages.dictionary.take(language_ids[unique_indices[chunk]])
        windows = pc.binary_join_element_wise(
            language,
            *(vocabulary.take(ids[unique_indices[chunk]]) for ids in leads),
            b" ",
        )
        yield pa.record_batch(
            {"window": windows.view(pa.string()), "count": counts[chunk]}
        )


def _prefix_hash_sql(n_words: int) -> str:
    return f"xxhash64(substring_index(window, ' ', {1 + n_words}))"


def _starts_with_frequent_bigram(sample: DataFrame) -> Column:
    """Check whether a window starts with one of the sample's most frequent bigrams, which could skew a partition."""
    n_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bigram_counts = sample.groupBy(expr(_prefix_hash_sql(2))).count()
    hot_keys = [
        f"{key}L"
        for key, _ in bigram_counts.orderBy(desc("count")).take(
            min(2 * n_partitions, _MOST_SPREAD_PAIRS)
        )
    ]
    return expr(
        f"{_prefix_hash_sql(2)} IN ({', '.join(hot_keys)})" if hot_keys else "false"
    )


def _build_padded_leads(
    windows: DataFrame, leads: list[str], is_hot_key: Column, min_count: int
) -> DataFrame:
    """Split each window into lead columns, padding from the first word that makes its prefix rare.

    Windows with the same leading bigram share an even partition key, `route`. To reduce skew, windows of a frequent
    bigram are instead spread over odd keys by their third word.
    """
    partition_key = when(is_hot_key, expr(f"{_prefix_hash_sql(3)} | 1")).otherwise(
        expr(f"{_prefix_hash_sql(2)} & -2")
    )
    partitioned = windows.repartition(partition_key).withColumn("route", partition_key)
    schema = ", ".join(
        ["lang string", *(f"{lead} string" for lead in leads), "count bigint"]
    )
    return partitioned.sortWithinPartitions("route").mapInArrow(
        partial(_pad_in_batches, leads, min_count), schema
    )


def _pad_in_batches(
    leads: list[str], min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune rare prefixes by padding them, then sum the counts of identical windows.

    Leaving a word unpruned never changes the result, so hash collisions are harmless, and the first and last `route`
    of each chunk of batches, which may be incomplete, are not pruned.
    """
    for rows in map(pa.concat_batches, batched(batches, _BATCHES_PER_RUN)):
        partition_keys = rows["route"].to_numpy()
        counts = rows["count"].to_numpy()
        words = pc.split_pattern(rows["window"], " ").flatten()
        # Prepend the padding so that it gets dictionary id 0.
        encoded = pa.concat_arrays(
            [pa.array([_PADDING], words.type), words]
        ).dictionary_encode()
        columns = encoded.indices.to_numpy()[1:].reshape(len(rows), -1).T.copy()
        word_ids = columns[1:]

        prefix_ids = np.cumsum(np.diff(partition_keys, prepend=partition_keys[0]) != 0)
        is_complete = (prefix_ids > 0) & (prefix_ids < prefix_ids[-1])
        word_ids[
            1:,
            is_complete
            & (partition_keys % 2 == 0)
            & (np.bincount(prefix_ids, counts) < min_count)[prefix_ids],
        ] = 0
        for position in range(2, len(leads)):
            remaining = np.flatnonzero(is_complete & (word_ids[position] != 0))
            _, group_ids = _factorize_rows(
                [prefix_ids[remaining], *word_ids[2 : position + 1, remaining]]
            )
            word_ids[
                position:,
                remaining[
                    (np.bincount(group_ids, counts[remaining]) < min_count)[group_ids]
                ],
            ] = 0

        unique_indices, group_ids = _factorize_rows(list(columns))
        decoded = map(encoded.dictionary.take, columns[:, unique_indices])
        yield pa.record_batch(
            [*decoded, np.bincount(group_ids, counts).astype(np.int64)],
            ["lang", *leads, "count"],
        )


def _factorize_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Given columns of small ids, return one index per distinct row, in sorted row order, and each row's group id."""
    packed = np.zeros(len(columns[0]), np.int64)
    limit = 1
    for ids in columns:
        base = int(ids.max(initial=0)) + 1
        if limit * base >= 2**63:
            packed, limit = np.unique_inverse(packed).inverse_indices, len(packed)
        packed, limit = packed * base + ids, limit * base
    unique_keys, group_ids = np.unique_inverse(packed)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return unique_indices, group_ids
