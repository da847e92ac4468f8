"""Near-duplicate clustering with SimHash fingerprints.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002). Each fingerprint bit is a
majority vote over that bit in the text's shingle hashes, so a small edit flips few bits. Text is read once and
never shuffled: all later stages work on eight bytes per document.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh64_intdigest

from roadflow.llm.batches import make_text_udf
from roadflow.llm.columns import add_struct_fields
from roadflow.llm.hamming import find_hamming_edges
from roadflow.llm.words import find_word_offsets
from roadflow.scaling.components import connected_components
from roadflow.scaling.lookup import Lookup
from roadflow.sources.scratch import materialize

# Matches the seed of Spark's `xxhash64`, so that fingerprints can be reproduced in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_similar_documents(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster rows of `doc_id` and `text`, returning `doc_id`, `fingerprint`, `component_id` and `kept` for each.

    Null texts and texts without words get fingerprint 0 and are clustered normally. Duplicate rows get the same
    result, other columns are ignored, and empty input returns no rows. See `group_fingerprints` for details.
    """
    fingerprinted = add_fingerprints(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), shingle_size
    )
    return group_fingerprints(materialize(fingerprinted.drop("text")), max_distance)


def add_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Add `fingerprint`, the 64-bit SimHash of the full `text`, as a signed integer.

    Text is split on ASCII whitespace and A-Z is lowercased. Each window of `shingle_size` words is joined with spaces
    and hashed with XXH64, including duplicates. Shorter texts form a single shingle. Tied bits are set to 0, so null
    text or text without words yields 0. Rows are processed independently, and empty input returns no rows.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_text_udf(
        lambda texts: list(zip(_compute_fingerprints(texts, shingle_size).tolist())),
        "fingerprint bigint",
    )
    return add_struct_fields(docs, simhash_udf(col("text")))


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Add `component_id` and the `kept` flag to rows of `doc_id` and `fingerprint`. The input is scanned twice.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. `component_id` is the
    minimum id in the connected component, and the document with that id is kept. A row with a null id is clustered
    normally, and is kept if all ids in its component are null. A row with a null fingerprint is its own component.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    distinct_fingerprints = materialize(
        fingerprints.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_copies"))
    )
    edges = connected_components(
        materialize(find_hamming_edges(distinct_fingerprints, max_distance))
    )
    vertices = edges.selectExpr(
        "component", "explode(array(source, target)) AS fingerprint"
    ).distinct()
    # Each component is labelled with one of its fingerprints, so an isolated fingerprint can be its own label.
    members = materialize(
        distinct_fingerprints.join(vertices, "fingerprint", "left")
        .filter("n_copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    min_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    )
    groups = materialize(
        Lookup(min_ids, ["component"]).join(members).select("fingerprint", "group_id")
    )
    return (
        Lookup(groups, ["fingerprint"])
        .join(fingerprints, "left")
        .selectExpr(
            "doc_id",
            "fingerprint",
            "coalesce(group_id, doc_id) AS component_id",
            "coalesce(group_id, doc_id) <=> doc_id AS kept",
        )
    )


def _compute_fingerprints(texts: list[bytes], shingle_size: int) -> np.ndarray:
    hashes, text_indices = _hash_shingles(texts, shingle_size)
    # Build a per-text histogram for each hash byte to count eight bits at a time.
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts))
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    is_set = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _hash_shingles(
    texts: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. Whitespace is normalized so that shingles are slices of the text."""
    normalized = [b" ".join(text.lower().split()) for text in texts]
    joined = b" ".join(normalized)
    starts, ends = find_word_offsets(joined, b" ")
    bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in normalized)])
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    positions = np.arange(len(starts))
    first_words = positions[
        (positions + shingle_size <= bounds[text_indices + 1])
        | (positions == bounds[text_indices])
    ]
    text_indices = text_indices[first_words]
    starts, ends = (
        starts[first_words],
        ends[np.minimum(first_words + shingle_size, bounds[text_indices + 1]) - 1],
    )

    hashes = np.empty(len(first_words), "<u8")
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = [
            joined[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
    return hashes, text_indices
