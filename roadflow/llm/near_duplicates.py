"""Exact and near-duplicate document detection.

Documents with identical shingle sets are deduplicated first. A chosen-path forest over the remaining MinHash
signatures generates candidates, which are verified against their full shingle sets. There are no false positives,
and the probability of missing a match is at most 1 - `recall`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, xxhash64
from xxhash import xxh3_128_digest

from roadflow.llm.batches import make_text_udf
from roadflow.llm.chosen_path import ChosenPathForest
from roadflow.llm.columns import add_struct_fields
from roadflow.llm.confirmation import JaccardVerifier
from roadflow.llm.shingles import build_shingle_sets, compute_minhash_signatures
from roadflow.scaling.lookup import Lookup, limit_broadcasts
from roadflow.scaling.sieve import prefiltered_join
from roadflow.sources.scratch import materialize

# A search joins dozens of tables that grow with the corpus, some by many rows per document. Their broadcasts share one
# heap, cost over 100 bytes per row, and stay in memory after their job ends, so each one must be kept small.
_MAX_BROADCAST_ROWS = 30_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `threshold`. `recall` is the minimum probability of finding a match exactly at the threshold. `leaf_size` is the
    maximum size of a tree node that is compared exhaustively, and `block_bytes` is the amount of text from one group
    that a task compares at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 128
    block_bytes: int = 3 * 2**20


@limit_broadcasts(_MAX_BROADCAST_ROWS)
def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) input row.

    `component_id` is the smallest ID in a connected component of matches, and the document with that ID is kept. Text
    that is null or has no words has no shingles and never matches. A row with a null ID never matches either, and is
    kept with a null `component_id`. Duplicate rows get the same result. IDs should otherwise be unique, since
    different texts with the same ID may share matches. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    return _find_components(docs, similarity).drop("text_hash")


@limit_broadcasts(_MAX_BROADCAST_ROWS)
def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, preserving the input columns.

    Rows with the same non-null `doc_id` and the same `text` are deduplicated. Other columns pass through unchanged,
    regardless of their names. Empty input returns an empty DataFrame.
    """
    join_keys = ["doc_id", "text_hash"]
    row_counts = (
        _find_components(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy(*join_keys, "kept")
        .count()
    )
    duplicates = materialize(row_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
    )
    deduped = prefiltered_join(rows, duplicates, join_keys, "anti")
    if not (repeated := duplicates.filter("kept")).isEmpty():
        deduped = deduped.unionByName(
            prefiltered_join(rows, repeated, join_keys, "semi").dropDuplicates(
                join_keys
            )
        )
    return deduped.select("row.*")


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    forest = ChosenPathForest(
        similarity.threshold, similarity.recall, similarity.leaf_size
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sketches = materialize(_compute_sketches(texts, similarity.shingle_words))
    distinct_sets = materialize(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            expr("min((doc_id, n_bytes, signature)) AS first"),
            count("*").alias("n_copies"),
        )
        .select("digest", "first.*", "n_copies")
    )

    candidates = forest.candidates(distinct_sets.select("doc_id", "signature"))
    verifier = JaccardVerifier(
        similarity.shingle_words, similarity.threshold, similarity.block_bytes
    )
    components = verifier.components(texts, distinct_sets, candidates)

    duplicate_sets = distinct_sets.join(components, "doc_id", "left").filter(
        "n_copies > 1 OR component_id IS NOT NULL"
    )
    groups = materialize(
        duplicate_sets.selectExpr(
            "digest", "coalesce(component_id, doc_id) AS group_id"
        )
    )
    return (
        Lookup(groups, ["digest"])
        .join(sketches, "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(group_id, doc_id) AS component_id",
            "group_id IS NULL OR group_id = doc_id AS kept",
            "text_hash",
        )
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, MinHash signature and 128-bit shingle set `digest`.

    The digest is null for rows with no ID or no shingles, which cannot be matched.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def sketch_batch(batch: list[bytes], has_ids: list[bool]) -> list[tuple]:
        sets = build_shingle_sets(batch, shingle_words)
        return [
            (
                len(text),
                len(shingles),
                xxh3_128_digest(shingles) if has_id and len(shingles) else None,
                signature.tobytes(),
            )
            for text, has_id, shingles, signature in zip(
                batch, has_ids, sets, compute_minhash_signatures(sets)
            )
        ]

    sketch_udf = make_text_udf(
        sketch_batch,
        "n_bytes bigint, n_shingles bigint, digest binary, signature binary",
    )
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    return add_struct_fields(
        hashed, sketch_udf(col("text"), col("doc_id").isNotNull())
    ).drop("text")
