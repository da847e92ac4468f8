"""Collocation extraction: find phrases whose parts rarely occur separately.

Each phrase is split at every word boundary and scored by its weakest split: the minimum symmetric conditional
probability of the two parts, in parts per million.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, max_by, min_by

from roadflow.llm.phrase_counts import count_phrases
from roadflow.scaling.lookup import Lookup, salted_join
from roadflow.scaling.ranking import top_n_per_group, rank_in_small_groups
from roadflow.sources.scratch import materialize

# Decimal arithmetic keeps the score exact for phrase counts up to 10^16.
_SCORE_SQL = "1000000 * CAST(count AS decimal(19)) * count div (CAST(left_count AS decimal(19)) * right_count)"


def find_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, nested_percent: int = 50
) -> DataFrame:
    """Count the phrases in `text` per `lang` with `count_phrases`, then score them with `score_phrases`.

    Null text is treated as empty and a null language as `und`. Duplicate rows are all counted, and other columns are
    ignored. Empty input returns no rows.
    """
    return score_phrases(
        materialize(count_phrases(docs, max_words, min_count)), nested_percent
    )


def score_phrases(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score the phrases of two or more words in the output of `count_phrases`. The input is scanned several times.

    Returns `lang`, `phrase`, `count`, `score`, `cut` (the word offset of the lowest-scoring split), that split's
    `left_count` and `right_count`, and `lang_words` (the language's total word count). Ties use the first split.

    A nested phrase is dropped if a longer phrase contains it and has at least `nested_percent` percent of its count.
    """
    # Concatenate the words and use them as the leading key column for fast sorting and hashing.
    counts = counts.selectExpr(
        "array_join(words, ' ') AS phrase", "lang", "size(words) AS n_words", "count"
    )
    candidates = counts.filter("n_words >= 2")
    non_nested = candidates.join(
        _get_max_superphrase_counts(candidates), ["phrase", "lang"], "left"
    ).filter(
        f"container_count IS NULL OR 100BD * container_count < {nested_percent}BD * count"
    )
    splits = materialize(non_nested).selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    )
    # A part is at least as frequent as its phrase, so it always has a count. Common words like "the" skew the join.
    parts_sql = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words))"
    parts = splits.selectExpr("*", f"posexplode({parts_sql}) AS (side, part)")
    part_counts = counts.selectExpr("phrase AS part", "lang", "count AS part_count")
    split_counts = (
        salted_join(parts, part_counts, ["part", "lang"])
        .repartition("phrase", "lang")
        .groupBy("phrase", "lang", "count", "cut")
        .agg(
            min_by("part_count", "side").alias("left_count"),
            max_by("part_count", "side").alias("right_count"),
        )
    )
    min_scores = split_counts.groupBy("phrase", "lang", "count").agg(
        expr(f"min(({_SCORE_SQL} AS score, cut, left_count, right_count)) AS weakest")
    )
    lang_totals = Lookup(
        counts.filter("n_words = 0").selectExpr("lang", "count AS lang_words"), ["lang"]
    )
    return lang_totals.join(min_scores.select("lang", "phrase", "count", "weakest.*"))


def select_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the top N collocations per language with their `rank`, by descending score and count, then phrase bytes.

    A score histogram with at most 160 bins per language prunes rows that cannot reach the top N before sorting.
    """
    binned = materialize(collocations).withColumn(
        "band", expr("floor(8 * log2(score + 1))")
    )
    histogram = rank_in_small_groups(
        binned.groupBy("lang", "band").count(), ["lang"], [desc("band")], "count"
    )
    cutoffs = (
        histogram.filter(f"rank - count < {top_n}")
        .groupBy("lang")
        .agg(F.min("band").alias("lowest_band"))
    )
    candidates = (
        Lookup(materialize(cutoffs), ["lang"])
        .join(binned)
        .filter("band >= lowest_band")
    )
    order_by = [desc("score"), desc("count"), "phrase"]
    return top_n_per_group(
        candidates.select(collocations.columns), ["lang"], order_by, top_n
    )


def _get_max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return, for each subphrase, the maximum count among the longer candidates that contain it."""
    subphrases = (
        candidates.filter("n_words > 2")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS length")
        .selectExpr("*", "explode(sequence(length, n_words)) AS last_word")
        .withColumn(
            "phrase",
            expr(
                "substring_index(substring_index(phrase, ' ', last_word), ' ', -length)"
            ),
        )
    )
    return subphrases.groupBy("phrase", "lang").agg(
        F.max("count").alias("container_count")
    )
