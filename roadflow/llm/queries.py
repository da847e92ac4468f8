"""Predefined corpus queries taking `(spark, data_dir)`. Each applies one operator to a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from roadflow.llm import quality
from roadflow.llm.chat import format_conversations
from roadflow.llm.chat_digests import digest_conversations
from roadflow.llm.collocations import find_collocations, select_top_collocations
from roadflow.llm.corpus import read_table
from roadflow.llm.decontamination import find_contamination
from roadflow.llm.license_scan import find_licenses
from roadflow.llm.main_text import extract_main_text
from roadflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from roadflow.llm.packing import pack_batches
from roadflow.llm.secret_scan import find_secrets
from roadflow.llm.simhash import find_similar_documents
from roadflow.llm.token_counts import count_tokens
from roadflow.llm.url_filter import classify_urls, mine_rules

CONTEXT_TOKENS = 2048
COLLOCATIONS_PER_LANGUAGE = 2000

# Manually curated site rules, as (verdict, host, path).
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on word bigrams, and flag the one to keep per group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the model's context length."""
    return count_tokens(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "container_path",
        "by_consensus",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, with counts and a digest of the fixed-pattern matches."""

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_findings(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    pattern_findings = F.filter("secrets", lambda finding: finding.kind != "random")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ["assign", "access", "hex"]),
        sha2(format_findings(pattern_findings), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document."""
    return find_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "license_id",
        "bigint(size(license_ids)) AS n_licenses",
        "array_join(license_ids, ',') AS licenses",
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into training batches, with as little padding as the buckets allow."""
    return pack_batches(
        count_tokens(read_table(spark, data_dir, "documents")), CONTEXT_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Pages labeled low-quality or toxic are the unwanted examples for rule mining."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    site_rules = spark.sql(
        f"VALUES {', '.join(map(str, SITE_RULES))} AS sites(verdict, host, path)"
    )
    classified = classify_urls(
        pages, site_rules, mine_rules(pages.join(labels, "page_id"))
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails on length or repetition, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failure_condition = f"n_words < {quality.MIN_WORDS} OR 100 * n_repeat_words > {quality.MAX_REPEATED_PERCENT} * n_words"
    evaluated = quality.apply_rules(
        read_table(spark, data_dir, "documents"), measures=measures
    )
    return evaluated.selectExpr(
        "doc_id", *measures, f"{failure_condition} AS base_failed", "kept"
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, then hash the turns and training target text parsed back from the output."""
    return digest_conversations(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top collocations per language, with counts of the phrase (a), its parts (l, r) and all words (n)."""
    ranked = select_top_collocations(
        find_collocations(read_table(spark, data_dir, "documents")),
        COLLOCATIONS_PER_LANGUAGE,
    )
    return ranked.selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four bits, and flag the one to keep per group."""
    return find_similar_documents(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )
