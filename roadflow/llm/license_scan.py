"""Detect licences by matching digests of their canonical texts, using only Spark expressions.

Normalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, list markers, copyright
notices, spelling variants and the holder's name where the licence has a placeholder for it. Any other difference
prevents a match, so a licence with modified terms is not mistaken for the original.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
)

from roadflow.llm.columns import let, null_to_empty
from roadflow.llm.license_texts import FULL_TEXT_DIGESTS, iter_known_texts
from roadflow.scaling.lookup import Lookup

# Maps equivalent spellings in licence texts to their canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Words that signal a permission, obligation or restriction. Holder names can be any length but cannot contain these.
_LICENSE_TERM_WORDS = """
    allowed any anyone anything are be but can cannot commercial commercially confidential copying distributed except
    fee forbidden if is license licence licensed licenced must neither never no noncommercial
    non-commercial nor not only paid pay permission permitted prohibited proprietary provided redistribution released
    required requires restricted sell shall should that these this train training unless use used was were when which
    who without
""".split()
# "You" can be a surname, but rarely when another word follows it. A dot inside a word indicates a URL or email address.
_NOT_LICENSE_TERM_PATTERN = rf"(?![^\p{{L}}\p{{N}}\s]*+(?:(?:{'|'.join(_LICENSE_TERM_WORDS)})(?![\p{{L}}\p{{N}}@]|\.\w)|you[ \t]++(?!and\b)\w))"

# Match a copyright notice or list marker at the start of a line, after any comment characters.
# A notice ends at the end of the line, before a licence term, or at a period not part of an initial or abbreviation.
_INDENT_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_RIGHTS_RESERVED_PATTERN = "all rights reserved"
_NOT_SENTENCE_END_PATTERN = (
    r"(?:(?<!\.)|(?<=\d\.)|(?<=\b(?:\p{L}|al|co|corp|dr|inc|jr|llc|ltd|pty|st)\.))"
)
_COPYRIGHT_MARK_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d{4})"
)
_COPYRIGHT_PATTERN = rf"{_COPYRIGHT_MARK_PATTERN}(?:{_NOT_SENTENCE_END_PATTERN}[ \t]*+{_NOT_LICENSE_TERM_PATTERN}\S++)*+(?:[ \t\r]*+\n?{_INDENT_PATTERN}{_RIGHTS_RESERVED_PATTERN}\.?)?"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)](?=[ \t])"
_LINE_NOISE_PATTERN = rf"(?md)^{_INDENT_PATTERN}(?:(?:{_COPYRIGHT_PATTERN}[ \t]*+)++|{_LIST_MARKER_PATTERN})"

# The phrases before and after the copyright holder's name in the BSD, MIT and ISC licences.
_HOLDER_NAME_DELIMITERS = [
    ("neither the name of", "nor the names of its contributors"),
    ("software is provided by", "as is"),
    ("event shall", "be liable"),
]


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each `doc_id` with `license_id` (the licence matching its entire `text`) and `license_ids` (all matches).

    A licence matches if the whole text, a paragraph or a line equals a catalogue entry after normalization. `catalogue`
    has the schema described in `compute_license_digests` and defaults to `load_built_in_catalogue`. If several
    identifiers share the same text, all are listed and the first in sort order is used as `license_id`.

    Null, empty or unrecognized text yields null and an empty list. Rows with the same id, including a null id, are
    merged into one. Other columns are ignored, and empty input returns no rows. Texts are never shuffled; if the
    catalogue is too large to broadcast, only their digests are.
    """
    digests = compute_license_digests(
        load_built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    passages = docs.select(
        "doc_id",
        posexplode(_extract_canonical_passages(col("text"))).alias("place", "passage"),
    )
    passage_digests = passages.select(
        "doc_id", expr("place = 0 AS is_entire"), sha2("passage", 256).alias("digest")
    )
    return (
        Lookup(digests, ["digest"])
        .join(passage_digests, "left")
        .filter("is_entire OR license_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("min(if(is_entire, license_id, NULL)) AS license_id"),
            expr("sort_array(collect_set(license_id)) AS license_ids"),
        )
    )


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Return the distinct (`license_id`, `digest`) pairs for a catalogue with `license_id` and `text` columns.

    An entry may supply a precomputed `digest` instead of text. Entries with no digest and no alphanumeric text are
    skipped.
    """
    computed = sha2(nullif(_extract_canonical_passages(col("text"))[0], lit("")), 256)
    digest = coalesce("digest", computed) if "digest" in catalogue.columns else computed
    return catalogue.select(
        "license_id", explode(array_compact(array(digest))).alias("digest")
    ).distinct()


def load_built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Load the `license_texts` entries: a `license_id` with either `text` (short texts) or `digest` (long texts)."""
    entries = [
        {"license_id": license_id, "text": text}
        for license_id, text in iter_known_texts()
    ]
    entries += [
        {"license_id": license_id, "digest": digest}
        for license_id, digest in FULL_TEXT_DIGESTS
    ]
    schema = "array<struct<license_id: string, text: string, digest: string>>"
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(entries)), schema))
    )


def _extract_canonical_passages(text: Column) -> Column:
    """Return the canonical form of the full text, followed by those of its paragraphs and lines, deduplicated."""
    normalized = regexp_replace(lower(null_to_empty(text)), _LINE_NOISE_PATTERN, "")
    for delimiters in _HOLDER_NAME_DELIMITERS:
        prefix, suffix = (phrase.replace(" ", r"\W++") for phrase in delimiters)
        holder_pattern = rf"(?:(?!\W*+{suffix}\b)\s++{_NOT_LICENSE_TERM_PATTERN}\S++)++"
        normalized = regexp_replace(
            normalized, rf"{prefix}{holder_pattern}\W++{suffix}\b", " ".join(delimiters)
        )
    for variant, canonical in _SPELLING_VARIANTS.items():
        if " " not in variant:
            normalized = replace(normalized, lit(variant), lit(canonical))
    alphanumeric = regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        if " " in variant:
            alphanumeric = regexp_replace(
                alphanumeric, variant.replace(" ", r"\n?"), canonical.replace(" ", "")
            )

    def split_passages(lines: Column) -> Column:
        blocks = array_prepend(split(lines, "\n\n"), lines)
        return array_distinct(
            concat(
                transform(blocks, lambda block: replace(block, lit("\n"))),
                split(lines, "\n"),
            )
        )

    return let(alphanumeric, split_passages)
