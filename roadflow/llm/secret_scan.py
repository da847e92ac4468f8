"""Detect and redact credentials using only Spark expressions.

Three regexes match the well-known formats. In addition, every long encoded string is a candidate, and is discarded only
if the randomness tests show it to be non-random, as names, paths and dates are. A key may be embedded in such a string,
in a URL or after a prefix, so each long substring in a single encoding is also a candidate.

The Benjamini-Hochberg procedure derives the rejection threshold from the p-values of the whole corpus, so that truly
random strings make up at most `false_discovery_rate` of the discarded candidates, on average. It runs separately for
each length bucket, because the tests' power and the proportion of real keys both vary with length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from roadflow.llm.columns import (
    add_struct_fields,
    let,
    null_to_empty,
    replace_spans,
    prefix_scan,
    span,
)
from roadflow.llm.randomness import randomness_p_value

SECRET_KINDS = ["assign", "access", "hex", "random"]
REDACTION_MARKER = "[SECRET]"
FALSE_DISCOVERY_RATE = 0.02

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
_ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX_PATTERN + "[A-Za-z0-9+/_.=-]+"
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"

# Matches an entire long run of encoding characters, unless it is a plain number or a word.
_SECRET_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_MIN_CANDIDATE_LENGTH = 20
_PLAIN_TOKEN_PATTERN = "(?:[0-9]++|[A-Z]++|[A-Z]?[a-z]++)"
_CANDIDATE_RUN_PATTERN = rf"(?<!{_SECRET_CHAR_PATTERN})(?={_SECRET_CHAR_PATTERN}{{{_MIN_CANDIDATE_LENGTH}}})(?!{_PLAIN_TOKEN_PATTERN}(?!{_SECRET_CHAR_PATTERN})){_SECRET_CHAR_PATTERN}+"

# Substrings within a run: alphanumeric, base64 and base64url. The last two are also matched without their leading and
# trailing plain words.
_WORD_PATTERN = f"{_PLAIN_TOKEN_PATTERN}(?![A-Za-z0-9])"
_MIXED_TOKEN_PATTERN = f"(?<![A-Za-z0-9])(?!{_WORD_PATTERN})[A-Za-z0-9]++"
_CANDIDATE_SUBSTRING_PATTERNS = [
    *(f"[A-Za-z0-9{symbols}]+" for symbols in ("", "+/", "_-")),
    *(
        f"{_MIXED_TOKEN_PATTERN}(?:(?:[{symbols}]++{_WORD_PATTERN})*+[{symbols}]++{_MIXED_TOKEN_PATTERN})*+"
        for symbols in ("+/", "_-")
    ),
]

# P-values are rounded up to this many levels per power of ten, which bounds the size of their histogram.
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add `secrets`, the findings in the full `text`, sorted by start offset and then in `SECRET_KINDS` order.

    Each finding has `kind`, `start`, `end` and `value_start`, which skips any assignment prefix. Matches of the same
    pattern do not overlap, and a "random" finding is dropped if another finding covers it. Null or empty text has no
    findings, duplicate rows get the same findings, and empty input returns no rows. The corpus is read twice, and only
    a histogram is shuffled.
    """
    return add_struct_fields(
        docs, struct(_build_secrets_column(docs, false_discovery_rate).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each value detected by `find_secrets` with `REDACTION_MARKER`.

    All rows are preserved, including duplicates. Null text stays null, and empty input returns no rows.
    """
    value_spans = transform(
        _build_secrets_column(docs, false_discovery_rate),
        lambda finding: span(finding.value_start, finding.end),
    )
    redacted = let(
        value_spans, lambda spans: replace_spans(col("text"), spans, REDACTION_MARKER)
    )
    return add_struct_fields(docs, struct(redacted.alias("text")))


def compute_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return the minimum non-randomness level at which a candidate is discarded, per length bucket.

    No candidates are discarded in buckets missing from the result.
    """
    runs = docs.select(
        explode(regexp_extract_all("text", lit(_CANDIDATE_RUN_PATTERN), 0)).alias("run")
    )
    candidates = runs.select(
        explode(_extract_candidates(col("run"), lit(0)).value).alias("value")
    )
    value = col("value")
    scored = add_struct_fields(
        candidates,
        struct(
            _length_bucket(value).alias("length_class"),
            _nonrandomness_level(value).alias("level"),
        ),
    )
    histogram = (
        scored.filter("level IS NOT NULL").groupBy("length_class", "level").count()
    )

    bucket_window = Window.partitionBy("length_class")
    cumulative_fraction = F.sum("count").over(
        bucket_window.orderBy(desc("level"))
    ) / F.sum("count").over(bucket_window)
    is_discovery = (
        F.pow(lit(10), -col("level") / _LEVELS_PER_DECADE)
        <= false_discovery_rate * cumulative_fraction
    )
    discoveries = histogram.withColumn("is_discovery", is_discovery).filter(
        "is_discovery"
    )
    return dict(discoveries.groupBy("length_class").agg(F.min("level")).collect())


def _build_secrets_column(docs: DataFrame, false_discovery_rate: float) -> Column:
    threshold_by_bucket = compute_rejection_thresholds(docs, false_discovery_rate)
    thresholds = lit(
        [float(threshold_by_bucket.get(bucket, "inf")) for bucket in range(32)]
    )
    text = null_to_empty("text")

    def build_findings(kind: str, matches: Column) -> Column:
        def to_finding(match: Column) -> Column:
            prefix_length = (
                length(regexp_extract(match.value, _ASSIGNMENT_PREFIX_PATTERN, 0))
                if kind == "assign"
                else 0
            )
            kind_index = lit(SECRET_KINDS.index(kind)).alias("place")
            return struct(
                match.start.alias("start"),
                kind_index,
                (-match.end).alias("longest_first"),
                match.end.alias("end"),
                (match.start + prefix_length).alias("value_start"),
            )

        return transform(matches, to_finding)

    assignments = build_findings("assign", _find_match_spans(text, _ASSIGNMENT_PATTERN))
    candidates = flatten(
        transform(
            _find_match_spans(text, _CANDIDATE_RUN_PATTERN),
            lambda run: _extract_candidates(run.value, run.start),
        )
    )
    random_matches = F.filter(
        candidates,
        lambda match: _nonrandomness_level(match.value)
        < thresholds[_length_bucket(match.value)],
    )
    all_findings = concat(
        F.filter(
            assignments,
            lambda finding: finding.end - finding.value_start
            >= _MIN_ASSIGNED_VALUE_LENGTH,
        ),
        build_findings("access", _find_match_spans(text, _ACCESS_KEY_PATTERN)),
        build_findings("hex", _find_match_spans(text, _HEX_PATTERN)),
        build_findings("random", random_matches),
    )
    return transform(
        let(sort_array(all_findings), _drop_covered_spans),
        lambda finding: struct(
            lit(SECRET_KINDS)[finding.place].alias("kind"),
            *(finding[name].alias(name) for name in ("start", "end", "value_start")),
        ),
    )


def _extract_candidates(run: Column, start: Column) -> Column:
    """Return `start`, `end` and `value` for a run and its long candidate substrings, deduplicated."""

    def to_candidate(offset: Column | int, value: Column) -> Column:
        end = start + offset + length(value)
        return struct(
            (start + offset).alias("start"), end.alias("end"), value.alias("value")
        )

    matches = concat(
        *(_find_match_spans(run, pattern) for pattern in _CANDIDATE_SUBSTRING_PATTERNS)
    )
    long_matches = F.filter(
        matches, lambda match: length(match.value) >= _MIN_CANDIDATE_LENGTH
    )
    substring_candidates = transform(
        long_matches, lambda match: to_candidate(match.start, match.value)
    )
    sorted_candidates = sort_array(
        array_append(substring_candidates, to_candidate(0, run))
    )
    deduplicated = let(
        sorted_candidates,
        lambda items: F.filter(
            items, lambda item, i: ~item.eqNullSafe(get(items, i - 1))
        ),
    )
    return when(run.rlike("[+/_-]"), deduplicated).otherwise(
        array(to_candidate(0, run))
    )


def _drop_covered_spans(ordered: Column) -> Column:
    def filter_findings(max_prior_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda finding, i: (finding.place != SECRET_KINDS.index("random"))
            | (finding.end > max_prior_ends[i]),
        )

    return let(array_prepend(prefix_scan(ordered.end, greatest), 0), filter_findings)


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return `start`, `end` and `value` of a pattern's leftmost matches, with offsets derived from the gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _length_bucket(value: Column) -> Column:
    return floor(log2(length(value) + 0.5)).cast("int")


def _nonrandomness_level(value: Column) -> Column:
    """Return the quantized -log10 p-value (higher is less random), or null if no known encoding matches."""
    return floor(-_LEVELS_PER_DECADE * log10(randomness_p_value(value) + _MIN_P_VALUE))
