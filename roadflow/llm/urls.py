"""Lenient URL parsing. A null URL, or one without `://`, has an empty host and path."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform,
    translate,
)

from roadflow.llm.columns import null_to_empty


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host, from after the first `://` up to `/`, `?` or `#`, and lowercase its ASCII letters."""
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Return sorted, distinct alphabetic tokens of the host, path and query, such as `host:casino` and `path:bonus`."""

    def tokenize(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    query = regexp_extract(null_to_empty(url), "://[^?#]*([^#]*)", 1)
    tokens = concat(
        tokenize("host", url_host(url)),
        tokenize("path", url_path(url)),
        tokenize("query", query),
    )
    return sort_array(array_distinct(tokens))
