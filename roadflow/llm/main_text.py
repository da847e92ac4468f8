"""Main text extraction from web pages using per-host consensus.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Since pages on the same
host share templates, each page votes for the path of its best-scoring container, and a second pass extracts the text
at the host's consensus path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    posexplode,
    sha2,
    unhex,
    when,
)

from roadflow.llm.batches import make_text_udf
from roadflow.llm.columns import add_struct_fields, null_to_empty
from roadflow.llm.page_layout import ParsedPage
from roadflow.llm.urls import url_host
from roadflow.scaling.lookup import Lookup, get_unused_column_name
from roadflow.scaling.ranking import rank_in_groups
from roadflow.scaling.sieve import prefiltered_join
from roadflow.sources.scratch import materialize

_MIN_VOTES = 2
# Sentinel path index for a page that contains none of its host's consensus paths.
_NO_CONSENSUS_PATH = -1


def extract_main_text(
    pages: DataFrame, consensus_paths: DataFrame | None = None
) -> DataFrame:
    """Add the article `text`, the `container_path` it was extracted from, and a `by_consensus` flag.

    `pages` must have `url` and `html` columns. `consensus_paths` is the output of `find_consensus_paths`, computed
    from `pages` by default. Each page uses the top-ranked consensus path of its host that it contains, falling back
    to its own best-scoring container if none matches or it has no host.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a space. Null or empty HTML produces
    empty text, and malformed HTML is parsed on a best-effort basis. Duplicate rows vote and are extracted separately.
    Empty input returns an empty DataFrame.
    """
    votes = materialize(_compute_page_votes(pages))
    consensus_paths = (
        _rank_paths_by_votes(votes, _MIN_VOTES)
        if consensus_paths is None
        else consensus_paths
    )
    digest_col = get_unused_column_name(pages, "page_digest")
    index_col = get_unused_column_name(pages, "place")
    mismatched_pages = materialize(
        _find_mismatched_pages(votes, consensus_paths).toDF(digest_col, index_col)
    )
    joined = prefiltered_join(
        pages.withColumn(digest_col, _page_digest()),
        mismatched_pages,
        [digest_col],
        "left",
    )
    path_index = when(url_host(col("url")) == "", _NO_CONSENSUS_PATH).otherwise(
        col(index_col)
    )
    extract_udf = make_text_udf(
        lambda *batch: list(map(_extract_page_text, *batch)),
        "text string, container_path string, by_consensus boolean",
    )
    return add_struct_fields(joined, extract_udf(col("html"), path_index)).drop(
        digest_col, index_col
    )


def find_consensus_paths(pages: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return each host's consensus paths as `host`, `path`, `votes`, `n_pages` and `rank`.

    A path needs at least `min_votes` votes and a strict majority of the voting pages that contain it. Paths are ranked
    by votes, with ties broken lexicographically. Empty input returns an empty DataFrame.

    Votes are aggregated map-side, so even a skewed host with a third of all pages shuffles only a few rows per task.
    """
    return _rank_paths_by_votes(_compute_page_votes(pages), min_votes)


def _page_digest() -> Column:
    """Hash a page's host and HTML, the only page fields that affect its extracted text."""
    return unhex(
        sha2(
            concat_ws(
                "/", url_host(col("url")), null_to_empty(col("html").cast("string"))
            ),
            256,
        )
    )


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    vote_udf = make_text_udf(
        lambda batch: list(map(_compute_page_vote, batch)),
        "chosen string, paths array<string>",
    )
    keyed_pages = pages.select(
        url_host(col("url")).alias("host"), _page_digest().alias("digest"), "html"
    )
    return add_struct_fields(
        keyed_pages.filter("host <> ''"), vote_udf(col("html"))
    ).drop("html")


def _rank_paths_by_votes(votes: DataFrame, min_votes: int) -> DataFrame:
    candidates = votes.filter("chosen IS NOT NULL").select(
        "host", "chosen", explode("paths").alias("path")
    )
    vote_counts = candidates.groupBy("host", "path").agg(
        expr("count_if(path = chosen) AS votes"), count("*").alias("n_pages")
    )
    consensus_paths = materialize(
        vote_counts.filter(f"votes >= {min_votes} AND 2 * votes > n_pages")
    )
    ranked = rank_in_groups(consensus_paths, ["host"], [desc("votes"), "path"])
    return ranked.select(*consensus_paths.columns, col("rank").cast("int"))


def _find_mismatched_pages(votes: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Find pages that did not vote for the top-ranked consensus path they contain.

    Returns each page's `digest` and `place`, the index of that path in its path list (`_NO_CONSENSUS_PATH` if none).
    Most pages match the consensus. Excluding them keeps the result small enough to join without shuffling the HTML.
    """
    candidates = votes.select(
        "host", "digest", "chosen", posexplode("paths").alias("place", "path")
    )
    ranks = Lookup(
        materialize(consensus_paths.select("host", "path", "rank")), ["host", "path"]
    )
    top_path = expr("min_by((place, path <=> chosen AS is_chosen), rank) AS winner")
    mismatched = (
        ranks.join(candidates, "left")
        .groupBy("digest")
        .agg(top_path)
        .filter("winner.is_chosen IS NOT TRUE")
    )
    return mismatched.selectExpr(
        "digest", f"coalesce(winner.place, {_NO_CONSENSUS_PATH}) AS place"
    )


def _get_container_paths(page: ParsedPage) -> list[str]:
    return sorted({container.path for container in page.containers})


def _compute_page_vote(html: bytes) -> tuple[str | None, list[str]]:
    """Return the best-scoring path (None if the page has no text) and all candidate paths."""
    page = ParsedPage(html.decode(errors="replace"))
    best = page.best()
    return best.path if best.score else None, _get_container_paths(page)


def _extract_page_text(html: bytes, place: int | None) -> tuple[str, str, bool]:
    """Extract the text at path index `place`. None means the page's best container already matches the consensus."""
    page = ParsedPage(html.decode(errors="replace"))
    if place in (None, _NO_CONSENSUS_PATH):
        best = page.best()
    else:
        path = _get_container_paths(page)[place]
        best = page.best(
            [container for container in page.containers if container.path == path]
        )
    return page.text(best), best.path, place != _NO_CONSENSUS_PATH
