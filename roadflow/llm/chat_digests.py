"""Round-trip digests for verifying that conversation formatting is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr

from roadflow.llm.chat import parse_turns, extract_trained_text


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation from `format_conversations` output, independent of segment size.

    - `n_turns`, and `turns_sha256` over each turn's role and text, both newline-terminated;
    - `loss_chars` and `loss_sha256` of all text in the loss spans;
    - `formatted_chars`, the length of the formatted text.

    Segments are parsed independently and then aggregated into one row, because partial SHA-256 digests cannot be
    merged. Single-segment conversations skip that shuffle. Empty input returns no rows.
    """
    segments = formatted.withColumns(
        {
            "turns": parse_turns(col("text"), col("open_role")),
            "trained": extract_trained_text(col("text"), col("loss_spans")),
        }
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(text)) AS formatted_chars",
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS spoken",
        "trained",
        "segment",
        "n_segments",
    )
    merged = (
        segments.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            expr("sort_array(collect_list((segment, spoken, trained))) AS parts"),
        )
        .withColumns(
            {name: array_join(f"parts.{name}", "") for name in ("spoken", "trained")}
        )
        .drop("parts")
    )
    return merged.union(
        segments.filter("n_segments = 1").select(merged.columns)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(spoken, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )
