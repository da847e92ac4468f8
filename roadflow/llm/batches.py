"""Utilities for passing Arrow batches to Python functions in size-bounded shards."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SHARD_BYTES = 2 * 2**20


def make_text_udf(
    batch_fn: Callable[..., list[tuple]],
    schema_ddl: str,
    shard_bytes: int = SHARD_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from `batch_fn(texts, *other_columns)`, which returns one `schema_ddl` tuple per text.

    Texts are passed unsplit as UTF-8 bytes, with nulls replaced by empty bytes. To bound memory usage,
    each call receives a shard of about `shard_bytes` plus at most one long text.
    """
    return_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *other_cols = columns
        results = [
            pa.array(
                batch_fn(
                    to_utf8_bytes(texts[shard]),
                    *(col[shard].to_pylist() for col in other_cols),
                ),
                arrow_type,
            )
            for shard in split_by_weight(
                pc.binary_length(texts).fill_null(0).to_numpy(), shard_bytes
            )
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    udf = arrow_udf(process_batch, return_type)
    return lambda text_col, *other_cols: udf(text_col.cast("string"), *other_cols)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, replacing nulls with empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices whose total weight, excluding the last element, is below `limit`."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    start_offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [
        slice(start, end) for start, end in pairwise([*start_offsets, len(weights)])
    ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete groups and their boundary offsets from batches sorted by integer keys."""
    pending_group = None
    for batch in batches:
        table = (
            pa.table(batch)
            if pending_group is None
            else pa.concat_tables([pending_group, pa.table(batch)])
        )
        key_values = np.column_stack([table[key].to_numpy() for key in keys])
        group_offsets = np.flatnonzero(
            np.r_[True, (key_values[1:] != key_values[:-1]).any(axis=1)]
        )
        if group_offsets[-1]:
            yield table.slice(0, group_offsets[-1]), group_offsets
        pending_group = table.slice(group_offsets[-1])
    if pending_group:
        yield pending_group, np.array([0, len(pending_group)])


def broadcast_with_worker_cache[Data, Built](
    sc: SparkContext, build_fn: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Broadcast plain, size-bounded data and return a worker-side getter that caches `build_fn(data)` across tasks."""
    broadcast_var = sc.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = build_fn(broadcast_var.value["data"])
        return broadcast_var.value["built"]

    return get_or_build
