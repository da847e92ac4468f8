"""Join a lookup table with one row per key to an input whose join keys may be skewed.

`rows` is always the left side, and `how` is "inner", "left", "semi" or "anti".
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from roadflow.scaling.crowds import ALL_GROUPS_CONDITION, build_skew_condition

BROADCAST_ROWS_SETTING = "spark.roadflow.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Lookup rows are replicated once per salt, so use fewer salts when every key has to be salted.
_SALTS_PER_SKEWED_KEY = 256
_SALTS_FOR_EVERY_KEY = 16

_scoped_limits: ContextVar[tuple[int, ...]] = ContextVar("scoped_limits", default=())


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return min(
        [
            int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))),
            *_scoped_limits.get(),
        ]
    )


@contextmanager
def limit_broadcasts(most_rows: int) -> Iterator[None]:
    """Cap `get_broadcast_row_limit` for joins built in a block or function, without changing the session config."""
    token = _scoped_limits.set((*_scoped_limits.get(), most_rows))
    try:
        yield
    finally:
        _scoped_limits.reset(token)


def get_unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join: Callable[[DataFrame, DataFrame, list[str], str], DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join with salting on skewed keys, replicating the lookup rows for those keys only.

    A stream cannot be sampled, so all of its keys are salted. `join` is called after any skewed keys are salted.
    """
    skew_condition = (
        ALL_GROUPS_CONDITION if rows.isStreaming else build_skew_condition(rows, keys)
    )
    if skew_condition is None:
        return join(rows, table, list(keys), how)

    num_salts = (
        _SALTS_FOR_EVERY_KEY
        if skew_condition == ALL_GROUPS_CONDITION
        else f"if({skew_condition}, {_SALTS_PER_SKEWED_KEY}, 1)"
    )
    # Align the key types, because the skew condition may use a hash, which is type-dependent.
    table = table.withColumns(
        {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    salt_column = get_unused_column_name(rows, "salt")
    replicated = table.withColumn(
        salt_column, expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    # Salt by input partition id, which is stable across task retries and also spreads identical rows.
    salted = rows.withColumn(salt_column, expr(f"spark_partition_id() % {num_salts}"))
    return join(salted, replicated, [*keys, salt_column], how).drop(salt_column)


def salted_right_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `salted_join`, but also keep unmatched lookup rows. Uses a single join if no key is skewed."""

    def right_outer_join(
        left: DataFrame, right: DataFrame, join_keys: list[str], how: str
    ) -> DataFrame:
        if join_keys == list(keys):
            return left.join(right, join_keys, "right")
        # A salted replica can be unmatched even when its key has matches, so anti-join on the unsalted keys.
        unmatched = table.join(rows.select(*keys).distinct(), list(keys), "anti")
        return left.join(right, join_keys, how).unionByName(
            unmatched, allowMissingColumns=True
        )

    return salted_join(rows, table, keys, "inner", right_outer_join)


class Lookup:
    """A narrow per-link lookup table that is counted once and can then be joined to many batches or streams.

    Broadcasting avoids shuffling the much larger readings table. Lookup tables grow with the road network,
    however, so one that exceeds the broadcast row limit falls back to `salted_join`.

    The table is evaluated for the count and again for each join; materialize it if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str] = ("link_id",)):
        self._table = table
        self._keys = list(keys)
        self._fits_in_memory = table.count() <= get_broadcast_row_limit(
            table.sparkSession
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the lookup table."""
        if self._fits_in_memory:
            return rows.join(broadcast(self._table), self._keys, how)
        return salted_join(rows, self._table, self._keys, how)
