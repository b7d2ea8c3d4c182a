"""Skew-resistant joins, deduplication and running aggregates."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.text import quoted

# Row count above which a key is hot, and the sample fraction used to estimate it.
_HOT_ROWS = 20_000
_SAMPLED_SHARE = 0.01

# Limit the lookup rows replicated by salting. Additional hot keys are still joined, unsalted.
_MAX_HOT_KEYS = 64
_MAX_SALTS = 4096

_MAX_BROADCAST_ROWS = 1_000_000

# A task can sort or aggregate this many rows in a few hundred MB.
_ROWS_PER_TASK = 500_000

# Bloom filter sizing for a false positive rate of about 0.5%. The cap bounds the broadcast size.
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, for :func:`salted_join`. Scans ``rows`` once.

    Hot keys are estimated from a sample. They only affect partitioning, never results.
    """
    key_counts = (
        rows.sample(_SAMPLED_SHARE, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key"))
        .count()
    )
    hot_keys = key_counts.filter(F.col("count") > _HOT_ROWS * _SAMPLED_SHARE).orderBy(
        F.desc("count")
    )
    return [row.key for row in hot_keys.take(_MAX_HOT_KEYS)]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] = (),
    count: int = 0,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df``, which has few rows per key.

    The join is null-safe. The ``hot`` keys are salted by input partition, so their rows stay as
    widely distributed as in the input and only their few lookup rows are replicated.

    Remaining skew is left to adaptive query execution (AQE). AQE can split a partition only when
    both sides come directly from a shuffle and nothing downstream relies on their partitioning,
    which a table just aggregated on ``keys`` would prevent. Joining on a struct of the keys
    guarantees both conditions, and a leading hash keeps the join's sort cheap.

    Pass the ``count`` of ``rows`` to scale the number of join partitions to the input.
    """
    key_expr = f"struct({', '.join(keys)})"
    value_columns = [quoted(name) for name in lookup_df.columns if name not in keys]
    keyed_lookup = lookup_df.selectExpr(f"{key_expr} AS _key", *value_columns)
    join_condition = f"xxhash64({key_expr}) = xxhash64(_key) AND {key_expr} = _key"
    if hot:
        num_salts = min(_get_shuffle_partitions(rows), _MAX_SALTS)
        # Unlike a random salt, the partition ID is stable across task retries.
        salt = F.when(
            F.xxhash64(*keys).isin(hot), F.spark_partition_id() % num_salts
        ).otherwise(0)
        max_salt = F.when(F.xxhash64("_key").isin(hot), num_salts - 1).otherwise(0)
        rows = rows.withColumn("_salt", salt)
        keyed_lookup = keyed_lookup.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), max_salt))
        )
        join_condition += " AND _salt = _copy"
    join_keys = [f"xxhash64({key_expr})", key_expr, *(["_salt"] if hot else [])]
    rows = repartition_for_join(rows, count, *map(F.expr, join_keys))
    return rows.join(keyed_lookup, F.expr(join_condition), how).drop(
        "_key", "_salt", "_copy"
    )


def fits_broadcast(count: int) -> bool:
    """Return whether a narrow table of ``count`` rows is small enough to broadcast."""
    return count <= _MAX_BROADCAST_ROWS


def broadcast_if_small(keys_df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small; otherwise return it unchanged.

    Triggers a count unless ``count`` is given. AQE would also detect the size, but only after
    shuffling the large side of the join.
    """
    count = keys_df.count() if count is None else count
    return F.broadcast(keys_df) if fits_broadcast(count) else keys_df


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, count: int, max_words: int = _MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    The ``count`` keys go into a size-capped Bloom filter, each setting four bits of one word. An
    undersized filter only adds false positives. Key types must match on both sides.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, keys_df.columns))})"
    num_words = min(count // _KEYS_PER_FILTER_WORD + 1, max_words)
    word_index = F.expr(f"shiftrightunsigned({hash_expr}, 24) % {num_words}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {n} & 63))" for n in (0, 6, 12, 18)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def semi_join(
    rows: DataFrame, keys_df: DataFrame, count: int | None = None
) -> DataFrame:
    """Return the ``rows`` with a match in ``keys_df``, minimizing the shuffle."""
    return _filter_by_keys(rows, keys_df, count, "left_semi")


def anti_join(
    rows: DataFrame, keys_df: DataFrame, count: int | None = None
) -> DataFrame:
    """Return the ``rows`` with no match in ``keys_df``, minimizing the shuffle."""
    return _filter_by_keys(rows, keys_df, count, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, count: int | None, how: str
) -> DataFrame:
    count = keys_df.count() if count is None else count
    if fits_broadcast(count):
        return rows.join(F.broadcast(keys_df), keys_df.columns, how)
    # Mismatched types hash differently, and an unselective Bloom filter costs more than it saves.
    if (
        rows.select(*map(quoted, keys_df.columns)).dtypes != keys_df.dtypes
        or rows.count() < 2 * count
    ):
        return rows.join(keys_df, keys_df.columns, how)
    candidates, unmatched = split_by_bloom_filter(rows, keys_df, count)
    candidates, keys_df = (
        repartition_for_join(df, count, *keys_df.columns)
        for df in (candidates, keys_df)
    )
    joined = candidates.join(keys_df, keys_df.columns, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Each input task shuffles one row per key."""
    return _pick_row_per_key(F.min_by, rows, keys, order_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorted first."""
    return _pick_row_per_key(F.max_by, rows, keys, order_by)


def _pick_row_per_key(
    agg_func: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    values = F.struct(*(quoted(name) for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{quoted(name)}" for name in rows.columns)
    )


class BlockedWindow:
    """An ordered window that splits each key into blocks to spread its rows across tasks.

    Rows are sorted by ``block``, then ``order_by``. Each block is its own window partition, led by
    a carry-over row that aggregates all preceding blocks. Only those rows are windowed per key.
    """

    def __init__(
        self, keys: Sequence[str], block: Column, order_by: Sequence[Column | str]
    ):
        self.keys = list(keys)
        self.block = block
        self.order = list(order_by)

    def rank(self, rows: DataFrame, name: str = "rank") -> DataFrame:
        """Add a zero-based row number within each key."""
        return self.sum_before(rows, F.lit(1), name)

    def sum_before(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running sum of ``value`` over preceding rows (0 for the first row)."""
        return self._before(rows, F.sum, value, name).fillna({name: 0})

    def max_before(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running maximum of ``value`` over preceding rows (null for the first row)."""
        return self._before(rows, F.max, value, name)

    def _before(
        self, rows: DataFrame, agg_func: Callable, value: Column, name: str
    ) -> DataFrame:
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        key_window = preceding.partitionBy(*self.keys).orderBy("_block")
        block_window = preceding.partitionBy(*self.keys, "_block").orderBy(
            "_is_row", *self.order
        )
        blocked = rows.withColumns(
            {"_block": self.block, "_is_row": F.lit(True), name: value}
        )
        carryover_rows = (
            blocked.groupBy(*self.keys, "_block")
            .agg(agg_func(name).alias(name))
            .withColumns(
                {name: agg_func(name).over(key_window), "_is_row": F.lit(False)}
            )
            .filter(f"{name} IS NOT NULL")
        )
        return (
            blocked.unionByName(carryover_rows, allowMissingColumns=True)
            .withColumn(name, agg_func(name).over(block_window))
            .filter("_is_row")
            .drop("_block", "_is_row")
        )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(count: int) -> int:
    """Estimate the partitions needed to sort or aggregate ``count`` rows in memory."""
    return ceil(count / _ROWS_PER_TASK)


def repartition_for_explode(
    rows: DataFrame, *keys: Column | str, expected_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` into at least the configured number of shuffle partitions.

    AQE coalesces small partitions, which leaves too little parallelism for a subsequent explode.
    More partitions are used if the ``expected_rows`` after the explode require them.
    """
    return rows.repartition(
        max(_get_shuffle_partitions(rows), estimate_num_partitions(expected_rows)),
        *keys,
    )


def repartition_for_join(rows: DataFrame, count: int, *keys: Column | str) -> DataFrame:
    """Repartition by the join ``keys`` if ``count`` rows are too many for one task.

    Spark partitions the other side of the join to match. If that side was just grouped by the
    same keys, repartition it too, or Spark reuses its partitioning instead.
    """
    return (
        repartition_for_explode(rows, *keys, expected_rows=count)
        if estimate_num_partitions(count) > 1
        else rows
    )


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of CPU-intensive work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
