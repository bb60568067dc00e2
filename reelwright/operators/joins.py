"""Many-to-one joins for skewed data, where one key, such as 'Drama', may account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelwright.operators.sketches import approx_frequent_values
from reelwright.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    shuffle_partitions,
)
from reelwright.sources.tables import input_size_at_most

MAX_BROADCAST_FILE_BYTES = 10 * 2**20

# Keys below this fraction of the rows are left to AQE's skew join handling.
_MIN_HOT_SHARE = 0.001

# Salted keys are hash-partitioned, so several salts per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8

_MAX_HOT_KEYS = 2**16
_MIN_ROWS_PER_SALT = 128
_BLOOM_FILTER_CELLS = 2**18
_BYTES_PER_VALUE = 8

# Callback that returns the `xxhash64` of each hot key. It is called only if a join needs salting.
HotKeys = Callable[[], list[int]]


def is_small(table: DataFrame) -> bool:
    """Check whether the input files of `table` (a scan or an aggregate of scans) make it a broadcast candidate."""
    return input_size_at_most(table, MAX_BROADCAST_FILE_BYTES)


def _estimate_decoded_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of `value` as one 8-byte word plus the size of its contents."""
    content_bytes = zero = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        content_bytes = sum(
            (
                _estimate_decoded_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        content_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_decoded_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        content_bytes = _estimate_decoded_bytes(
            F.map_entries(value), ArrayType(entry_type)
        )
    return _BYTES_PER_VALUE + F.coalesce(content_bytes, zero)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the row count and decoded size of `table` are within the broadcast limits.

    IDs and repeated strings compress so well that file size alone is unreliable, so small inputs are scanned.
    """
    if not is_small(table):
        return False
    row_bytes = sum(
        _estimate_decoded_bytes(table[i], field.dataType)
        for i, field in enumerate(table.schema)
    )
    [(n_rows, n_bytes)] = table.agg(F.count("*"), F.sum(row_bytes)).collect()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def hot_key_threshold(rows: DataFrame) -> float:
    """Return the fraction of `rows` at which a key is salted: half a shuffle partition, or `_MIN_HOT_SHARE` if larger."""
    return max(0.5 / shuffle_partitions(rows.sparkSession), _MIN_HOT_SHARE)


def _sketch_hot_keys(rows: DataFrame, key_hash: Column) -> list[int]:
    threshold = hot_key_threshold(rows)
    return [
        row.value
        for row in approx_frequent_values(
            rows, key_hash, threshold, threshold / 4
        ).collect()
    ]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Join `rows` to a materialised lookup `table` that has one or a few rows per `key`.

    A small table is broadcast. Otherwise hot keys are salted: their rows get a salt from the hash
    of the `salt_by` column, and the matching rows of `table` are replicated for each salt. Pass
    `hot` if the hot keys can be derived from existing counts, to avoid a scan of `rows`. Pass
    `fits` if it is already known whether `table` can be broadcast, to avoid a scan of `table`.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits is None:
        fits = fits_broadcast(table)
    if fits:
        return rows.join(F.broadcast(table), key, how)
    key_hash = F.xxhash64(*key)
    is_hot = key_hash.isin(hot() if hot else _sketch_hot_keys(rows, key_hash))
    n_salts = F.when(
        is_hot, _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(salt_by), n_salts))
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_table, [*key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `groups` is small enough, otherwise fall back to `salted_join`."""
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups), key, how)
    return salted_join(rows, groups, key, salt_by, how)


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to materialised `groups`, which must be unique on `key` and hold each key's row count in `n_rows`.

    The number of salts per key is proportional to its row count. Each salt covers a fixed fraction
    of all rows, which bounds the size of the broadcast table of hot keys (those with several salts).
    """
    (n_rows,) = groups.agg(F.sum("n_rows")).first()
    n_salts = F.ceil(
        F.col("n_rows") / max((n_rows or 0) / _MAX_HOT_KEYS, _MIN_ROWS_PER_SALT)
    )
    hot_keys = groups.filter(n_salts > 1).select(key, n_salts.alias("_salt"))
    salted_rows = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.coalesce("_salt", F.lit(1)))
    )
    replicated_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.greatest(n_salts, F.lit(1)) - 1))
    )
    return salted_rows.join(replicated_groups, [key, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose `key` may be in `keys` and those whose key definitely isn't.

    The keys are broadcast as a fixed-size Bloom filter. More keys mean more false positives in
    the first DataFrame, which affects performance but not correctness.
    """

    def hash_to_cell_and_mask(value: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(value)
        first_bit, second_bit = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (40, 50)
        )
        return F.pmod(key_hash, F.lit(_BLOOM_FILTER_CELLS)), first_bit.bitwiseOR(
            second_bit
        )

    cell, mask = hash_to_cell_and_mask(keys[key].cast(rows.schema[key].dataType))
    bloom_filter = keys.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    cell, mask = hash_to_cell_and_mask(rows[key])
    might_contain = (bloom_filter["cell"] == cell) & (
        bloom_filter["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi"), rows.join(
        F.broadcast(bloom_filter), might_contain, "left_anti"
    )
