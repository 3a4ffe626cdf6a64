"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from lumenfold.functions.columns import nested_literal
from lumenfold.operators.sizes import fits_broadcast, shuffle_partitions

SALTS_PER_PARTITION = 16
FILTER_WORDS = 2**20
# Default and maximum number of items tracked by Spark's frequent-items sketch.
_SKETCH_ITEMS = (10_000, 1_000_000)


def _salt_counts(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salts for each row's key: proportional to its frequency for a hot key, otherwise 1.

    All hot keys share a budget of `SALTS_PER_PARTITION` salts per shuffle partition. Each needs at least
    two, so the sketch only has to report half as many keys as the budget.
    """
    salt_budget = SALTS_PER_PARTITION * shuffle_partitions(df)
    max_tracked = min(max(4 * salt_budget, _SKETCH_ITEMS[0]), _SKETCH_ITEMS[1])
    top_k_expr = (
        f"approx_top_k(key, {min(salt_budget // 2, max_tracked)}, {max_tracked})"
    )
    top_keys, row_count = (
        df.select(key_hash.alias("key")).selectExpr(top_k_expr, "count(*)").first()
    )
    hot_key_salts = {
        key: num_salts
        for key, count in top_keys
        if (num_salts := salt_budget * count // row_count) > 1
    }
    return coalesce(_look_up(hot_key_salts, key_hash), lit(1))


def _look_up(values: dict[int, int], key_hash: Column) -> Column:
    """Return the value for `key_hash`, or null. Uses small hash buckets because Spark map lookups are linear."""
    buckets = [{} for _ in range(len(values) + 1)]
    for key, value in values.items():
        buckets[key % len(buckets)][key] = value
    bucket_id = pmod(key_hash, len(buckets)).cast("int")
    bucket_keys = get(
        nested_literal([list(bucket) for bucket in buckets], "array<array<bigint>>"),
        bucket_id,
    )
    bucket_values = get(
        nested_literal(
            [list(bucket.values()) for bucket in buckets], "array<array<int>>"
        ),
        bucket_id,
    )
    return get(bucket_values, array_position(bucket_keys, key_hash).cast("int") - 1)


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    lookup_bytes: int | None = None,
    keys_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a lookup table with few rows per key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise, one pass over the keys detects
    hot keys. Their fact rows are salted, and only their lookup rows are replicated, once per salt.
    `keys_from` is a cheaper table with the same keys as `fact_df` to use for that pass. `tasks` sets the
    partition count of a salted join, for when the output is much larger than both inputs.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df, lookup_bytes):
        return fact_df.join(broadcast(lookup_df), join_keys, how)

    key_hash = xxhash64(
        *(col(key).cast(fact_df.schema.toNullable()[key].dataType) for key in join_keys)
    )
    num_salts = _salt_counts(fact_df if keys_from is None else keys_from, key_hash)
    # Derive the salt from the row's values and partition ID, not its position. This is deterministic across
    # task retries and still spreads duplicate rows from different partitions over different salts.
    hashable_cols = [
        name for name, data_type in fact_df.dtypes if "map<" not in data_type
    ]
    salted_df = fact_df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if tasks:
        salted_df, replicated_df = (
            side.repartition(tasks, *join_keys, "_salt")
            for side in (salted_df, replicated_df)
        )
    # Without the hint, Spark might broadcast the fact table, whose size it underestimates after an `explode`.
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def bloom_filter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter `df` to rows whose key may be in `wanted`, without shuffling `df`. False positives are possible.

    Uses a Bloom filter that sets three bits per key in one word. It is broadcast as a table of at most
    `FILTER_WORDS` rows regardless of key count, so the false positive rate climbs beyond about ten million keys.
    """
    key_hash = xxhash64(col(key).cast(dict(df.dtypes)[key]))
    word_index = key_hash.bitwiseAND(FILTER_WORDS - 1)
    one = lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def prune_scan_by_keys(scan: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Apply `bloom_filter_by_keys` to a scan of wide rows, using a key-only pass to skip files with no matches."""
    if len(scan.inputFiles()) > 1:
        path = col("_metadata.file_path")
        candidates = bloom_filter_by_keys(scan.select(key, path), wanted, key)
        matching_files = (
            candidates.join(wanted.select(key), key, "left_semi")
            .select("file_path")
            .distinct()
        )
        scan = scan.where(path.isin(matching_files.toArrow()["file_path"].to_pylist()))
    return bloom_filter_by_keys(scan, wanted, key)


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, *keys: str
) -> DataFrame:
    """Return incoming rows whose key is not in `existing_df`, reading only its key columns."""
    return incoming_df.join(existing_df.select(*keys), list(keys), "left_anti")
