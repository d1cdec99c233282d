"""Table layout: balancing, hash sharding, rule routing, compaction, replication, profiles.

Partition numbers matter only where a rule sets them (route, shards, replicate); there
``repartitionById`` places row r in partition ``id(r)`` with one shuffle. Balanced layouts
number rows globally with the block-split running count, so no task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.operators.running import DEFAULT_ROWS_PER_BLOCK, row_index, running


def key_partition(df: DataFrame, keys, partitions: int | None = None) -> DataFrame:
    """Hash-partition by keys so every key's rows share one partition."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def rebalance(df: DataFrame, partitions: int, order, *,
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Spread rows over ``partitions`` partitions whose sizes differ by at most one.

    Rows are numbered in ``order`` (a unique ordering) and dealt round robin, which is
    exact whatever the skew of any key.
    """
    numbered = row_index(df, order, rows_per_block=rows_per_block, name="__i")
    return (numbered.withColumn("__p", F.pmod(F.col("__i"), F.lit(partitions)).cast("int"))
            .repartitionById(partitions, F.col("__p")).drop("__i", "__p"))


# Multiplicative (Fibonacci) hashing: h = (x * A + offset(seed)) mod M with M the
# Mersenne prime 2^61 - 1 and A close to M divided by the golden ratio. Consecutive or
# evenly spaced ids fall into shards almost exactly evenly; exact decimal arithmetic
# keeps it free of 64-bit overflow.
_HASH_MODULUS = (1 << 61) - 1
_HASH_MULTIPLIER = 1425089352415399096
_SEED_MULTIPLIER = 0x9E3779B97F4A7C15


def shard_of(column, shards: int, seed: int) -> Column:
    """A shard in ``[0, shards)`` from one integral column and a seed only, so every
    run and retry agrees whatever the partitioning."""
    col = F.col(column) if isinstance(column, str) else column
    offset = (seed * _SEED_MULTIPLIER) % _HASH_MODULUS
    h = F.pmod(col.cast("decimal(20,0)") * F.lit(_HASH_MULTIPLIER).cast("decimal(19,0)")
               + F.lit(offset).cast("decimal(19,0)"), F.lit(_HASH_MODULUS).cast("decimal(19,0)"))
    # The division rounds, so the largest hashes could reach the shard count itself.
    return F.least(F.floor(h * F.lit(shards) / F.lit(_HASH_MODULUS).cast("decimal(19,0)")).cast("int"), F.lit(shards - 1))


def random_shards(df: DataFrame, shards: int, id_col: str, seed: int, name: str = "shard") -> DataFrame:
    """Each row in one of ``shards`` pseudo-random shards, from its id and a seed only,
    and placed in that shard's partition."""
    return route(df.withColumn(name, shard_of(id_col, shards, seed)), shards, name)


def route(df: DataFrame, partitions: int, partition_col: str) -> DataFrame:
    """Place each row in the partition numbered by ``partition_col``."""
    return df.repartitionById(partitions, F.col(partition_col))


def balanced_shards(df: DataFrame, key: str, order: str, shards: int, name: str = "shard", **kw) -> DataFrame:
    """Each row in one of ``shards`` shards that hold at most a tenth more rows than the mean, with
    every key in one shard but for those with more rows than such a tenth.

    All keys are laid on one line, each as long as its rows, and the line is cut evenly: rows of a
    large key go where they lie, in ``order``, and a small key goes where it begins. So the shard
    depends on the rows alone, not on how they are split."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).first()[0] or 1
    large = F.col("__n") * (10 * shards) > total
    line = counts.withColumns({"__large": large, "__lead": F.when(large, 0).otherwise(1 + F.pmod(F.xxhash64(key), F.lit(1 << 32)))})
    begins = running(line, [], ["__lead", key], {"__at": ("sum", F.col("__n"))}, exclusive=True).select(
        F.col(key).alias("__key"), "__large", F.coalesce("__at", F.lit(0)).alias("__at"))
    rows = df.join(begins, F.col(key) == F.col("__key")).drop("__key")
    ranked = running(rows.where("__large"), [key], [order], {"__i": ("count", F.lit(1))}, **kw)
    placed = ranked.withColumn("__at", F.col("__at") + F.col("__i") - 1).drop("__i").unionByName(rows.where(~F.col("__large")))
    return placed.withColumn(name, F.floor(F.col("__at") * shards / F.lit(total)).cast("int")).drop("__at", "__large")


def compact(df: DataFrame, partitions: int, order, *,
            rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Exactly ``partitions`` non-empty partitions (when there are enough rows), rows
    unchanged; sizes differ by at most one."""
    return rebalance(df, partitions, order, rows_per_block=rows_per_block)


def replicate(df: DataFrame, copies: int, replica: str = "replica") -> DataFrame:
    """Copy every row ``copies`` times; copy r lands in partition r."""
    return (df.withColumn(replica, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
            .repartitionById(copies, F.col(replica)))


def partition_profile(df: DataFrame, name: str = "partition") -> DataFrame:
    """Rows per physical partition: a skew report of the current layout."""
    return (df.groupBy(F.spark_partition_id().alias(name))
            .agg(F.count(F.lit(1)).alias("rows")))
