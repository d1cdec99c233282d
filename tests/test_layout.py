"""Layout laws: balanced partitions, reproducible shards, rule routing, replication,
key co-location and the partition profile."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from streamlytics.operators.layout import partition_profile
from streamlytics.plans import keyed, students, traffic, words


def _per_partition(df):
    return {r.p: r.n for r in df.groupBy(F.spark_partition_id().alias("p"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}


def test_rebalanced_signals_are_even(spark, sf001):
    df = traffic.rebalanced_signals(spark, sf001)
    sizes = _per_partition(df)
    assert df.rdd.getNumPartitions() == 16 and len(sizes) == 16
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_compacted_lines_fill_four_partitions(spark, sf001):
    df = words.compacted_text_lines(spark, sf001)
    sizes = _per_partition(df)
    assert sorted(sizes) == [0, 1, 2, 3]
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_compacted_lines_write_four_files(spark, sf001, tmp_path):
    out = str(tmp_path / "compacted")
    words.write_compacted(spark, sf001, out)
    files = [p for p in (tmp_path / "compacted").iterdir() if p.name.endswith(".parquet")]
    assert len(files) == 4
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/text_lines.parquet").count()


def test_shards_are_reproducible_balanced_and_placed(spark, sf001):
    a = {r.seq: r.shard for r in traffic.random_signal_shards(spark, sf001).collect()}
    b = {r.seq: r.shard for r in traffic.random_signal_shards(spark, sf001).repartition(3).collect()}
    assert a == b
    counts = collections.Counter(a.values())
    share = len(a) / 32
    assert len(counts) == 32 and all(abs(c - share) <= 0.1 * share for c in counts.values())
    placed = traffic.random_signal_shards(spark, sf001) \
        .select((F.spark_partition_id() == F.col("shard")).alias("ok")).distinct().collect()
    assert [r.ok for r in placed] == [True]


def test_route_rule_places_rows(spark, sf001):
    routed = keyed.route_scores_by_course(spark, sf001)
    bad = routed.where(F.spark_partition_id() != F.col("partition")).count()
    assert bad == 0
    profile = {r.partition: r.rows for r in keyed.route_partition_profile(spark, sf001).collect()}
    assert sum(profile.values()) == routed.count()
    assert profile == {r.partition: r.rows for r in partition_profile(routed.drop("partition")).collect()}


def test_replicas_land_in_their_partition(spark, sf001):
    df = students.replicated_students(spark, sf001)
    assert df.where(F.spark_partition_id() != F.col("replica")).count() == 0
    assert df.count() == 3 * spark.read.parquet(f"{sf001}/students.parquet").count()


def test_key_partitioning_colocates_lights(spark, sf001):
    df = traffic.key_partitioning(spark, sf001)
    placed = df.select("light_id", F.spark_partition_id().alias("p")).distinct()
    spread = placed.groupBy("light_id").agg(F.count(F.lit(1)).alias("parts"))
    assert spread.where(F.col("parts") > 1).count() == 0
