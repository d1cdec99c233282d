"""Packing neighbouring files into larger ones.

Files are taken in order of their names, and each joins the one before it while the sum stays within
a limit. That is a chain from one start to the next, and where it goes depends on all files before.
So the files are cut into blocks, and each block works out in parallel, for every file that might
be its first start, where the chain leaves the block. One small look-up per block then joins them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.session import run_dir

FILES_PER_BLOCK = 1_000_000


def next_starts(upto: np.ndarray, limit: int) -> np.ndarray:
    """For each file of a block the one that starts the next pack if it starts one; ``upto``: sizes
    summed up to each file. The block's length stands for what lies behind it."""
    before = np.concatenate([[0], upto[:-1]])
    return np.maximum(np.searchsorted(upto, before + limit, side="right"), np.arange(len(upto)) + 1)


def pack_neighbours(sizes: DataFrame, name: str, size: str, limit: int, pack: str = "pack", files_per_block: int = FILES_PER_BLOCK) -> DataFrame:
    """``sizes`` (a row per file) with the number of its pack, from 1 on. A file above the limit is
    a pack of its own."""
    spark = sizes.sparkSession
    path = run_dir(spark, "packing")
    blocks = max(1, -(-sizes.count() // files_per_block))
    sizes.repartitionByRange(blocks, name).withColumn("__block", F.spark_partition_id()).write.parquet(f"{path}/files")
    files = spark.read.parquet(f"{path}/files")

    def chains(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("key", ignore_index=True)
        upto = own["size"].cumsum().to_numpy()
        after, n = next_starts(upto, limit).tolist(), len(own)
        last, packs = list(range(n)), [1] * n
        for i in range(n - 1, -1, -1):
            if after[i] < n:
                last[i], packs[i] = last[after[i]], packs[after[i]] + 1
        rest = upto[-1] - np.concatenate([[0], upto[:-1]])[last]
        return pd.DataFrame({"block": own["__block"], "place": range(n), "upto": upto, "packs": packs, "rest": rest, "total": upto[-1]})

    # Names are compared as bytes, as Spark does.
    keyed = files.select("__block", F.col(name).cast("binary").alias("key"), F.col(size).cast("bigint").alias("size"))
    keyed.groupBy("__block").applyInPandas(chains, "block int, place bigint, upto bigint, packs bigint, rest bigint, total bigint").write.parquet(f"{path}/chains")
    found = spark.read.parquet(f"{path}/chains")

    starts, number, carried = [], 0, None
    for block in range(blocks):
        own = found.where(F.col("block") == block)
        first = own.where(F.col("upto") > (limit - carried if carried is not None else -1)).orderBy("place").limit(1).collect()
        if first:
            starts.append((block, first[0]["place"], number))
            number, carried = number + first[0]["packs"], first[0]["rest"]
        elif rest := own.select("total").limit(1).collect():
            starts.append((block, None, number))
            carried += rest[0]["total"]
    known = files.join(F.broadcast(spark.createDataFrame(starts, "block int, __first bigint, __before bigint")), F.col("__block") == F.col("block")).drop("block")
    columns = sizes.columns

    def packed(own: pd.DataFrame) -> pd.DataFrame:
        own = own.iloc[np.argsort([x.encode() for x in own[name]], kind="stable")].reset_index(drop=True)
        after = next_starts(own[size].astype("int64").cumsum().to_numpy(), limit)
        begins, at = np.zeros(len(own), np.int64), own["__first"].iloc[0]
        at = len(own) if pd.isna(at) else int(at)
        while at < len(own):
            begins[at], at = 1, after[at]
        own[pack] = own["__before"] + begins.cumsum()
        return own[[*columns, pack]]

    kinds = ", ".join(f"`{c}` {t}" for c, t in sizes.dtypes)
    return known.groupBy("__block").applyInPandas(packed, f"{kinds}, `{pack}` int")
