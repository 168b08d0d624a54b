"""Shuffled shards by a two-pass external shuffle.

The first pass scatters rows over buckets by a seeded hash, each small enough for one task's memory.
The second shuffles every bucket by itself (Fisher-Yates, Spark's ``shuffle``) and writes it.  The
buckets in turn make one long random order, which is cut into shards whose row counts differ by one
at most.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.storage import stored
from loomstat.session import run_dir

LEAST_BUCKET, MOST_BUCKET = 8 << 20, 512 << 20


def bucket_size(spark: SparkSession) -> int:
    """Bytes of text that one task can shuffle in memory, about a tenth of its share of the executor's."""
    conf, local = spark.sparkContext.getConf(), re.match(r"local(\[|$)", spark.sparkContext.master)
    memory = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    cores = spark.sparkContext.defaultParallelism if local else int(conf.get("spark.executor.cores", "8"))
    share = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(memory) // cores
    return min(MOST_BUCKET, max(LEAST_BUCKET, share // 10))


def write_shards(df: DataFrame, path: str, shards: int = 16, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int | None = None) -> DataFrame:
    """Write all rows in random order as ``shards`` Parquet folders under ``path`` and return them.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in the shard, from 0), in place of columns of
    those names.  The order follows from the seed, the ids and the number of buckets alone; set ``bucket_bytes``
    to get the same order from executors of another size.  Rows that repeat an id or have
    none share a bucket, so ids should be nearly unique.  Texts may be null; an empty table gives
    empty shards.  ``path`` must not exist.
    """
    total = df.agg(F.count("*").alias("rows"), F.sum(F.octet_length(text_col)).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // (bucket_bytes or bucket_size(df.sparkSession))))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(buckets)).cast("int")
    so_far = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(df.groupBy(bucket.alias("bucket")).count().select(
        "bucket", F.coalesce(F.sum("count").over(so_far), F.lit(0)).alias("first")), "shard-starts")

    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(F.xxhash64(F.lit(seed + 1), F.col(id_col)).alias("key"), F.struct(*columns).alias("row"))
    scattered = df.select(bucket.alias("bucket"), row.alias("row")).repartitionById(buckets, F.col("bucket"))
    shuffled = (scattered.groupBy("bucket").agg(F.collect_list("row").alias("rows"))
                .select("bucket", F.posexplode(F.shuffle(F.array_sort("rows"), seed)).alias("place", "row")))
    place = F.col("first") + F.col("place")
    count = max(1, total["rows"])
    placed = shuffled.join(starts, "bucket").select(
        "row.row.*", F.floor(place * shards / count).cast("int").alias("shard"), place.alias("place"))
    placed.select(*columns, "shard", (F.col("place") - F.ceil(F.col("shard").cast("long") * count / shards)).alias("slot")) \
        .write.partitionBy("shard").parquet(path)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*columns).schema)
    return df.sparkSession.read.schema(f"{kinds}, slot long, shard int").parquet(path)


def shard_documents(df: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """The rows of ``write_shards`` in a new folder of the session's shared storage."""
    return write_shards(df, run_dir(df.sparkSession, "shards"), shards, seed)
