"""Idempotent streaming outputs and readers for their results.

``foreachBatch`` writes every micro-batch into its own ``batch_id=N`` folder with overwrite,
so a batch that is replayed after a failure replaces its earlier attempt and no row is
written twice.  Update-mode results are resolved by taking each key's row from the latest
batch; complete-mode results by reading the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def written_batches(spark: SparkSession, out: str) -> list[int]:
    """Batch ids whose folder under ``out`` was completely written."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batches(out: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                  preview: int = 0) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing (optionally transformed) batches to ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch, batch_id) if transform else batch
        if preview:
            # Printing is a second action on the batch; keep it from recomputing the batch.
            result = result.persist()
            result.show(preview, truncate=False)
        result.write.mode("overwrite").parquet(batch_folder(out, batch_id))
        if preview:
            result.unpersist()
    return write


STATE_PARTITION_BYTES = 64 << 20
# State larger than memory: an embedded store on local disk, of which checkpoints get the changes only.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def _input_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def state_partitions(spark: SparkSession, input_path: str) -> int:
    """Shuffle/state partitions for a new stateful query: enough for the input's size, and at
    least the cores."""
    cores = spark.sparkContext.defaultParallelism
    wanted = -(-_input_bytes(spark, input_path) // STATE_PARTITION_BYTES)
    return max(cores, wanted)


def run_until_caught_up(writer, checkpoint: str, input_path: str | None = None) -> None:
    """Process all that the source holds, in as many triggers as it takes, then stop.

    State and offsets are kept in ``checkpoint``.

    With ``input_path``, a query starting without a checkpoint gets its state partition count
    from the input's size; a restarted query keeps the count stored in its checkpoint.
    """
    spark = SparkSession.getActiveSession()
    settings = dict(STATE_ON_DISK)
    if input_path:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions(spark, input_path))
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_all_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Union of every written batch (append-style results)."""
    ids = written_batches(spark, out)
    if not ids:
        return _empty(spark, schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.schema(schema + ", batch_id int").parquet(out).select(*cols)


def read_latest_batch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows of the last written batch (complete-mode results)."""
    ids = written_batches(spark, out)
    if not ids:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(batch_folder(out, ids[-1]))


def read_latest_per_key(spark: SparkSession, out: str, schema: str, keys: Sequence[str],
                        before: int | None = None) -> DataFrame:
    """For each key, its row from the latest batch (``before`` the given one) that updated it (update-mode results)."""
    ids = written_batches(spark, out)
    if not ids:
        return _empty(spark, schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    df = spark.read.schema(schema + ", batch_id int").parquet(out)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*cols)
