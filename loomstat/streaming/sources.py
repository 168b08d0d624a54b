"""A streaming source over stored tables that tracks its position by a growing key, and connectors to live services.

``ordered_table`` streams a Parquet table as it lies in its folder or bucket, in the order of a key column that grows
with arrival: a line id, or the time of arrival.  Its offset is the last key delivered, so a restarted query goes on
after the last committed batch.  Given ``steps``, each trigger goes on to the next of these keys and not further.
Each batch is read in parts of whole row groups, of which only those are opened whose footer statistics meet the
batch's range of keys, one record batch at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from loomstat.session import local_path

PART_BYTES = 64 << 20
START = -(1 << 63)  # before every key; rows without a key come with the first batch


def opened(path: str) -> ds.Dataset:
    """A Parquet table in a local folder or an object store (``s3a://``, ``gs://``, ``abfs://``, ``hdfs://``)."""
    if "://" not in (path := local_path(path)):
        return ds.dataset(path, format="parquet")
    store, inside = FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
    return ds.dataset(inside, filesystem=store, format="parquet")


def key_number(value: object, kind: pa.DataType) -> int:
    """A key as a whole number; times count in microseconds."""
    scalar = pa.scalar(value, kind)
    return (scalar.cast(pa.timestamp("us", kind.tz)) if pa.types.is_timestamp(kind) else scalar).cast(pa.int64()).as_py()


class RowGroups(InputPartition):
    """Row groups of one file, of which the keys above ``low``, up to ``high``, are wanted."""

    def __init__(self, file: str, groups: list[int], low: int, high: int):
        self.file, self.groups, self.low, self.high = file, groups, low, high


class OrderedTableReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path, self.key, self.columns = options["path"], options["key"], options["columns"].split("\n")
        self.steps = [int(step) for step in options.get("steps", "").split()]
        self.position = int(options.get("after", START))

    def initialOffset(self) -> dict:
        return {"key": START}

    def latestOffset(self) -> dict:
        if self.steps:
            self.position = next((step for step in self.steps if step > self.position), self.position)
            return {"key": self.position}
        table, last = opened(self.path), START
        kind = table.schema.field(self.key).type
        for fragment in table.get_fragments():
            for group in fragment.row_groups:
                known = (group.statistics or {}).get(self.key)
                if known is None:
                    known = pc.min_max(fragment.subset(row_group_ids=[group.id]).to_table(columns=[self.key])[self.key]).as_py()
                if known["max"] is not None:
                    last = max(last, key_number(known["max"], kind))
        return {"key": last}

    def partitions(self, start: dict, end: dict) -> list[RowGroups]:
        low, high, parts = start["key"], end["key"], []
        if high <= low:
            return []
        table = opened(self.path)
        kind = table.schema.field(self.key).type
        for fragment in table.get_fragments():
            size = 0
            for group in fragment.row_groups:
                known = (group.statistics or {}).get(self.key) or {"min": None, "max": None}
                if None not in (known["min"], known["max"]) and low > START and (
                        key_number(known["max"], kind) <= low or key_number(known["min"], kind) > high):
                    continue
                if not size or size + group.total_byte_size > PART_BYTES:
                    parts.append(RowGroups(fragment.path, [], low, high))
                    size = 0
                parts[-1].groups.append(group.id)
                size += group.total_byte_size
        return parts

    def read(self, part: RowGroups) -> Iterator[pa.RecordBatch]:
        table, key = opened(self.path), ds.field(self.key)
        kind = table.schema.field(self.key).type

        def bound(number: int) -> pa.Scalar:
            unit = pa.timestamp("us", kind.tz) if pa.types.is_timestamp(kind) else pa.int64()
            return pa.scalar(number, pa.int64()).cast(unit)

        wanted = key <= bound(part.high)
        wanted = wanted | key.is_null() if part.low == START else wanted & (key > bound(part.low))
        fragment = table.format.make_fragment(part.file, filesystem=table.filesystem, row_groups=part.groups)
        batches = fragment.scanner(schema=table.schema, columns=self.columns, filter=wanted, batch_size=1 << 14,
                                   batch_readahead=2).to_batches()
        return (batch for batch in batches if batch.num_rows)


class OrderedTableSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "ordered_table"

    def schema(self) -> str:
        return self.options["schema"]

    def streamReader(self, schema) -> OrderedTableReader:
        return OrderedTableReader(self.options)


def delivered(spark: SparkSession, checkpoint: str) -> int:
    """The last key that a query with this checkpoint has planned to read; it finishes that batch by itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/offsets")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return START
    batches = spark.read.text(f"{checkpoint}/offsets", wholetext=True).select("value", "_metadata.file_name").collect()
    last = max(batches, key=lambda batch: int(batch.file_name))
    return json.loads(last.value.strip().splitlines()[-1])["key"]


def ordered_table_stream(spark: SparkSession, path: str, key: str, columns: list[str] | None = None,
                         steps: Sequence[int] = (), after: int = START) -> DataFrame:
    """Stream ``columns`` (or all) of the Parquet table at ``path`` in order of ``key``.

    ``key`` is a column of whole numbers or times; times count in microseconds since 1970.  With ``steps``, rising
    keys, each trigger ends at the next one; a query that restarts then needs to be told what it has ``delivered``.
    """
    spark.dataSource.register(OrderedTableSource)
    table = spark.read.parquet(path)
    kept = table.select(*(columns or table.columns)).schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    reader = spark.readStream.format("ordered_table").options(path=path, key=key, schema=schema, columns="\n".join(kept.names))
    return (reader.options(steps=" ".join(map(str, steps)), after=str(after)) if steps else reader).load()


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to a live Kafka topic (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (not replayable; for interactive use only)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
