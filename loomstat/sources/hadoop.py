"""Hadoop file formats at the edge of the DataFrame world: SequenceFiles and wide-column rows.

There is no DataFrame reader for SequenceFiles, so key/value records go through the RDD API
here and nowhere else.  Wide-column rows (binary row key plus a list of cells) are scanned through
a Hadoop input format, that of files or of a live store, and decoded with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import utf8_text

TEXT = "org.apache.hadoop.io.Text"
INT = "org.apache.hadoop.io.IntWritable"
BYTES = "org.apache.hadoop.io.BytesWritable"


def save_key_values(df: DataFrame, key: str, value: str, out: str) -> int:
    """Write (string, int) pairs as a SequenceFile of Text / IntWritable.

    Rows with a NULL key or value are not written; their number is returned.
    """
    complete = F.col(key).isNotNull() & F.col(value).isNotNull()
    df.select(key, value).where(complete).rdd.map(tuple).saveAsSequenceFile(out)
    return df.where(~complete).count()


def load_key_values(spark: SparkSession, path: str) -> DataFrame:
    rdd = spark.sparkContext.sequenceFile(path, TEXT, INT)
    return spark.createDataFrame(rdd, "key string, value int")


def decode_cells(rows: DataFrame, rowkey: str = "rowkey", cells: str = "cells") -> DataFrame:
    """One text row per cell: row key, family, qualifier and value decoded as UTF-8."""
    return (rows.select(F.col(rowkey).alias("_rk"), F.explode(cells).alias("c"))
            .select(utf8_text(F.col("_rk")).alias("row_key"), utf8_text(F.col("c.family")).alias("family"),
                    utf8_text(F.col("c.qualifier")).alias("qualifier"), utf8_text(F.col("c.value")).alias("value"),
                    F.col("c.version").alias("version")))


CELLS = "array<struct<family:binary,qualifier:binary,value:binary,version:bigint>>"


def save_cells(rows: DataFrame, path: str, rowkey: str = "rowkey", cells: str = "cells") -> None:
    """Write wide-column rows as a SequenceFile: the row key's bytes, and the cells as JSON with bytes in base 64."""
    pairs = rows.select(rowkey, F.coalesce(F.to_json(cells), F.lit("[]"))).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat", BYTES, TEXT)


def scan_rows(spark: SparkSession, input_format: str, key_class: str, value_class: str, conf: dict[str, str],
              key_converter: str | None = None, value_converter: str | None = None) -> DataFrame:
    """Wide-column rows (rowkey, cells) through any Hadoop input format, which also cuts the scan into tasks.

    Its converters, or Spark's own for common types, must turn a key into bytes and a value into the JSON text that
    ``save_cells`` writes.
    """
    rows = spark.sparkContext.newAPIHadoopRDD(input_format, key_class, value_class, keyConverter=key_converter,
                                              valueConverter=value_converter, conf=conf)
    return spark.createDataFrame(rows, "rowkey binary, cells string").select(
        "rowkey", F.from_json("cells", CELLS).alias("cells"))


def scan_cell_files(spark: SparkSession, path: str) -> DataFrame:
    """Every cell of the rows that ``save_cells`` wrote, as text."""
    return decode_cells(scan_rows(spark, "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat", BYTES, TEXT,
                                  {"mapreduce.input.fileinputformat.inputdir": path}))


def read_hbase(spark: SparkSession, table: str, value_converter: str, key_converter: str | None = None,
               conf: dict[str, str] | None = None) -> DataFrame:
    """Scan an HBase table through its input format; needs the HBase client and the converters on the classpath."""
    return scan_rows(spark, "org.apache.hadoop.hbase.mapreduce.TableInputFormat",
                     "org.apache.hadoop.hbase.io.ImmutableBytesWritable", "org.apache.hadoop.hbase.client.Result",
                     {"hbase.mapreduce.inputtable": table, **(conf or {})}, key_converter, value_converter)
