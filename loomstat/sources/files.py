"""Text outputs: Spark text sinks and a per-partition callback writer.

The callback writer opens one file per partition through ``pyarrow.fs``, so the target can be
a local, HDFS or object-store URI reachable from the executors.  Each attempt writes a hidden
temporary file and then moves it to the partition's fixed name, so a retried or speculative
attempt replaces the file instead of adding a second copy of the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.session import local_path


def write_partition_lines(df: DataFrame, out: str, column: str = "text") -> None:
    """Hand every partition to a callback that writes its rows as lines of one file."""
    from pyspark import TaskContext

    target = out if "://" in out else "file://" + local_path(out)

    def write(rows):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(target)
        ctx = TaskContext.get()
        final = f"{base}/part-{ctx.partitionId():05d}.txt"
        temp = f"{base}/.part-{ctx.partitionId():05d}-{ctx.attemptNumber()}-{uuid.uuid4().hex[:8]}.tmp"
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(temp) as fh:
            for row in rows:
                value = row[column]
                fh.write(("" if value is None else value).encode("utf-8") + b"\n")
        fs.move(temp, final)

    df.select(column).foreachPartition(write)


def write_text_lines(df: DataFrame, out: str, line: F.Column) -> None:
    """Write one text line per row into a new folder; fails if the folder exists."""
    df.select(line.alias("value")).write.mode("errorifexists").text(out)
