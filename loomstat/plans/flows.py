"""Page-flow names folded into one string with a seed per bucket and one at the merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators.aggregates import fold_concat, positional_bucket
from loomstat.operators.positional import row_index
from loomstat.sources.tables import read_table

FOLD_BUCKETS = 2
FOLD_SEED = "x"


def fold_names(flows: DataFrame, buckets: int = FOLD_BUCKETS, seed: str = FOLD_SEED) -> DataFrame:
    """Bucket i holds positions floor(i*n/b) .. floor((i+1)*n/b)-1 of the flow_id order."""
    n = flows.count()
    if n == 0:
        return flows.sparkSession.createDataFrame([(seed,)], "folded string")
    indexed = row_index(flows.select("flow_id", "flow_name"), [F.col("flow_id")], "pos")
    bucketed = indexed.withColumn("bucket", positional_bucket(F.col("pos"), F.lit(n), buckets))
    return fold_concat(bucketed, "flow_name", "pos", "bucket", seed)


def page_flow_fold(spark: SparkSession, folder: str) -> DataFrame:
    return fold_names(read_table(spark, folder, "page_flows"))
