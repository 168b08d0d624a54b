"""Word counts over text lines.

Tokenizing is a built-in split inside one code-generated stage; counts are partial-aggregated
per task, so a word holding a large share of all tokens crosses the shuffle once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import space_tokens, word_tokens
from loomstat.session import run_dir
from loomstat.sources.files import write_text_lines
from loomstat.sources.tables import read_table


def count_tokens(df: DataFrame, tokens: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each token (within each combination of ``keys``)."""
    return (df.select(*keys, F.explode(tokens).alias("word")).groupBy(*keys, "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of ASCII letters, digits and underscore over all lines, case-sensitive."""
    return count_tokens(read_table(spark, folder, "text_lines"), word_tokens(F.col("value")))


def save_word_counts(counts: DataFrame, out: str) -> None:
    """Write ``(word,count)`` lines into a new folder; fails without writing if it exists."""
    write_text_lines(counts, out, F.concat(F.lit("("), F.col("word"), F.lit(","),
                                           F.col("count").cast("string"), F.lit(")")))


def word_count_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Space-separated token counts, saved as text files and returned as a table."""
    counts = count_tokens(read_table(spark, folder, "text_lines"), space_tokens(F.col("value")))
    save_word_counts(counts, run_dir(spark, "word_counts"))
    return counts
