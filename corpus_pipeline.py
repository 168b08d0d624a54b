"""Prepares a text corpus for training: bad documents go, one of each group of near-copies stays, secrets
are blanked, sources are brought to their target weights, and the rest is packed into sequences.

``run`` reads the ``documents`` table of a folder; each stage's result is written to the session's
shared storage and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import quality
from loomstat.llm.mixing import mix_sources
from loomstat.llm.packing import pack_examples
from loomstat.llm.queries import LEAST_QUALITY, MIX_LEVELS, MIX_WEIGHTS, labelled_sample, table, with_domain
from loomstat.llm.secrets import redact_secrets
from loomstat.llm.simhash import simhash_components
from loomstat.llm.token_counts import tokenizer_file
from loomstat.session import run_dir

MIX_SIZE, MOST_EPOCHS = 1.25, 4


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject; empty ones are judged like any other."""
    model = quality.train(labelled_sample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))
    return quality.score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, the document with the smallest id. Documents without an id stay."""
    groups = simhash_components(docs, shingle_words=4)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secret values replaced; n_chars follows the new text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of domains, languages and sources below their target weight in further epochs."""
    return mix_sources(with_domain(docs), MIX_LEVELS, MIX_WEIGHTS, budget=MIX_SIZE, most_epochs=MOST_EPOCHS,
                       least_epochs=1).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack_examples(docs, tokenizer_file("word_bpe_49k.json"), max_tokens=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("secrets", blank_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
