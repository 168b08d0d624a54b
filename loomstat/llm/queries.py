"""Jobs over whole tables, each a thin use of one operator of this package.

Every function takes the session and the folder that holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import quality
from loomstat.llm.licenses import scan_licenses
from loomstat.llm.mixing import mix_sources
from loomstat.llm.neighbours import nearest_neighbours
from loomstat.llm.packing import pack_examples
from loomstat.llm.secrets import KINDS, scan_secrets
from loomstat.llm.sharding import shard_documents
from loomstat.llm.simhash import simhash_components
from loomstat.llm.token_counts import count_tokens, tokenizer_file
from loomstat.llm.whitening import whiten
from loomstat.sources.tables import table_path

CONTEXT_TOKENS = 4096
LEAST_QUALITY = 0.3

# The mix: sources by domain, and how much domains and languages weigh among their siblings.
DOMAINS = {"web": range(0, 10), "forums": range(10, 15), "reference": range(15, 20)}
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {("web",): 5.0, ("forums",): 2.0, ("reference",): 3.0, ("web", "en"): 3.0, ("reference", "en"): 2.0}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_components(table(spark, folder, "documents"), shingle_words=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2048 tokens."""
    pieces = pack_examples(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), max_tokens=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def with_domain(documents: DataFrame) -> DataFrame:
    return documents.withColumn("domain", F.coalesce(*(
        F.when(F.col("source").isin([f"src{n}" for n in numbers]), name) for name, numbers in DOMAINS.items()), F.lit("other")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mix by domain, language and source uses, and in which epochs."""
    documents = with_domain(table(spark, folder, "documents"))
    return mix_sources(documents, MIX_LEVELS, MIX_WEIGHTS, most_epochs=4).select(
        "doc_id", "domain", "lang", "source", "epoch")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return scan_licenses(table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in 16 shuffled shards whose row counts differ by one at most."""
    return shard_documents(table(spark, folder, "documents"), shards=16).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by known form, and all spans."""
    found = scan_secrets(table(spark, folder, "documents"))
    known = KINDS[:3]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*known))
    return found.select("doc_id", *map(count, known), F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of at most as many documents as a quality model is fitted on."""
    chosen = labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "quality").limit(quality.SAMPLE_DOCUMENTS)
    return documents.join(F.broadcast(chosen), "doc_id").select("text", "quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that has seen no label of the held-out fifth."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(labelled_sample(documents, table(spark, folder, "labels").where(~held_out)))
    return quality.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its table's four leading components, each scaled to unit variance."""
    rows = whiten(table(spark, folder, "embeddings"), components=4)
    return rows.withColumn("deviation", F.expr("try_cast(deviation as long)"))
