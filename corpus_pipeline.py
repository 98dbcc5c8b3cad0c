"""Turns a table of raw documents into a sharded training corpus.

``run`` applies the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of the other tables; what it
returns is written to the shared folder before the next stage reads it.
Every row counts by itself: ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.decontamination import benchmark_leaks
from cadence.llm.mixing import mix_sources
from cadence.llm.quality_rules import judge_quality, learn_quality
from cadence.llm.sharding import shard_corpus
from cadence.llm.shingle_join import shingle_groups
from cadence.llm.storage import stored


def _whole(docs: DataFrame, *keys) -> DataFrame:
    """Each document as ``row``, beside the columns that a stage needs, so that no names can clash."""
    return docs.select(F.struct(*docs.columns).alias("row"), *keys)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    trees = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(_whole(docs, "text"), trees, id_col="row").where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    keyed = stored(_whole(docs, F.monotonically_increasing_id().alias("at")), "keyed-documents")
    texts = keyed.select("at", "row.doc_id", "row.text")
    groups = shingle_groups(texts, id_col="at").select("at", "component_id").join(texts.select("at", "doc_id"), "at")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "at")).alias("first"))
    return keyed.join(first.select("first.at"), "at", "left_semi").select("row.*")


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    keyed = _whole(docs, "text", F.sha2("text", 256).alias("digest"))
    leaks = benchmark_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="digest")
    return keyed.join(leaks.select("digest"), "digest", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target weights."""
    # Rows with equal keys are taken equally often.
    keyed = _whole(docs, "text", "source", F.struct("doc_id", "source", F.sha2("text", 256).alias("digest")).alias("key"))
    copies = mix_sources(keyed, id_col="key").where("copies > 0").select("key", "copies").distinct()
    repeated = keyed.join(copies, "key").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of every document of the mix."""
    return shard_corpus(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shards of the corpus made from the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
