"""Ready-made jobs over a folder of tables: documents, pages, labels, benchmark and embeddings.

Each takes a session and the folder, and returns a table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.decontamination import benchmark_leaks
from cadence.llm.fingerprints import near_fingerprints
from cadence.llm.hard_negatives import hard_negatives
from cadence.llm.language_model import score_texts
from cadence.llm.mixing import mix_sources
from cadence.llm.page_text import extract_text
from cadence.llm.pseudonyms import pseudonymise
from cadence.llm.quality_rules import judge_quality, learn_quality
from cadence.llm.sharding import shard_corpus
from cadence.llm.shingle_join import shingle_groups
from cadence.llm.token_files import token_index, write_token_files
from cadence.llm.web_archive import read_archive, write_archive
from cadence.llm.whitening import whiten
from cadence.session import work_dir

#: Whoever has the key can link pseudonyms to known values.  Without one, each run takes a random key.
KEY_VARIABLE = "CADENCE_PSEUDONYM_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(_table(spark, folder, "documents"), os.environ.get(KEY_VARIABLE) or secrets.token_hex(32))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is worth training on, as learnt from ``labels``."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs, learn_quality(docs, _table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return shingle_groups(_table(spark, folder, "documents"))


def visible_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mix_sources(_table(spark, folder, "documents")).drop("copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as found in WARC files written from the table."""
    return read_archive(write_archive(_table(spark, folder, "pages"), work_dir(spark, "archive")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat an item of ``benchmark``."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in files written from the table, and their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_index(spark, write_token_files(_table(spark, folder, "documents"), work_dir(spark, "tokens"), tokenizer))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under an n-gram model of nine tenths of them."""
    trained = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_texts(_table(spark, folder, "documents"), trained)


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in 24 shards of even size."""
    return shard_corpus(_table(spark, folder, "documents"), 24)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whiten(_table(spark, folder, "embeddings"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has been given a wrong label to learn from."""
    rows = _table(spark, folder, "embeddings")
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", wrong), F.col("vec_id") % 100 == 0)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    return near_fingerprints(_table(spark, folder, "documents"))
