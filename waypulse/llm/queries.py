"""Corpus preparation jobs over the stored tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.llm.decontaminate import benchmark_leaks
from waypulse.llm.html_text import extract_text
from waypulse.llm.jaccard_join import JoinSettings, similar_groups
from waypulse.llm.licenses import known_licenses, scan_licenses
from waypulse.llm.near_dedup import MinHashSettings, near_duplicates
from waypulse.llm.packing import pack_documents
from waypulse.llm.pii import pseudonymise
from waypulse.llm.scratch import Scratch
from waypulse.llm.sharding import assign_shards
from waypulse.llm.toxicity import score_toxicity
from waypulse.llm.warc import describe_records, read_archive, write_archive
from waypulse.llm.whitening import whiten

SHARDS = 8
#: Session setting with the secret key of the pseudonyms.
PSEUDONYM_KEY = "spark.waypulse.pseudonym.key"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The key that the session names, or else a random one that holds for this session only."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the matching runs of words."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 1024."""
    return pack_documents(table(spark, tables_dir, "documents"), vocabulary())


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups by the documents' word pairs."""
    return near_duplicates(table(spark, tables_dir, "documents"), MinHashSettings(shingle_words=2))


def score_corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archive."""
    archive = write_archive(table(spark, tables_dir, "pages"), Scratch(spark, "warc"))
    return describe_records(read_archive(spark, archive))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables_dir, "pages"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licence texts and notices in the documents."""
    return scan_licenses(table(spark, tables_dir, "documents"), known_licenses(spark))


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts.

    ``size`` is the text's length in bytes plus one; ``grown_shard`` is null, as
    the place in a larger ring depends on the other documents too.
    """
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pseudonymise_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal numbers, dates and addresses."""
    return pseudonymise(table(spark, tables_dir, "documents"), pseudonym_key(spark))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in whitened coordinates, over the 32 leading components."""
    return whiten(table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return similar_groups(table(spark, tables_dir, "documents"), JoinSettings(shingle_words=3, similarity_pct=90))
