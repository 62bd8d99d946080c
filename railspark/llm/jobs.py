"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each takes a session and the folder that holds ``documents``, ``benchmark`` and ``pages``
(one ``<name>.parquet`` each), works on the whole table and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm.decontamination import leaked_items
from railspark.llm.fill_in_middle import fill_in_middle, restored
from railspark.llm.fingerprints import fingerprint_documents
from railspark.llm.language import identify_languages
from railspark.llm.near_duplicates import near_duplicates
from railspark.llm.packing import pack_documents
from railspark.llm.page_text import main_text
from railspark.llm.personal_data import personal_data
from railspark.llm.repeated_text import remove_repeats
from railspark.llm.secret_scan import scan_secrets
from railspark.llm.sharding import assign_shards
from railspark.llm.token_files import read_token_files, write_token_files
from railspark.session import table, work_path


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, IPs, cards and phone numbers in every document, to mask or drop them."""
    return personal_data(table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, so that they stay out of training."""
    return leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that stores each document."""
    return assign_shards(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that say almost the same, with the one to keep."""
    return near_duplicates(table(spark, data_dir, "documents"))


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys that documents give away."""
    return scan_secrets(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short fingerprint per document, and how well it tells an edit from another text."""
    return fingerprint_documents(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 1024."""
    return pack_documents(table(spark, data_dir, "documents"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a quarter held out to measure accuracy."""
    return identify_languages(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left without it."""
    return remove_repeats(table(spark, data_dir, "documents"))


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to compact files; return what reading them back gives.

    ``start`` and ``n_tokens`` say where a document lies in the stream of all ids, and
    ``ids_crc32`` is a checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    path = work_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, as digests of it and of the text restored from it."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
