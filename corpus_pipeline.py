"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the one before it kept, and the data
folder. ``run`` writes every stage's result to the shared work folder and reads it again,
so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm.decontamination import with_leaks
from railspark.llm.language import UNKNOWN, language_profiles, with_language
from railspark.llm.near_duplicates import without_near_duplicates
from railspark.llm.packing import pack_documents
from railspark.llm.secret_scan import without_secrets
from railspark.session import materialize, table


def _aside(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as one, so that names which a stage adds cannot clash with them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in columns])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Drop documents without a text in any wanted language.

    Languages are learned from the documents that have a ``lang``, and all learned ones are
    wanted by default. Where none has one, every text with a letter stays. Null and empty
    texts go; repeated rows and further columns stay as they are.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(_aside(docs), profiles)
    wanted = F.col("lang_pred") != UNKNOWN if languages is None else F.col("lang_pred").isin(*languages)
    return _back(found.where(wanted), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 percent or more.

    The smallest ``doc_id`` stays, with all its columns. Texts without words, null ones too, are no
    copies of each other, but of several such rows under one ``doc_id`` one stays.
    """
    return without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also a reworded one.

    Null and empty texts contain none and stay, as do repeated rows and further columns.
    """
    found = with_leaks(_aside(docs), table(spark, data_dir, "benchmark"))
    return _back(found.where(F.size("leaks") == 0), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out passwords, tokens and keys; every row stays, also null and empty texts.

    ``n_chars``, if there, is counted anew; further columns stay as they are.
    """
    hidden = without_secrets(docs)
    if "n_chars" not in docs.columns:
        return hidden
    kind = docs.schema["n_chars"].dataType
    return hidden.withColumn("n_chars", F.length("text").cast(kind))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens.

    A null or empty text is its end token alone. Only ``doc_id`` is carried on.
    """
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
