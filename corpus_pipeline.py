"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept: documents without a
recognisable language go, one document of each group of near-duplicates stays,
passages that an earlier document has go, sources are mixed to target weights,
and the result is packed into sequences of 2,048 tokens. Every stage is written
to the shared folder and read again, so that a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import language, mixing, near_texts, packing, passages, token_counts
from marquee.runtime import scratch_path
from marquee.sources.exports import read_table


def _recount(docs: DataFrame) -> DataFrame:
    """`n_chars` after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose `doc_id` is not in `gone`."""
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text has a language; null texts and texts without letters go.

    Without any labelled document no language is known, and all texts with letters stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    unknown = language.identify_languages(docs, model).where(F.col("lang_pred") == language.UNKNOWN)
    return _without(docs, unknown)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    classes = near_texts.near_duplicate_texts(docs, threshold=0.8)
    return _without(docs, classes.where(~F.col("kept")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has."""
    return _recount(passages.without_passages(docs, passages.near_duplicate_passages(docs, words=50, threshold=0.8)))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return _recount(mixing.mixed_documents(docs, weights=(1, 2, 3), max_epochs=3))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All token pieces with their ids and places in sequences of 2,048 tokens.

    A document that the mix repeats has its pieces once for each copy."""
    pieces = packing.token_pieces(docs, token_counts.tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


STAGES = [
    ("language", with_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; returns the last one's table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
