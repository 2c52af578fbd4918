"""Jobs over a folder of tables, each `(spark, tables_dir) -> DataFrame`.

They apply the operators of this package with production settings to whole
tables and reduce the results to the columns that reports and checks need.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import katz, language, licences, long_matches, mixing, near_texts, near_vectors, neighbours, packing, passages, token_counts, vector_codes
from marquee.runtime import broadcast_if_small
from marquee.sources.exports import read_table


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, with sources
    weighing 1, 2, 3 in turn and repeated three times at most."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weights=(1, 2, 3), max_epochs=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled documents; the rest is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 512."""
    return token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), token_counts.tokenizer_file("byte_bpe_50k.json"), limit=512
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048, with a checksum
    of each piece's token ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, token_counts.tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def similar_vector_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of all vectors that share a label and are nearly parallel."""
    return near_vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all vectors to every hundredth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_texts.near_duplicate_texts(read_table(spark, tables_dir, "documents"), threshold=0.8)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return passages.near_duplicate_passages(read_table(spark, tables_dir, "documents"), words=50, threshold=0.8)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur
    more than once in the collection."""
    return long_matches.digest(long_matches.remove_repeats(read_table(spark, tables_dir, "documents"), length=200))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document under a model learned from six
    sevenths of them; the rest is marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = katz.fit_katz(read_table(spark, tables_dir, "documents"), learn=~held_out, order=3)
    return katz.score_texts(model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of eight parts for every vector, with the error of each label and a
    checksum of the codebooks."""
    codes, codebooks = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.find_licences(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
