"""Each corpus operator applied to its whole table in a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm import bpe, chat, contamination, idfiles, infill, jaccard, language, lines, minhash, quality, repeats, topk
from tickerframe.session import new_work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 words that repeat anywhere are gone."""
    kept = repeats.remove_repeated_passages(table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, once from the view of each participant."""
    return chat.rotate_perspectives(table(spark, folder, "conversations"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids under the lower-casing vocabulary and of their decoded form."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.encode_texts(table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids in document order and check them by reading the files back."""
    path = new_work_folder(spark, "token-ids")
    idfiles.write_token_files(table(spark, folder, "documents"), path)
    return idfiles.read_token_files(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return topk.top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its text, its source (the host) and the source's part in its language (the path)."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality_model(documents, table(spark, folder, "labels"))
    return quality.score_quality(documents, model, F.col("source"), F.concat_ws("/", "source", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents; the rest is held out."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_language_model(documents, ~held_out)
    found = language.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, up to small changes, and which."""
    return contamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one up to a twentieth of their bytes."""
    return lines.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return jaccard.link_similar_documents(table(spark, folder, "documents"), percent=90, shingle_words=3)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to four fifths, and the one of each to keep."""
    return minhash.group_near_copies(table(spark, folder, "documents"), percent=80, shingle_words=4)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for infilling at line ends, with digests of the result and of the text restored from it."""
    made = infill.fill_in_middle(table(spark, folder, "documents"), rate=100, spm_rate=50, seed=7)
    return infill.restore_texts(made).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256")
    )
