"""Each operator applied to a folder of tables, with production settings.

The functions take a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and the other tables, and return the operator's full result
without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import find_passages
from crashlens.llm.line_dedup import dedup_lines
from crashlens.llm.near_texts import link_texts
from crashlens.llm.near_vectors import near_vectors
from crashlens.llm.middle_filling import fill_in_middle, restore_texts
from crashlens.llm.quality import fit_quality, select_documents
from crashlens.llm.source_mix import count_sizes, plan_mix, size_class, with_copies
from crashlens.llm.staging import new_path, staged
from crashlens.llm.target_sampling import draw_like_target
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.token_files import ids_crc32, read_tokens, write_tokens
from crashlens.llm.toxicity import fit_toxicity, score_toxicity

CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its number of shingles and the smallest id of its near-duplicates."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return link_texts(docs).select("doc_id", "n_shingles", "component_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector its links within its label and the smallest id they lead to."""
    return near_vectors(_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None,
                          limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds a context of ``limit``.

    The tokeniser is ``model_path``, by default the 32k piece vocabulary in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), model_path)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words that a mix of the sources to target weights takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", size_class(F.col("text")).alias("class"), "text")
    sized = staged(count_sizes(docs), "sizes")
    return with_copies(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target",
                                                      (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item, with the item."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "n_equal", "start")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with repeated runs of lines removed."""
    return dedup_lines(_table(spark, folder, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is left out of training: about a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability that it is toxic; a fifth of the labels is held out."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are likely of good quality, with their grades."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    return select_documents(docs, model).select("doc_id", "expected_grade", "tail_probability")


def packed_token_ids(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Per document the place, number and checksum of its token ids, read from packed files.

    The ids of all documents are first written to a new folder below
    ``spark.checkpoint.dir``.  The tokeniser is ``tokenizer_path``, by default
    the 49k word vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as fh:
        tokenizer = fh.read()
    path = new_path(spark, "token-ids")
    write_tokens(_table(spark, folder, "documents").select("doc_id", "text"), path, tokenizer, end_id)
    return read_tokens(spark, path, ids_crc32).withColumnRenamed("digest", "ids_crc32")


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the form and hashes of its text rearranged for filling in the middle."""
    filled = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    both = restore_texts(filled.withColumn("output_sha256", F.sha2("text", 256)))
    return both.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("text", 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its likeness to the benchmark, and its rank in a draw of a quarter of all."""
    drawn = draw_like_target(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
