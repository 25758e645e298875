"""Queries that run each operator on its full input table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from clubflow.llm.decontamination import contamination
from clubflow.llm.language_model import score_documents, train_language_model
from clubflow.llm.licenses import scan_licenses
from clubflow.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from clubflow.llm.quality import measure_quality
from clubflow.llm.tables import read_corpus_table, read_documents
from clubflow.llm.token_counts import length_histogram
from clubflow.llm.tokenization import Tokenizer
from clubflow.llm.toxicity import fit_toxicity, score_toxicity
from clubflow.llm.warc import build_capture_index, read_archives, write_archives
from clubflow.storage import new_staging_path


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a row is in `fold` of a deterministic split on `doc_id`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity of 0.85, and whether it is kept."""
    docs = read_documents(spark, data_dir)
    return near_duplicate_groups(docs, SimilarityConfig(similarity=0.85)).drop("n_rows")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark 10-grams, and summarize the matched items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return (
        Tokenizer(spark)
        .round_trip(read_documents(spark, data_dir))
        .select(
            "doc_id",
            size("token_ids").cast("bigint").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with the tokens retained at each context limit."""
    return length_histogram(Tokenizer(spark).count(read_documents(spark, data_dir)))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one fifth of the labels held out."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = _in_fold(0, 5)
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_quality(read_documents(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses whose notices appear in each document, as a sorted, comma-separated string."""
    detected_licenses = scan_licenses(read_documents(spark, data_dir))
    return detected_licenses.withColumn("licenses", array_join("licenses", ","))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one seventh of the data held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives to the staging directory, then read them back and index them."""
    files = write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_staging_path(spark)
    )
    return build_capture_index(read_archives(files))
