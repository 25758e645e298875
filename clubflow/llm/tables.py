"""Schemas and readers for the corpus input tables, and a join helper that avoids shuffling text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, spark_partition_id

from clubflow.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from clubflow.sources.tables import table_path
from clubflow.storage import materialize_with_metrics

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few row groups to use all cores.

    Processing text costs far more than shuffling it, and only tables with few input splits are shuffled.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < n_cores
        and docs.select(spark_partition_id()).distinct().count() < n_cores
    ):
        return docs.repartition(n_cores, "doc_id")
    return docs


def join_side(df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize and count a narrow DataFrame in preparation for joining it to a text table.

    It is broadcast if small enough, which avoids shuffling the texts. Otherwise Spark uses a regular
    join, with the same result.
    """
    materialized, metrics = materialize_with_metrics(df, n_rows=count("*"))
    return broadcast_if_small(materialized, metrics["n_rows"], max_broadcast_rows)
