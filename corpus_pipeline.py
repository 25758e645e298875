"""From raw documents to token ids that are ready for training.

Each stage takes the previous stage's output and the directory of input tables. Cheap filters run first
to reduce the number of rows reaching the joins. Every stage except the last preserves its input schema.
Null, empty and very short documents are dropped in the first stage. Rows with a null or duplicate id
are evaluated on their own text, like any other row. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from clubflow.llm.decontamination import drop_contaminated
from clubflow.llm.near_duplicates import drop_near_duplicates
from clubflow.llm.quality import drop_low_quality
from clubflow.llm.tables import read_corpus_table, read_documents
from clubflow.llm.tokenization import Tokenizer
from clubflow.llm.toxicity import drop_toxic, fit_toxicity
from clubflow.session import build_session
from clubflow.storage import (
    materialize,
    qualify_path,
    removing_intermediate_results,
    write_once,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or mostly symbols or uppercase letters."""
    return drop_low_quality(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents.

    The model is trained on the labelled documents in `sf_dir`, including those dropped by earlier stages.
    """
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `token_ids` and `n_tokens`."""
    return (
        Tokenizer(spark)
        .encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("bigint"))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Given a `work_dir` on shared storage, stage outputs are checkpointed there and each stage's scratch
    tables are deleted when it finishes. A rerun with the same `work_dir` resumes after the last completed
    stage, so use a different directory for different input.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        if work_dir is None:
            docs = materialize(run_stage())
        else:
            with removing_intermediate_results():
                docs = write_once(
                    spark, f"{qualify_path(spark, work_dir)}/{name}", run_stage
                )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work-dir",
        help="keeps the finished stages, so that a run that stopped can go on",
    )
    args = parser.parse_args()
    with removing_intermediate_results():
        run(build_session(), args.data_dir, work_dir=args.work_dir).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
