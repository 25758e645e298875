import os
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from clubflow.llm import queries, queries_sql
from clubflow.llm.tables import SCHEMAS
from clubflow.llm.tokenization import DEFAULT_TOKENIZER_FILE
from clubflow.storage import materialize
from tests.helpers import make_arrow_table, bag, read_input_rows, run_sql, values
from tests.llm.texts import replace_random_words, documents, generate_text, records


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_report, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.contamination_report, queries_sql.BENCHMARK_HITS),
        (queries.quality_report, queries_sql.BASE_QUALITY_MEASURES),
        (queries.archive_round_trip, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["near_duplicates", "contamination", "quality", "archives"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    assert bag(query(spark, data_dir).select(expected.column_names)) == bag(expected)


def test_token_digests_and_totals_match_reference_tokenizer(
    spark, small_data_dir, library
):
    expected = []
    for row in read_input_rows(small_data_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert bag(queries.token_round_trip(spark, small_data_dir)) == bag(expected)
    histogram = queries.token_length_report(spark, small_data_dir)
    totals = histogram.select("total_docs", "total_tokens").distinct()
    assert bag(totals) == bag([(len(expected), sum(row[1] for row in expected))])


def test_language_model_beats_count_baseline_on_holdout_set(spark, data_dir):
    rows = records(queries.language_model_report(spark, data_dir))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 7 == 2) for row in rows
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_toxicity_model_beats_majority_baseline_on_holdout_set(spark, sample_tables):
    # The smaller samples hold out only a handful of toxic documents.
    data_dir = f"{sample_tables}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
    }
    rows = records(queries.toxicity_report(spark, data_dir))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows
    )
    holdout = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        sum(label != predicted for label, predicted in holdout)
        < sum(label for label, _ in holdout) / 5
    )


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path, library):
    # "grumbly" is a synthetic toxic term.
    texts = {
        doc_id: generate_text(doc_id, 80, 300) + " grumbly" * (doc_id % 4 == 0)
        for doc_id in range(80)
    }
    benchmark_text = generate_text(999, 15)
    texts |= {
        100: None,
        101: "too short",
        102: "again and " * 30,
        103: texts[1],
        104: replace_random_words(texts[2], 0, 1),
    }
    texts |= {105: f"{generate_text(105, 80, 300)} {benchmark_text}"}
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(60)]
    data_dir = write_corpus(
        tmp_path,
        documents=list(texts.items()),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs, remaining_ids = documents(spark, texts.items(), "kept", "score"), set(texts)
    dropped_ids_by_stage = [{100, 101, 102}, set(range(0, 80, 4)), {103, 104}, {105}]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.columns == ["doc_id", "text", "kept", "score"]
        assert values(docs, "doc_id") == sorted(remaining_ids)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    decoded = {
        row["doc_id"]: library.decode(row["token_ids"]) for row in records(encoded)
    }
    assert decoded == {doc_id: texts[doc_id] for doc_id in remaining_ids}


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
