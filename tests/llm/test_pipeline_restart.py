import pytest

import corpus_pipeline
from clubflow.storage import exists, materialize
from tests.helpers import values
from tests.llm.texts import documents


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, [(doc_id, "text") for doc_id in range(4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls, scratch_files = [], []
    conditions = iter(["assert_true(doc_id < 3, 'out of order') IS NULL", "doc_id < 3"])

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        scratch_df = materialize(docs)
        scratch_files.extend(scratch_df.inputFiles())
        return scratch_df.filter("doc_id > 0")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(next(conditions))

    def run_pipeline():
        return corpus_pipeline.run(spark, str(tmp_path), work_dir=f"{tmp_path}/work")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="out of order"):
        run_pipeline()
    assert scratch_files and not any(map(exists, scratch_files))
    assert (
        values(run_pipeline(), "doc_id") == values(run_pipeline(), "doc_id") == [1, 2]
    )
    assert calls == ["first", "second", "second"]
