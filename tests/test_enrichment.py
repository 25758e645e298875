"""Tests for model-based enrichment. All notes and model responses are synthetic."""

import json
from collections import Counter
from dataclasses import replace

from pyspark.sql.functions import struct

from clubflow.operators.enrichment import ResponseCache, InferenceModel, TextModel
from clubflow.plans import model_columns
from clubflow.transport import Response, RetryPolicy
from tests.helpers import CallLog, bag, make_df, read_input_rows, write_tables


def test_prompts_are_deduplicated_and_cached_and_failed_rows_are_kept(spark, tmp_path):
    calls = CallLog(tmp_path / "calls")

    def fake_service(request):
        prompt = json.loads(request.body)["contents"][0]["parts"][0]["text"]
        calls.add(prompt)
        candidates = [
            {"content": {"parts": [{"text": text}]}}
            for text in (prompt.upper(), "second")
        ]
        return Response(
            500 if "bad" in prompt else 200,
            json.dumps({"candidates": candidates}).encode(),
        )

    contacts = [
        {"account_id": n, "notes": notes}
        for n, notes in enumerate(["ok", "ok", "bad", "bad", "", None])
    ]
    data_dir = write_tables(tmp_path / "data", fan_contacts=contacts)
    cache = ResponseCache(
        TextModel(fake_service, "small"), str(tmp_path / "answers"), RetryPolicy(5, 0)
    )
    for _ in range(2):
        result_df = model_columns.generate_text_column(spark, data_dir, answers=cache)
        expected = [
            ("Summarise: ok", "SUMMARISE: OK", None),
            ("Summarise: bad", None, "ConnectionError: status 500"),
        ]
        assert bag(result_df.drop("account_id")) == bag(
            [*expected, (None, None, None)] * 2
        )
        assert Counter(calls.entries()) == {"Summarise: ok": 1, "Summarise: bad": 5}
    retried_df = model_columns.generate_text_column(
        spark, data_dir, answers=replace(cache, client=str.lower, retry_failed=True)
    )
    assert bag(retried_df.select("answer", "error")) == bag(
        [("SUMMARISE: OK", None), ("summarise: bad", None), (None, None)] * 2
    )


def test_response_not_matching_schema_is_reported_as_error(spark, tmp_path):
    def fake_service(request):
        return Response(
            200,
            (
                b'[{"score": 0.5}]'
                if json.loads(request.body) == {"inputs": None}
                else b"<html>"
            ),
        )

    cache = ResponseCache(
        InferenceModel(fake_service, "rater"), str(tmp_path / "answers")
    )
    df = make_df(spark, "inputs string", [(None,), ("x",)])
    scored_df = cache.with_inference(
        df, struct("inputs"), "array<struct<score: double>>"
    )
    assert bag(scored_df.select("inputs", "answer.score", "error")) == bag(
        [(None, [0.5], None), ("x", None, "unexpected answer: <html>")]
    )


def test_model_responses_are_joined_to_matching_contacts(spark, any_data_dir):
    contacts = read_input_rows(any_data_dir, "fan_contacts")
    prompts = {
        c["account_id"]: f"Summarise: {c['notes']}" if c["notes"] else None
        for c in contacts
    }
    assert bag(model_columns.generate_text_column(spark, any_data_dir)) == bag(
        (account_id, prompt, prompt and model_columns.offline_summary(prompt), None)
        for account_id, prompt in prompts.items()
    )
    payloads = [
        json.dumps({"inputs": {"lifetime_spend": float(c["lifetime_spend"] or 0)}})
        for c in contacts
    ]
    predictions = [
        json.loads(model_columns.offline_segment(payload)) for payload in payloads
    ]
    scored_df = model_columns.model_inference_column(spark, any_data_dir).select(
        "account_id", "label", "score", "error"
    )
    assert bag(scored_df) == bag(
        (c["account_id"], *prediction.values(), None)
        for c, prediction in zip(contacts, predictions)
    )
