"""Enrich DataFrames with responses from a hosted model.

Model calls are billed and nondeterministic, so requests are deduplicated and each response is
persisted before use.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from clubflow.functions.json_text import to_json_with_nulls
from clubflow.journal import TaskJournal, read_journal, run_journaled
from clubflow.operators.joins import build_lookup_table
from clubflow.storage import qualify_path
from clubflow.transport import RateLimiter, RateLimit, Request, RetryPolicy, Transport

# Takes a request string and returns the model's response. Raises on failure.
ModelClient = Callable[[str], str]

_RESPONSE_SCHEMA = "_question_id binary, answer string, error string, attempts int"


def _hash_request(request: Column) -> Column:
    return unhex(sha2(request, 256))


def _join_responses(
    df: DataFrame, request: Column, responses_df: DataFrame
) -> DataFrame:
    keyed_df = df.withColumn("_question_id", _hash_request(request))
    return keyed_df.join(responses_df, "_question_id", "left").drop("_question_id")


def _post_json(transport: Transport, url: str, body: str) -> str:
    response = transport(
        Request("POST", url, {}, body, {"Content-Type": "application/json"})
    )
    if not response.ok:
        raise ConnectionError(response.error)
    return response.text


@dataclass(frozen=True)
class TextModel:
    """Language model client that returns the text of the first candidate for a prompt."""

    transport: Transport
    name: str

    def __call__(self, prompt: str) -> str:
        body = json.dumps({"contents": [{"parts": [{"text": prompt}]}]})
        response = json.loads(
            _post_json(self.transport, f"models/{self.name}:generateContent", body)
        )
        return response["candidates"][0]["content"]["parts"][0]["text"]


@dataclass(frozen=True)
class InferenceModel:
    """Model client that sends a JSON payload and returns the JSON response."""

    transport: Transport
    name: str

    def __call__(self, payload: str) -> str:
        return _post_json(self.transport, f"models/{self.name}", payload)


@dataclass(frozen=True)
class ResponseCache:
    """Cache of one model's responses, persisted in `folder`. Set `retry_failed` to retry cached failures."""

    client: ModelClient
    folder: str
    retry: RetryPolicy = RetryPolicy()
    quota: RateLimit | None = None
    retry_failed: bool = False

    def with_answers(self, df: DataFrame, request: Column) -> DataFrame:
        """Add `answer` and `error` columns. Both are null for a null request; otherwise exactly one is set."""
        return _join_responses(df, request, self._answers_to(df, request))

    def with_inference(
        self, df: DataFrame, payload: Column, response_schema: str
    ) -> DataFrame:
        """Send `payload` as JSON and add the parsed `answer`. A schema mismatch is reported in `error`."""
        request = to_json_with_nulls(payload)
        parsed = try_variant_get(try_parse_json("answer"), "$", response_schema)
        parse_error = when(
            parsed.isNull(), concat(lit("unexpected answer: "), "answer")
        )
        result_cols = {"answer": parsed, "error": coalesce("error", parse_error)}
        return _join_responses(
            df, request, self._answers_to(df, request).withColumns(result_cols)
        )

    def _answers_to(self, df: DataFrame, request: Column) -> DataFrame:
        """Call the model for cache misses, then return one result for every request in the cache."""
        spark = df.sparkSession
        folder = qualify_path(spark, self.folder)
        cached_df = read_journal(spark, folder, _RESPONSE_SCHEMA)
        if self.retry_failed:
            cached_df = cached_df.filter("error IS NULL")
        n_tasks = (
            self.quota.max_tasks
            if self.quota
            else spark.sparkContext.defaultParallelism
        )
        pending_df = (
            df.select(request.alias("question"))
            .filter("question IS NOT NULL")
            .distinct()
            .withColumn("_question_id", _hash_request(col("question")))
            .join(cached_df, "_question_id", "left_anti")
            .repartition(n_tasks, "_question_id")
        )
        run_journaled(pending_df, self._ask_all, folder, _RESPONSE_SCHEMA)
        # Nulls sort first, so a successful response (null error) takes precedence over a failure.
        best = F.min(struct("error", "answer"))
        results_df = build_lookup_table(
            read_journal(spark, folder, _RESPONSE_SCHEMA),
            ["_question_id"],
            outcome=best,
        )
        return results_df.select("_question_id", "outcome.answer", "outcome.error")

    def _ask_all(self, requests: Iterator[dict], journal: TaskJournal) -> int:
        rate_limiter = RateLimiter(self.quota)
        completed_ids = set(journal.earlier("_question_id"))
        n_sent = 0
        for row in requests:
            if (row["_question_id"],) not in completed_ids:
                journal.record(
                    [(row["_question_id"], *self._ask(row["question"], rate_limiter))]
                )
                n_sent += 1
        return n_sent

    def _ask(
        self, request: str, rate_limiter: RateLimiter
    ) -> tuple[str | None, str | None, int]:
        """Call the model with retries. Return the response or the last error, plus the attempt count."""
        for attempt in self.retry:
            rate_limiter.wait()
            try:
                if (response := self.client(request)) is not None:
                    return response, None, attempt
                error = "the model gave no answer"
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return None, error, attempt
