"""Jobs that enrich contacts with responses from a hosted model.

`answers` is a `ResponseCache` that specifies the model client and the cache folder. If it is omitted,
the job uses an offline stub client, which is enough to try the job out.
"""

import json
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clubflow.operators.enrichment import ResponseCache
from clubflow.sources.tables import read_table
from clubflow.storage import new_shared_path


def offline_summary(prompt: str) -> str:
    """Return a stub summary giving the note's word count and most frequent word."""
    word_counts = Counter(re.findall(r"\w+", prompt.partition(": ")[2].lower()))
    if not word_counts:
        return "A note without words."
    return f"A note of {word_counts.total()} words, most often '{word_counts.most_common(1)[0][0]}'."


def offline_segment(payload: str) -> str:
    """Return a stub segment label and score as JSON, based on the fan's lifetime spend."""
    spend = max(json.loads(payload)["inputs"]["lifetime_spend"] or 0, 0)
    score = round(spend / (spend + 1000), 4)
    return json.dumps({"label": "loyal" if score >= 0.5 else "casual", "score": score})


def generate_text_column(
    spark: SparkSession, data_dir: str, *, answers: ResponseCache | None = None
) -> DataFrame:
    """Summarize each contact's notes with a language model. Failures are recorded in the `error` column."""
    answers = answers or ResponseCache(
        offline_summary, new_shared_path(spark, "answers")
    )
    prompts = read_table(spark, data_dir, "fan_contacts").selectExpr(
        "account_id", "'Summarise: ' || nullif(notes, '') AS prompt"
    )
    return answers.with_answers(prompts, col("prompt"))


def model_inference_column(
    spark: SparkSession, data_dir: str, *, answers: ResponseCache | None = None
) -> DataFrame:
    """Predict a label and score for each contact from tier and spend. No PII is sent to the model."""
    answers = answers or ResponseCache(
        offline_segment, new_shared_path(spark, "answers")
    )
    contacts = read_table(spark, data_dir, "fan_contacts").select(
        "account_id", "tier", "lifetime_spend"
    )
    payload = expr("struct(struct(tier, lifetime_spend) AS inputs)")
    predictions = answers.with_inference(
        contacts, payload, "struct<label: string, score: double>"
    )
    return predictions.select(*contacts.columns, "answer.*", "error")
