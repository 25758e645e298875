"""Incremental sync of form submissions using a per-form watermark."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clubflow.operators.joins import build_lookup_table
from clubflow.operators.merge import get_latest_per_key
from clubflow.operators.nested import explode_records
from clubflow.operators.validation import Model, not_null_checks
from clubflow.plans.service_extracts import parse_submissions
from clubflow.session import run_concurrently
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.api.landing import Fetcher
from clubflow.sources.api.pulls import assess_pulls
from clubflow.storage import materialize, generate_unique_name

# Takes the same pulls as a `Fetcher` and returns rows of `request_key`, `page_id`, `record_no` and `record`.
SubmissionFetcher = Callable[[DataFrame], DataFrame]

SUBMISSIONS_MODEL = Model(
    {
        "form_id": "string",
        "id": "bigint",
        "submitted_at": "timestamp_ntz",
        "run_no": "int",
        "min_time": "timestamp_ntz",
        "answers": "map<string,string>",
        "submission": "string",
    },
    not_null_checks("form_id", "id", "submitted_at"),
)

_SOURCE = "form_submissions"
_TABLE = "synced_submissions"


def make_live_fetcher(fetcher: Fetcher, warehouse: Warehouse) -> SubmissionFetcher:
    """Return a `SubmissionFetcher` that calls the live forms API.

    A form with a missing page yields no rows, so its watermark cannot advance past submissions that were
    never stored. It is recorded in `synced_submissions_failed_pulls` and retried on the next run.
    """

    def fetch_submissions(pulls: DataFrame) -> DataFrame:
        landing = fetcher.land(
            pulls, warehouse.folder(generate_unique_name("form_responses"))
        )
        assessment = assess_pulls(landing.pages, fetcher.feeds[_SOURCE])
        warehouse.replace(f"{_TABLE}_failed_pulls", assessment.failures)
        return explode_records(
            assessment.pages.select("request_key", "page_id", "records")
        )

    return fetch_submissions


def sync_submissions(
    fetch_submissions: SubmissionFetcher, forms: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append submissions newer than each `form_id`'s watermark to `synced_submissions`.

    The watermark is the form's latest stored `submitted_at`. It is sent as `min_time` and stored with the
    new rows, along with the run number. Records without a valid ID or timestamp are deduplicated and
    written to `synced_submissions_rejects`.
    """
    run_no = warehouse.audit.n_successes("append", _TABLE) + 1
    with warehouse.audit.operation("append", table=_TABLE) as outcome:
        watermarks = materialize(_join_watermarks(forms, warehouse))
        params = expr(
            "nvl2(min_time, map('min_time', left(string(min_time), 19)), NULL)"
        )
        pulls = watermarks.select(lit(_SOURCE), "form_id", params).toDF(
            "source", "request_key", "params"
        )
        raw_records = fetch_submissions(pulls).selectExpr(
            "request_key AS form_id",
            "page_id",
            "record_no",
            "record AS submission",
            "record",
        )
        records = materialize(parse_submissions(raw_records))
        is_valid = col("id").isNotNull() & col("submitted_at").isNotNull()
        new_records = (
            get_latest_per_key(
                records.filter(is_valid), ["form_id", "id"], ["page_id", "record_no"]
            )
            .join(watermarks, "form_id")
            .filter("min_time IS NULL OR submitted_at > min_time")
            .withColumn("run_no", lit(run_no))
        )
        rejects = records.filter(~is_valid).selectExpr(
            "form_id",
            "nvl(submission, 'null') AS submission",
            "nvl2(id, 'no_timestamp', 'no_id') AS reason",
        )
        outcome.written, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                _TABLE, SUBMISSIONS_MODEL.project(new_records), SUBMISSIONS_MODEL
            ),
            lambda: warehouse.append_missing(
                f"{_TABLE}_rejects", rejects.distinct(), ["form_id", "submission"]
            ),
        )
        outcome.n_rows = outcome.written.n_rows
    return warehouse.table(_TABLE)


def _join_watermarks(forms: DataFrame, warehouse: Warehouse) -> DataFrame:
    forms = forms.select(col("form_id").cast("string")).dropna().distinct()
    if not warehouse.exists(_TABLE):
        return forms.withColumn("min_time", lit(None).cast("timestamp_ntz"))
    watermarks = build_lookup_table(
        warehouse.table(_TABLE), ["form_id"], min_time=F.max("submitted_at")
    )
    return forms.join(watermarks, "form_id", "left")
