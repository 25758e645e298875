"""Reports on delivered records that the CRM and marketing system rejected, based on their responses.

A part is one job or batch at the destination. The same endpoint may be polled several times for a part,
so the latest usable response is used. Results of unfinished parts are unreliable and are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    regexp_replace,
    sort_array,
    when,
)

from clubflow.functions.json_text import STRING_TYPE, STRING_ARRAY_TYPE, parse_document
from clubflow.functions.values import MONEY
from clubflow.operators.joins import build_lookup_table
from clubflow.operators.nested import explode_records, parse_json_records
from clubflow.operators.validation import Model
from clubflow.session import run_concurrently
from clubflow.sinks.bulk_jobs import FINAL_STATES, REJECTS_FORMAT
from clubflow.sinks.outbox import RESULTS_SUFFIX, Outbox
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.csv_files import read_csv_records
from clubflow.sources.tables import read_table
from clubflow.storage import materialize

RETURNED_CONTACT_COLUMNS = {
    "sf__Id": "string",
    "sf__Error": "string",
    "account_id": "bigint",
    "email": "string",
    "last_name": "string",
    "notes": "string",
    "lifetime_spend": MONEY,
    "created_at": "string",
    "updated_at": "string",
}

_PART_KEY = ["delivery_id", "part_no"]


def _read_successful_responses(
    spark: SparkSession, data_dir: str, destination: str
) -> DataFrame:
    responses = read_table(spark, data_dir, "receiver_responses").filter(
        col("destination") == destination
    )
    return responses.filter("status = 200 AND body IS NOT NULL")


def _parts(spark: SparkSession, data_dir: str, destination: str) -> DataFrame:
    """Return the key of every polled part, including parts with no successful response."""
    responses = read_table(spark, data_dir, "receiver_responses")
    return (
        responses.filter(col("destination") == destination).select(_PART_KEY).distinct()
    )


def bulk_reject_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    columns: Mapping[str, str] = RETURNED_CONTACT_COLUMNS,
) -> DataFrame:
    """Return the failed and unprocessed contacts from finished CRM bulk jobs, with their errors.

    Writes the full records to `bulk_returns` and malformed records to `bulk_returns_rejects`.
    `bulk_parts` holds each part's state, counts and distinct errors, plus a `problem` if the part is
    unfinished or is missing a result.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    responses = _read_successful_responses(spark, data_dir, "crm_bulk")
    status_body = when(col("endpoint") == "status", col("body"))
    latest = (
        responses.withColumn(
            "state",
            explode(
                array(
                    parse_document(status_body, {"state": STRING_TYPE})["root"]["state"]
                )
            ),
        )
        .groupBy(_PART_KEY)
        .agg(
            expr(
                "max_by(state, response_id) FILTER (WHERE state IS NOT NULL) AS job_state"
            ),
            expr("max(response_id) FILTER (WHERE endpoint = 'failed') AS failed_id"),
            expr(
                "max(response_id) FILTER (WHERE endpoint = 'unprocessed') AS unprocessed_id"
            ),
        )
    )
    parts = materialize(
        _parts(spark, data_dir, "crm_bulk").join(latest, _PART_KEY, "left")
    )
    is_finished = col("job_state").isin(*FINAL_STATES).eqNullSafe(True)

    result_ids = parts.filter(is_finished).selectExpr(
        "job_state",
        "explode(array_compact(array(failed_id, unprocessed_id))) AS response_id",
    )
    result_files = responses.join(result_ids, "response_id").selectExpr(
        *_PART_KEY, "job_state", "endpoint AS outcome", "binary(body) AS content"
    )
    parsed = read_csv_records(result_files, columns, REJECTS_FORMAT, others=True)
    parsed = parsed.withColumnRenamed("sf__Error", "error_text")
    model = Model(dict(parsed.drop("problem", "raw_fields").dtypes))
    reject_columns = [*_PART_KEY, "outcome", "problem", "raw_fields"]
    records = warehouse.replace_with_rejects(
        "bulk_returns", parsed, model, reject_columns
    )

    is_missing_result = col("failed_id").isNull() | col("unprocessed_id").isNull()
    problem = (
        when(~is_finished, "unfinished")
        .when(is_missing_result, "no_result")
        .alias("problem")
    )
    warehouse.replace(
        "bulk_parts",
        _join_reject_counts(parts.select(*_PART_KEY, "job_state", problem), records),
    )
    output_columns = [
        name
        for name in columns
        if name not in ("sf__Id", "sf__Error", "created_at", "updated_at")
    ]
    return records.select(
        *_PART_KEY, "job_state", "outcome", *output_columns, "error_text"
    )


def _join_reject_counts(parts: DataFrame, records: DataFrame) -> DataFrame:
    counts = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in ("failed", "unprocessed")
    ]
    totals = build_lookup_table(
        records.groupBy(*_PART_KEY, "error_text").agg(*counts),
        _PART_KEY,
        n_failed=F.sum("n_failed"),
        n_unprocessed=F.sum("n_unprocessed"),
        errors=sort_array(collect_list("error_text")),
    )
    joined = parts.join(totals, _PART_KEY, "left").fillna(
        0, ["n_failed", "n_unprocessed"]
    )
    return joined.withColumn("errors", coalesce("errors", array()))


def marketing_reject_report(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the rows that the marketing system rejected in finished batches.

    Writes the rejected rows to `marketing_rejects` and the full results to `marketing_results`. Batches
    that are unfinished or are missing results are written to `marketing_open_batches`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    body = when(col("body").rlike(r"\A\s*\{"), col("body"))
    document = parse_document(
        body, {"requestStatus": STRING_TYPE, "items": STRING_ARRAY_TYPE}
    )
    responses = materialize(
        _read_successful_responses(spark, data_dir, "marketing")
        .select(
            *_PART_KEY,
            "response_id",
            "endpoint",
            explode(array(document)).alias("document"),
        )
        .filter("document IS NOT NULL")
        .select(*_PART_KEY, "response_id", "endpoint", "document.root.*")
    )
    latest = responses.groupBy(_PART_KEY).agg(
        expr(
            "max_by(struct(requestStatus), response_id) FILTER (WHERE endpoint = 'status') AS poll"
        ),
        expr(
            "max(response_id) FILTER (WHERE endpoint = 'results' AND items IS NOT NULL) AS response_id"
        ),
    )
    batches = (
        _parts(spark, data_dir, "marketing")
        .join(latest, _PART_KEY, "left")
        .selectExpr(
            "delivery_id",
            "part_no AS batch_no",
            "poll.requestStatus AS request_status",
            "response_id",
            """CASE WHEN poll IS NULL OR poll.requestStatus = 'Pending' THEN 'unfinished'
                    WHEN response_id IS NULL THEN 'no_results' END AS problem""",
        )
    )
    results = responses.select("response_id", "items").join(
        batches.filter("problem IS NULL"), "response_id"
    )
    run_concurrently(
        spark,
        lambda: warehouse.replace(
            "marketing_results", results.drop("response_id", "problem")
        ),
        lambda: warehouse.replace(
            "marketing_open_batches",
            batches.dropna(subset="problem").drop("response_id"),
        ),
    )
    rejects = explode_rejected_items(warehouse.table("marketing_results"))
    key_columns = ["delivery_id", "batch_no", "item_no"]
    warehouse.replace(
        "marketing_rejects",
        rejects.select(*key_columns, *rejects.drop(*key_columns).columns),
    )
    return warehouse.table("marketing_rejects")


def explode_rejected_items(results: DataFrame, key: str = "sale_id") -> DataFrame:
    """Return one row per JSON string in `items` whose status is not 'OK', with its 1-based `item_no`."""
    field_types = {
        f"keys.{key}": "bigint",
        "status": "string",
        "errorCode": "int",
        "message": "string",
    }
    items = parse_json_records(
        explode_records(results, "items", "item_no"), field_types
    )
    column_renames = {
        f"keys_{key}": key,
        "status": "item_status",
        "errorCode": "error_code",
    }
    return items.filter(~col("status").eqNullSafe("OK")).withColumnsRenamed(
        column_renames
    )


def marketing_rejects(outbox: Outbox, key: str = "sale_id") -> DataFrame:
    """Return one delivery's rejected items by `payload_id`, from the results its outbox has fetched."""
    results = outbox.answers().filter(col("payload_id").endswith(RESULTS_SUFFIX))
    items = parse_document(col("answer"), {"items": STRING_ARRAY_TYPE})["root"]["items"]
    payload_id = regexp_replace("payload_id", f"{RESULTS_SUFFIX}$", "")
    return explode_rejected_items(
        results.select(payload_id.alias("payload_id"), items.alias("items")), key
    )
