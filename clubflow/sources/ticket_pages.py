"""Parse stored pages of the ticketing service's cursor-paginated feeds into normalized records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
    when,
)

from clubflow.functions.json_text import (
    STRING_TYPE,
    STRING_ARRAY_TYPE,
    lookup_first_value,
    members,
    parse_document,
)
from clubflow.functions.names import clean_field_name, quoted
from clubflow.functions.times import truncated_time
from clubflow.functions.values import MONEY, empty_as_null, money, try_parse_as
from clubflow.operators.nested import explode_records
from clubflow.sources.api.catalogue import TICKET_ENDPOINTS
from clubflow.sources.api.pulls import classify_response_error

PAGINATION_KEYS = ["box_office", "endpoint"]

_ENVELOPE_FIELDS = {
    "data": STRING_ARRAY_TYPE,
    "cursor": STRING_TYPE,
    "has_more": STRING_TYPE,
}
_PARSERS_BY_TYPE = {
    "string": empty_as_null,
    MONEY: money,
    "timestamp_ntz": truncated_time,
}


def to_ticket_pages(raw_pages_df: DataFrame) -> DataFrame:
    """Select the ticketing rows of a generic page table and map them to the ticket page schema."""
    return raw_pages_df.filter("startswith(source, 'ticket_')").selectExpr(
        "page_id",
        "request_key AS box_office",
        "substr(source, length('ticket_') + 1) AS endpoint",
        "page_token AS request_cursor",
        "fetched_at",
        "status",
        "body",
    )


def filter_by_endpoints(pages_df: DataFrame, *endpoints: str) -> DataFrame:
    if unknown := sorted(set(endpoints) - set(TICKET_ENDPOINTS)):
        raise ValueError(f"unknown ticketing endpoints: {unknown}")
    return pages_df.filter(col("endpoint").isin(*endpoints))


def parse_ticket_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each response body and add `records`, `n_records`, `cursor` and `has_more`.

    Invalid pages get a `reason` instead, and only they retain their `body`.
    """
    document = parse_document(when(col("status") == 200, col("body")), _ENVELOPE_FIELDS)
    is_invalid = col("_page.data").isNull()
    reason = coalesce(classify_response_error(lit(True)), lit("no_records"))
    return (
        pages_df.select("*", explode(array(document["root"])).alias("_page"))
        .withColumns(
            {
                "body": when(is_invalid, col("body")),
                "reason": when(is_invalid, reason),
                "records": col("_page.data"),
                "n_records": array_size("_page.data"),
                "cursor": col("_page.cursor"),
                "has_more": col("_page.has_more").eqNullSafe("true"),
            }
        )
        .drop("_page")
    )


def get_invalid_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").drop(
        "records", "n_records", "cursor", "has_more"
    )


def get_latest_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid response to each request, aggregating only key columns and not the records."""
    valid_df = parsed_df.filter("reason IS NULL")
    latest_df = valid_df.groupBy(*PAGINATION_KEYS, "request_cursor").agg(
        F.max("page_id").alias("page_id")
    )
    return valid_df.join(latest_df.select("page_id"), "page_id", "left_semi")


def with_normalized_fields(records: DataFrame) -> DataFrame:
    """Add each record's normalized field `names` and their string values (`texts`), in reverse order.

    Normalization can produce duplicate names. The last occurrence takes precedence, and reversing
    the order makes it the first match in a lookup.
    """
    names = reverse(transform(map_keys("_fields"), clean_field_name)).alias("names")
    values = reverse(map_values("_fields")).alias("texts")
    return records.withColumn("_fields", members(col("record"))).select(
        *map(quoted, records.columns), inline(array(struct(names, values)))
    )


def build_field_map() -> Column:
    """Build a map from field name to string value from the output of `with_normalized_fields`."""
    is_first_occurrence = (
        "(field, place) -> array_position(names, field.names) = place + 1"
    )
    return expr(
        f"map_from_entries(filter(arrays_zip(names, texts), {is_first_occurrence}))"
    )


def ticket_records(
    parsed_df: DataFrame,
    fields: Mapping[str, str],
    page_columns: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return one row per record with the `page_columns`, `record_no`, the typed `fields` and the raw `record`.

    Dollar signs and commas are stripped from amounts, and fractional seconds and UTC offsets from
    timestamps. Empty, missing or unparseable values become null.
    """
    names, values = col("names"), col("texts")

    def parse_field(name: str, data_type: str) -> Column:
        raw_value = lookup_first_value(names, values, name)
        return (
            _PARSERS_BY_TYPE[data_type](raw_value)
            if data_type in _PARSERS_BY_TYPE
            else try_parse_as(raw_value, data_type)
        )

    records_df = with_normalized_fields(
        explode_records(parsed_df.select(*page_columns, "records"))
    )
    typed_columns = [
        parse_field(name, data_type).alias(name) for name, data_type in fields.items()
    ]
    return records_df.select(*page_columns, "record_no", *typed_columns, "record")
