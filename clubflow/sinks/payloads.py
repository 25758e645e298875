"""Build JSON request payloads for marketing systems.

Each outbox row contains its batch keys, `n_rows`, `payload_id`, `method`, `url` and
`payload`. Rows are only ever aggregated into batches of bounded size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    struct,
)

from clubflow.functions.json_text import to_json_with_nulls
from clubflow.functions.names import quoted
from clubflow.functions.times import US_DATETIME_FORMAT
from clubflow.operators.batching import assign_batches, collect_in_order
from clubflow.operators.columns import (
    fill_null_token,
    format_timestamps,
    hash_identifiers,
    nan_to_null,
)
from clubflow.operators.ordering import SortKeys

# Maximum rows per request for each receiver.
ITEMS_PER_BATCH = 9_500
MEMBERS_PER_BATCH = 25
ADDRESSES_PER_BATCH = 99
AUDIENCE_ROWS_PER_BATCH = 5_000

ITEM_METHODS = {"insert": "POST", "upsert": "PUT"}
# Maps a member's service agent columns to the fan app's field names.
AGENT_FIELDS = {
    "service_rep_name": "fullName",
    "service_rep_email": "emailAddress",
    "service_rep_phone": "phoneNumber",
}


def pack_payloads(
    batched: DataFrame,
    keys: Sequence[str],
    item: Column,
    body: Column,
    method: Column,
    url: Column,
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each batch into one outbox row. The `body` struct can reference the keys and `items` array."""
    aggregations = {"n_rows": count("*").cast("int"), **(aggregations or {})}
    return (
        batched.groupBy(*keys)
        .agg(
            collect_in_order(item).alias("items"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
        .select(
            *keys,
            *aggregations,
            to_json_with_nulls(struct(*keys)).alias("payload_id"),
            method.alias("method"),
            url.alias("url"),
            to_json_with_nulls(body).alias("payload"),
        )
    )


def unpack_payloads(
    payloads: DataFrame, keys: Sequence[str], schema: str, items_field: str
) -> DataFrame:
    """Explode payloads into one row per item: the `keys`, other payload fields, `row_no` and `item`."""
    parsed = payloads.select(*keys, inline(array(from_json("payload", schema))))
    other_columns = [quoted(name) for name in parsed.columns if name != items_field]
    return parsed.selectExpr(
        *other_columns, f"posexplode({items_field}) AS (_before, item)"
    ).selectExpr(*other_columns, "_before + 1 AS row_no", "item")


def build_item_payloads(
    df: DataFrame,
    order_by: SortKeys,
    list_key: str,
    method: str,
    size: int = ITEMS_PER_BATCH,
) -> DataFrame:
    """Build `{"items": [...]}` payloads to insert or upsert into a marketing list, with US-format timestamps."""
    if method not in ITEM_METHODS:
        raise ValueError(f"method must be one of {tuple(ITEM_METHODS)}, not {method!r}")
    batched = format_timestamps(
        assign_batches(nan_to_null(df), size, order_by), US_DATETIME_FORMAT
    )
    url = f"data/v1/async/dataextensions/key:{list_key}/rows"
    item = struct(*map(quoted, df.columns))
    return pack_payloads(
        batched,
        ["batch_no"],
        item,
        struct("items"),
        lit(ITEM_METHODS[method]),
        lit(url),
    )


def build_member_payloads(
    members: DataFrame, key: str, size: int = MEMBERS_PER_BATCH
) -> DataFrame:
    """Build `{"members": [...]}` payloads ordered by `key`, with the agent columns nested in one object."""
    agent = struct(*(col(name).alias(field) for name, field in AGENT_FIELDS.items()))
    member_columns = [
        quoted(name) for name in members.columns if name not in AGENT_FIELDS
    ]
    return pack_payloads(
        assign_batches(nan_to_null(members), size, [key]),
        ["batch_no"],
        struct(*member_columns, agent.alias("serviceRepresentative")),
        struct(col("items").alias("members")),
        lit("POST"),
        lit("add-members"),
        {"first_key": F.min(key), "last_key": F.max(key)},
    )


def build_group_list_payloads(
    members: DataFrame, order_by: SortKeys, size: int = ADDRESSES_PER_BATCH
) -> DataFrame:
    """Build `{"groupName", "emailAddresses"}` payloads from the `group_name` and `email` columns."""
    return pack_payloads(
        assign_batches(members, size, order_by, ["group_name"]),
        ["group_name", "batch_no"],
        col("email"),
        expr("struct(group_name AS groupName, items AS emailAddresses)"),
        lit("POST"),
        lit("update-static-user-group"),
    )


def build_event_request(event: Column) -> list[Column]:
    """Return the `method`, `url` and `payload` columns for publishing one event to the CRM."""
    payload = to_json_with_nulls(event).alias("payload")
    return [lit("POST").alias("method"), lit("composite/").alias("url"), payload]


def hashed_rows(
    df: DataFrame, identifiers: Sequence[str], normalize: bool = False
) -> DataFrame:
    """Hash the identifier columns for an audience upload, replacing nulls with empty strings."""
    return fill_null_token(
        hash_identifiers(df, identifiers, normalize), "", identifiers
    )


def _build_audience_body(identifiers: Sequence[str], *extra_fields: Column) -> Column:
    schema = lit([name.upper() for name in identifiers]).alias("schema")
    return struct(schema, col("items").alias("data"), *extra_fields)


def build_audience_payloads(
    batched: DataFrame, identifiers: Sequence[str]
) -> DataFrame:
    """Build audience update payloads from hashed, batched rows with `group_name` and `action` columns.

    `action` must be 'add' or 'remove'.
    """
    return pack_payloads(
        batched,
        ["group_name", "action", "batch_no"],
        array(*identifiers),
        _build_audience_body(identifiers),
        expr("CASE action WHEN 'add' THEN 'POST' WHEN 'remove' THEN 'DELETE' END"),
        expr("replace(url_encode(group_name), '+', '%20') || '/users'"),
    )


def build_audience_session_payloads(
    hashed: DataFrame,
    identifiers: Sequence[str],
    order_by: SortKeys,
    audience: str,
    session_id: int,
    size: int = AUDIENCE_ROWS_PER_BATCH,
) -> DataFrame:
    """Build the payloads for one session that replaces an entire audience. `is_last` flags the final batch."""
    batched = assign_batches(hashed, size, order_by, total="_total").withColumn(
        "is_last", col("batch_no") * size >= col("_total")
    )
    session = expr(
        f"struct({session_id:d}L AS session_id, batch_no AS batch_seq, is_last AS last_batch_flag)"
    )
    return pack_payloads(
        batched,
        ["batch_no", "is_last"],
        array(*identifiers),
        _build_audience_body(identifiers, session.alias("session")),
        lit("POST"),
        lit(f"{audience}/usersreplace"),
    )
