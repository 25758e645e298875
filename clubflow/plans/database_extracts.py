"""Jobs that extract tables from external databases."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clubflow.functions.values import MONEY
from clubflow.operators.validation import Model, not_null_checks
from clubflow.sources.databases import read_database

DATABASE_CONTACTS_MODEL = Model(
    {
        "account_id": "bigint",
        "email": "string",
        "tier": "string",
        "lifetime_spend": MONEY,
        "opted_in": "boolean",
        "created_at": "timestamp_ntz",
    },
    checks=not_null_checks("account_id"),
)


def extract_contacts(
    spark: SparkSession,
    connect: Callable[[], Any],
    query: str = "SELECT * FROM CONTACTS",
    n_connections: int = 8,
) -> DataFrame:
    """Extract and validate CRM contacts, lowercasing column names. Does not modify the source."""
    return read_database(
        spark, connect, query, "ACCOUNT_ID", DATABASE_CONTACTS_MODEL, n_connections
    )
