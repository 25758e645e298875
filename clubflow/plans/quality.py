"""Data quality checks on the club's tables, run before a load or on their own."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubflow.functions.values import MONEY
from clubflow.operators.validation import Model, draw_sample, raise_on_failures
from clubflow.operators.warehouse_types import infer_warehouse_types, build_width_report
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.tables import TICKET_COLUMNS, read_table, table_path

LEDGER_VALIDATION_MODEL = Model(
    TICKET_COLUMNS,
    checks={
        "sale_id_filled": "sale_id IS NOT NULL",
        "date_filled": "transaction_date IS NOT NULL",
        "status_allowed": "status IN ('sold', 'reserved', 'transferred', 'resold', 'refunded', 'comp')",
        "price_range": "list_price >= 0",
        "seat_pattern": r"seat_label RLIKE r'\A[A-Z0-9]+-[A-Z]-[0-9]+\z'",
    },
    unique={"sale_id_unique": ["sale_id"]},
)

# `given_email` is `email` with empty strings converted to null.
CONTACT_VALIDATION_MODEL = Model(
    {"given_email": "string", "lifetime_spend": MONEY, "tier": "string"},
    checks={
        "email_missing": "given_email IS NOT NULL",
        "email_format": r"given_email RLIKE r'\A[^@\s]+@[^@\s]+\z'",
        "spend_negative": "lifetime_spend >= 0",
        "tier_unknown": "tier IN ('', 'single', 'flex', 'season', 'premium')",
    },
    unique={"email_repeated": ["given_email"]},
)

CONTACT_COMPLETENESS_MODEL = Model(
    {
        "account_id": "bigint",
        "service_rep_email": "string",
        "postal_code": "int",
        "phone": "string",
        "lifetime_spend": MONEY,
    },
    checks={
        "rep_filled": "service_rep_email IS NOT NULL",
        "postal_filled": "postal_code IS NOT NULL",
        "phone_digits": r"(phone RLIKE r'\A[0-9]+\z') IS TRUE",
        "spend_positive": "(lifetime_spend > 0) IS TRUE",
    },
)


def ledger_violation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model = LEDGER_VALIDATION_MODEL,
    must_pass: bool = False,
) -> DataFrame:
    """Count the ledger rows that fail each check. If `must_pass` is set, raise on any failure."""
    report = model.report(spark.read.parquet(table_path(data_dir, "ticket_ledger")))
    if must_pass:
        raise_on_failures(dict(report.select("check_name", "n_failed").collect()))
    return report


def contacts_quarantine_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the contacts that pass every check, and quarantine the rest with all their failed checks."""
    warehouse = warehouse or Warehouse.scratch(spark)
    contacts = read_table(spark, data_dir, "fan_contacts")
    normalized = contacts.selectExpr("*", "nullif(email, '') AS given_email")
    warehouse.replace_several(
        CONTACT_VALIDATION_MODEL.with_failed_checks(normalized).drop("given_email"),
        expr("if(size(failed_checks) = 0, 'valid_contacts', 'quarantined_contacts')"),
        {
            "valid_contacts": contacts.columns,
            "quarantined_contacts": [*contacts.columns, "failed_checks"],
        },
    )
    valid_contacts = warehouse.table("valid_contacts").selectExpr(
        "account_id", "string(NULL) AS failed_checks", "'table' AS stored_in"
    )
    quarantined_contacts = warehouse.table("quarantined_contacts").selectExpr(
        "account_id", "array_join(failed_checks, ',')", "'quarantine'"
    )
    return valid_contacts.union(quarantined_contacts)


def warehouse_type_check(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "fan_contacts",
    wide_columns: Collection[str] = ("notes",),
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Report each column's SQL warehouse type and how many values would exceed that type's width."""
    df = spark.read.parquet(table_path(data_dir, table))
    overrides = {"lifetime_spend": "FLOAT8"} if overrides is None else overrides
    return build_width_report(df, infer_warehouse_types(df, wide_columns, overrides))


def sample_validation(
    spark: SparkSession, data_dir: str, *, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate contact completeness from a sample, as a quick check before a full load."""
    contacts = CONTACT_COMPLETENESS_MODEL.project(
        read_table(spark, data_dir, "fan_contacts")
    )
    return CONTACT_COMPLETENESS_MODEL.report(
        draw_sample(contacts, "account_id", size, seed)
    ).selectExpr(
        "check_name",
        "n_rows AS n_sampled",
        "try_divide(n_failed, n_rows) AS failure_rate",
    )
