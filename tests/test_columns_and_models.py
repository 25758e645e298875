from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from clubflow.operators import columns
from clubflow.operators.columns import ColumnNameError
from clubflow.operators.validation import (
    Model,
    ValidationError,
    draw_sample,
    not_null_checks,
)
from clubflow.operators.warehouse_types import (
    conform_types,
    infer_warehouse_types,
    build_width_report,
)
from clubflow.plans import quality
from tests.helpers import bag, make_df, run_sql, values, write_tables

PEOPLE_MODEL = Model(
    {"id": "bigint", "code": "string", "nickname": "string"},
    checks={**not_null_checks("id"), "code_short": "length(code) <= 2"},
    unique={"id_unique": ["id"]},
    optional=["nickname"],
)


def make_df_with_columns(spark, *names):
    return spark.range(1).select(
        *(lit(index).alias(name) for index, name in enumerate(names))
    )


def test_clean_column_names_keeps_last_duplicate(spark):
    cleaned_df = columns.clean_column_names(
        make_df_with_columns(spark, "_id", "__x", '"a.b"', '_"b"', "id")
    )
    assert cleaned_df.first().asDict() == {"id": 4, "_x": 1, "a.b": 2, '"b"': 3}


@pytest.mark.parametrize("name", ["user", "USER", "first name", "tab\there"])
def test_rejects_invalid_column_names(spark, name):
    with pytest.raises(ColumnNameError):
        columns.require_valid_column_names(make_df_with_columns(spark, "user_id", name))


def test_rename_reserved_adds_suffix_and_raises_on_collision(spark):
    assert columns.rename_reserved(
        make_df_with_columns(spark, "Tag", "tags")
    ).columns == ["Tag_column", "tags"]
    with pytest.raises(ColumnNameError):
        columns.rename_reserved(make_df_with_columns(spark, "tag", "tag_column"))


def test_sanitized_column_names_are_unique():
    names = columns.sanitize_column_names(
        ["Rating", "rating", "seat.view", "seat view", "user", "", "id"], taken=["id"]
    )
    assert names["rating"] == "rating" and names["user"] == "user_column"
    assert len({*names.values(), "id"}) == 8


def test_null_token_also_replaces_nan(spark):
    df = make_df(spark, "text string, amount double", [(None, float("nan")), ("", 1.5)])
    assert bag(columns.fill_null_token(df, "#N/A")) == bag(
        [("#N/A", "#N/A"), ("", "1.5")]
    )


def test_load_timestamp_is_utc_or_local_time_and_rejects_naive_input(spark):
    run_time = datetime(2025, 4, 15, 6, tzinfo=UTC)
    assert values(
        columns.add_load_timestamp(spark.range(1), run_time), "processed_date"
    ) == [run_time]
    local_time_df = columns.add_load_timestamp(
        spark.range(1), run_time, "America/New_York"
    )
    assert values(local_time_df, "processed_date") == [datetime(2025, 4, 15, 2)]
    with pytest.raises(ValueError):
        columns.add_load_timestamp(spark.range(1), datetime(2025, 4, 15))


def test_adds_only_missing_columns_and_unions_by_name(spark):
    enriched_df = columns.add_missing_columns(
        make_df_with_columns(spark, "a", "b"), {"b": lit(7), "c": lit(8)}
    )
    assert bag(
        columns.union_by_name([enriched_df, make_df_with_columns(spark, "c", "a")])
    ) == bag([(0, 1, 8), (1, None, 0)])


def test_project_reorders_drops_casts_and_fills_columns(spark):
    df = make_df(spark, "extra int, code int, id bigint", [(0, 7, 1), (0, None, 2)])
    assert bag(PEOPLE_MODEL.project(df)) == bag([(1, "7"), (2, None)])
    assert PEOPLE_MODEL.project(df, fill=True).dtypes == list(
        PEOPLE_MODEL.columns.items()
    )


def test_coercion_raises_on_invalid_cast(spark):
    assert bag(
        PEOPLE_MODEL.project(
            make_df(spark, "id string", [("1",), (None,)]), coerce=True
        )
    ) == bag([(1,), (None,)])
    with pytest.raises(PySparkException, match="not a bigint"):
        PEOPLE_MODEL.project(
            make_df(spark, "id string", [("one",)]), coerce=True
        ).collect()


def test_require_schema_reports_all_mismatches(spark):
    with pytest.raises(
        ValidationError,
        match="id is int, not bigint; code is missing; extra is not expected",
    ):
        Model({"id": "bigint", "code": "string"}, strict=True).require_schema(
            make_df_with_columns(spark, "id", "extra")
        )
    Model({"id": "LONG"}).require_schema(spark.range(1))


def test_report_validation_and_row_level_checks_are_consistent(spark):
    df = make_df(
        spark,
        "id bigint, code string",
        [(1, "a"), (1, "long"), (None, None), (None, "b"), (2, None)],
    )
    assert bag(PEOPLE_MODEL.report(df)) == bag(
        [
            ("id_filled", 5, 2, False),
            ("code_short", 5, 1, False),
            ("id_unique", 5, 2, False),
        ]
    )
    assert values(PEOPLE_MODEL.with_failed_checks(df), "failed_checks") == [
        [],
        ["code_short", "id_unique"],
        ["id_filled"],
        ["id_filled"],
        ["id_unique"],
    ]
    with pytest.raises(ValidationError, match=r"code_short \(1 rows\)"):
        PEOPLE_MODEL.validate(df)
    with pytest.raises(ValidationError, match="id_unique"):
        PEOPLE_MODEL.checked_copy(df.filter("id = 1").withColumn("code", lit("a")))


def test_empty_table_passes_all_checks(spark):
    report = PEOPLE_MODEL.report(make_df(spark, "id bigint, code string", []))
    assert bag(report.drop("check_name")) == bag([(0, 0, True)] * 3)


def test_ledger_report_raises_on_violations_when_must_pass_is_set(
    spark, small_data_dir
):
    with pytest.raises(ValidationError, match="sale_id_unique"):
        quality.ledger_violation_report(spark, small_data_dir, must_pass=True)


def test_quarantined_contacts_stay_unchanged(spark, warehouse, tmp_path):
    contacts = [
        {"account_id": 1, "email": "a@example.com", "tier": ""},
        {"account_id": 2, "email": "", "tier": "Gold"},
        {"account_id": 3, "email": ""},
        {"account_id": 4, "email": "b @example.com", "lifetime_spend": -1},
        {"account_id": 5, "email": "b @example.com"},
        {"account_id": 6, "email": "c@example.com\n"},
    ]
    data_dir = write_tables(tmp_path, fan_contacts=contacts)
    assert bag(
        quality.contacts_quarantine_load(spark, data_dir, warehouse=warehouse)
    ) == bag(
        [
            (1, None, "table"),
            (2, "email_missing,tier_unknown", "quarantine"),
            (3, "email_missing", "quarantine"),
            (4, "email_format,email_repeated,spend_negative", "quarantine"),
            (5, "email_format,email_repeated", "quarantine"),
            (6, "email_format", "quarantine"),
        ]
    )
    assert values(warehouse.table("quarantined_contacts"), "email") == sorted(
        c["email"] for c in contacts[1:]
    )


def test_width_report_counts_bytes_not_characters(spark):
    df = make_df(
        spark,
        "n smallint, name string, notes string",
        [(1, "é" * 129, "é" * 129), (None, "", None)],
    )
    assert bag(
        build_width_report(df, infer_warehouse_types(df, wide=["notes"]))
    ) == bag(
        [
            ("n", 1, "INT", 1, None, None),
            ("name", 2, "VARCHAR(256)", 0, 258, 1),
            ("notes", 3, "VARCHAR(MAX)", 1, 258, 0),
        ]
    )


def test_conform_types_widens_numbers_and_serializes_nested_values_to_json(spark):
    df = spark.sql(
        "SELECT 1Y AS small, 1.5F AS real, 2.50 AS exact, 2.50 AS loose, array(1) AS list"
    )
    conformed_df = conform_types(
        df, infer_warehouse_types(df, overrides={"loose": "FLOAT8"})
    )
    assert [dtype for _, dtype in conformed_df.dtypes] == [
        "int",
        "double",
        "decimal(3,2)",
        "double",
        "string",
    ]
    assert conformed_df.first().list == "[1]"


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def sample_ids(n_partitions, seed):
        return values(
            draw_sample(
                spark.range(50_000, numPartitions=n_partitions), "id", 1000, seed
            ),
            "id",
        )

    sample = sample_ids(1, seed=1)
    assert len(set(sample)) == 1000 and sample == sample_ids(7, seed=1) != sample_ids(
        7, seed=2
    )
    assert 430 < sum(key < 25_000 for key in sample) < 570


@pytest.mark.parametrize(("size", "tolerance"), [(1000, 0.07), (10**6, 1e-12)])
def test_sampled_failure_rates_are_within_tolerance(
    spark, any_data_dir, size, tolerance
):
    expected = run_sql(
        any_data_dir,
        """SELECT avg((service_rep_email IS NULL)::INT) AS rep_filled,
                  avg((postal_code IS NULL)::INT) AS postal_filled,
                  avg((regexp_full_match(phone, '[0-9]+') IS NOT TRUE)::INT) AS phone_digits,
                  avg(((lifetime_spend > 0) IS NOT TRUE)::INT) AS spend_positive, count(*) AS n
           FROM fan_contacts""",
    ).to_pylist()[0]
    estimates = quality.sample_validation(spark, any_data_dir, size=size).collect()
    assert len(estimates) == 4
    for check, n_sampled, rate in estimates:
        assert (
            n_sampled == min(size, expected["n"])
            and abs(rate - expected[check]) <= tolerance
        )
