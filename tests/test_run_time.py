from datetime import UTC, datetime

from clubflow.plans import DRY_RUN_TIME, resolve_run_time
from clubflow.plans.warehouse_jobs import ticket_table_append
from tests.helpers import values


def test_explicit_run_time_takes_precedence_and_dry_run_is_deterministic():
    explicit_time = datetime(2030, 1, 2, tzinfo=UTC)
    assert (
        resolve_run_time(explicit_time, None)
        == resolve_run_time(explicit_time, "exports")
        == explicit_time
    )
    assert resolve_run_time(None, None, None) == DRY_RUN_TIME


def test_persisted_rows_use_current_timestamp(spark, small_data_dir, warehouse):
    started_at = datetime.now(UTC)
    history_df = ticket_table_append(spark, small_data_dir, warehouse=warehouse)
    (processed_at,) = values(
        history_df.select("processed_date").distinct(), "processed_date"
    )
    assert started_at <= processed_at <= datetime.now(UTC)
