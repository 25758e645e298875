"""The club's data pipeline jobs.

Each job takes a Spark session and the input data directory, and returns its main result. Keyword
arguments configure its state location and external systems. By default, a job uses a new warehouse
or outbox in the shared directory and sends nothing over the network.

Modules ending in `_sql` contain DuckDB SQL reference queries for the jobs in the matching module.
The tests compare the results of the two.
"""

from datetime import UTC, datetime

DRY_RUN_TIME = datetime(2025, 4, 15, 6, tzinfo=UTC)


def resolve_run_time(run_time: datetime | None, *destinations: object) -> datetime:
    """Return the timestamp for a job's output rows: `run_time` if given, otherwise the current time.

    A job with no destinations configured is a dry run. It defaults to `DRY_RUN_TIME` instead, so
    that its output is reproducible.
    """
    is_dry_run = all(destination is None for destination in destinations)
    return run_time or (DRY_RUN_TIME if is_dry_run else datetime.now(UTC))
