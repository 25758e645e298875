import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql.functions import xxhash64

from clubflow.operators.statistics import (
    estimate_distinct_bounds,
    compute_exact_summary,
    approx_rolling_distinct,
)
from clubflow.plans import (
    fan_reports,
    fan_reports_sql,
    game_reports,
    run_reports,
    run_reports_sql,
)
from tests.helpers import (
    NOON,
    assert_matches_sql,
    bag,
    make_df,
    read_input_rows,
    disable_partition_coalescing,
    run_sql,
    write_tables,
)


def test_medians_are_exact_for_large_small_and_tied_groups(spark):
    rng = random.Random(3)
    groups = {
        "large even": [rng.lognormvariate(0, 2) for _ in range(30_000)],
        "large odd": [rng.random() for _ in range(10_001)],
        "two values": [1.0] * 10_000 + [3.0] * 10_000,
        None: [4.0, 1.0],
        "single": [7.0],
    }
    rows = [(name, value) for name, group in groups.items() for value in group] + [
        ("empty", None),
        ("single", None),
    ]
    with disable_partition_coalescing(spark):
        summary_df = compute_exact_summary(
            make_df(spark, "name string, v double", rows).repartition(5), ["name"], "v"
        )
        medians = dict(summary_df.select("name", "median").collect())
    assert medians == {
        **{name: statistics.median(group) for name, group in groups.items()},
        "empty": None,
    }


def test_latency_stats_exclude_null_and_non_finite_values(spark, tmp_path):
    latencies = {
        "crm": [1.0, 2.0, math.nan, math.inf, -math.inf, None],
        "app": [math.nan],
    }
    receipts = [
        {
            "receipt_id": n,
            "job_id": 1,
            "destination": name,
            "sent_at": NOON,
            "elapsed_seconds": seconds,
        }
        for n, (name, seconds) in enumerate(
            (name, seconds) for name in latencies for seconds in latencies[name]
        )
    ]
    stats_df = run_reports.delivery_latency_stats(
        spark, write_tables(tmp_path, delivery_receipts=receipts)
    )
    assert bag(stats_df) == bag(
        [("crm", 2, 1000.0, 1500.0, 1500.0, 2000.0, 3.0), ("app", 0, *[None] * 5)]
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, any_data_dir
):
    groups = defaultdict(list)
    for receipt in read_input_rows(any_data_dir, "delivery_receipts"):
        if receipt["elapsed_seconds"] is not None and math.isfinite(
            receipt["elapsed_seconds"]
        ):
            groups[receipt["destination"], receipt["sent_at"].date()].append(
                receipt["elapsed_seconds"]
            )
    estimates = run_reports.latency_percentiles_approx(spark, any_data_dir).collect()
    assert len(estimates) == len(groups)
    for destination, day, n, *quantiles in estimates:
        latencies = sorted(groups[destination, day])
        assert n == len(latencies)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.005 * n + 1 for rank in ranks)


def test_visitor_estimates_are_within_tolerance_of_exact_counts(spark, any_data_dir):
    visitors = defaultdict(set)
    for hit in read_input_rows(any_data_dir, "web_hits"):
        visitors[hit["property_id"], hit["hit_at"].date()] |= {hit["visitor_id"]} - {
            None
        }
    estimates = fan_reports.traffic_users_approx(spark, any_data_dir).collect()
    assert {row[:2] for row in estimates} == set(visitors)
    for site, day, daily_count, rolling_count in estimates:
        window_visitors = set().union(
            *(visitors.get((site, day - timedelta(lag)), ()) for lag in range(28))
        )
        for estimate, exact in (
            (daily_count, len(visitors[site, day])),
            (rolling_count, len(window_visitors)),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_day_with_only_anonymous_hits_has_zero_visitors(spark, tmp_path):
    hits = [
        (1, 1, None, NOON),
        (2, 1, 7, NOON + timedelta(1)),
        (3, 1, None, NOON + timedelta(28)),
    ]
    estimates_df = fan_reports.traffic_users_approx(
        spark, write_tables(tmp_path, web_hits=hits)
    )
    assert [row[2:] for row in estimates_df.orderBy("report_date").collect()] == [
        (0, 0),
        (1, 1),
        (0, 1),
    ]


def test_large_sketches_ignore_row_order_and_duplicates(spark):
    base_df = spark.range(400_000).selectExpr(
        "'site' AS site", "date_add('2025-01-01', int(id % 2) * 27) AS day", "id"
    )
    shuffled_df = (
        base_df.union(base_df.filter("id < 9000"))
        .repartition(5, xxhash64("id"))
        .coalesce(1)
    )
    rolling = [
        bag(approx_rolling_distinct(df, ["site"], "day", "id", 28))
        for df in (base_df, shuffled_df)
    ]
    bounds = [
        bag(estimate_distinct_bounds(df, ["site"], "id"))
        for df in (base_df, shuffled_df)
    ]
    assert rolling[0] == rolling[1] and bounds[0] == bounds[1]
    [(_, lower, upper)] = bounds[0]
    assert lower <= 400_000 <= upper and upper - lower <= 40_000
    for _, day, daily_count, rolling_count in rolling[0]:
        assert abs(daily_count / 200_000 - 1) < 0.03
        assert (
            abs(rolling_count / (200_000 if day == date(2025, 1, 1) else 400_000) - 1)
            < 0.03
        )


def test_audience_bounds_contain_exact_size(spark, any_data_dir):
    exact_counts = run_sql(
        any_data_dir,
        """SELECT group_name, count(DISTINCT lower(trim(email, ' ')))
           FROM group_members JOIN fan_contacts USING (account_id)
           WHERE removed_at IS NULL AND opted_in AND contains(email, '@') GROUP BY ALL""",
    )
    sizes = dict(list(bag(exact_counts)))
    bounds = fan_reports.audience_size_bounds(spark, any_data_dir).collect()
    assert len(bounds) == len(sizes)
    for name, lower, upper in bounds:
        assert lower <= sizes[name] <= upper <= lower + 0.1 * sizes[name] + 4


def test_sessions_split_only_on_gaps_over_30_minutes(spark, tmp_path):
    rng, hits = random.Random(5), []
    gaps = [0, 10, 10.000001, 1799.999999, 1800, 1800.000001, 3599, 7200]
    for visitor_id in [1, 2, 3, None]:
        hit_at = datetime(2025, 3, 8, 22)
        for _ in range(150):
            hit_at += timedelta(seconds=rng.choice(gaps))
            event_name = rng.choice(["page_view", "purchase", "scroll", None])
            channel = rng.choice(["ad"] * 5 + [None])
            hits += [
                (
                    len(hits),
                    1,
                    visitor_id,
                    hit_at,
                    event_name,
                    channel,
                    rng.choice([None, 2]),
                )
            ] * rng.choice([1, 2])
    data_dir = write_tables(tmp_path, web_hits=hits)
    report_df = fan_reports.daily_traffic_report(spark, data_dir)
    assert_matches_sql(report_df, data_dir, fan_reports_sql.DAILY_TRAFFIC_REPORT)


def test_timeline_wraps_past_midnight_and_phase_boundaries_are_exact(spark, tmp_path):
    start = datetime(2024, 3, 5, 22, 30)
    boundary_offsets = [(-45, -1), (-45, 0), (15, -1), (15, 0), (105, 0), (105, 1)]
    scans = [
        (
            n,
            n,
            "G1",
            None,
            "admitted",
            start + timedelta(minutes=minutes, microseconds=micros),
        )
        for n, (minutes, micros) in enumerate(boundary_offsets)
    ]
    games = [("late", "G1", "Visitors", start), ("open", None, None, None)]
    data_dir = write_tables(tmp_path, game_schedule=games, gate_scans=scans * 2)
    timeline_df = game_reports.game_timeline(spark, data_dir).drop(
        "productcode", "full_opponent", "event_datetime"
    )
    assert bag(timeline_df) == bag(
        [
            ("late", "Tuesday", "10:30 PM", "9:45 PM", "10:45 PM", "12:15 AM"),
            ("open", *[None] * 5),
        ]
    )
    scans_by_phase = dict(
        game_reports.game_entry_phases(spark, data_dir)
        .select("phase", "n_scans")
        .collect()
    )
    assert scans_by_phase == {
        "before_doors": 1,
        "pregame": 2,
        "in_game": 2,
        "after_close": 1,
    }


def test_load_health_breaks_ties_by_log_id(spark, tmp_path):
    loads = [
        ("a", "t", "write", True, 10, None),
        ("b", "t", "write", True, None, None),
        ("c", "t", "append", False, 99, "first"),
        ("d", "t", "append", True, 5, None),
        ("e", "t", "copy", False, None, None),
        ("f", "never", "append", False, 1, "down"),
    ]
    columns = (
        "log_id",
        "table_name",
        "operation",
        "is_successful",
        "num_rows",
        "error",
    )
    data_dir = write_tables(
        tmp_path,
        load_audit=[dict(zip(columns, load), processed_date=NOON) for load in loads],
    )
    report_df = run_reports.load_health_report(spark, data_dir)
    assert bag(report_df) == bag(
        [
            (None, "t", 5, 2, NOON, 1, 5, None),
            (None, "never", 1, 1, None, 1, None, "down"),
        ]
    )
    assert_matches_sql(report_df, data_dir, run_reports_sql.LOAD_HEALTH_REPORT)
