import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, spark_partition_id

from clubflow.operators.batching import (
    assign_batches,
    assign_byte_batches,
    split_even_parts,
)
from clubflow.operators.ordering import (
    range_partition,
    with_group_row_number,
    with_row_number,
    with_running_total,
)
from clubflow.plans.deliveries import byte_capped_batches
from tests.helpers import bag, make_df, read_input_rows, disable_partition_coalescing


@pytest.fixture(autouse=True)
def several_slices(spark):
    with disable_partition_coalescing(spark):
        yield


def test_row_numbers_match_python_sort(spark):
    keys = [random.Random(n).choice([None, 5, 5, n]) for n in range(2000)]
    df = make_df(spark, "key int", [(key,) for key in keys]).repartition(5)
    numbered_df = with_row_number(df, [asc_nulls_last("key")], total="total")
    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    assert bag(numbered_df) == bag(
        (key, row_no, 2000) for row_no, key in enumerate(sorted_keys, start=1)
    )


def test_group_row_numbers_continue_across_partitions(spark):
    groups = [
        random.Random(n).choice(["hot", "hot", None, "", f"g{n % 50}"])
        for n in range(3000)
    ]
    df = make_df(
        spark, "name string, id int", [(group, n) for n, group in enumerate(groups)]
    ).repartition(5)
    group_counts, expected = Counter(), []
    for n, group in enumerate(groups):
        group_counts[group] += 1
        expected.append((group, n, group_counts[group]))
    assert bag(with_group_row_number(df, ["name"], ["id"])) == bag(expected)


def test_running_total(spark):
    totals_df = with_running_total(
        spark.range(500, numPartitions=3), col("id") % 7, ["id"], "total"
    )
    assert bag(totals_df) == bag(enumerate(accumulate(n % 7 for n in range(500))))


def test_range_partition_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(16_000, numPartitions=16).select(lit(1).alias("key"))
    partition_sizes_df = (
        range_partition(duplicates_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 4000


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(0, {}), (25, {1: 25}), (26, {1: 25, 2: 1})]
)
def test_no_batch_is_empty(spark, n_rows, sizes):
    assert (
        dict(
            assign_batches(spark.range(n_rows), 25, ["id"])
            .groupBy("batch_no")
            .count()
            .collect()
        )
        == sizes
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(300_000, [300_000]), (300_005, [50_000] * 5 + [50_005])]
)
def test_split_even_parts_assigns_remainder_to_last_part(spark, n_rows, sizes):
    grouped_parts = split_even_parts(spark.range(n_rows), ["id"]).groupBy("part_no")
    part_stats_df = grouped_parts.agg(
        F.min("id"), count("*"), F.min("row_no"), F.max("row_no")
    )
    assert bag(part_stats_df) == bag(
        (n + 1, sum(sizes[:n]), size, 1, size) for n, size in enumerate(sizes)
    )


def assert_within_cap(records, max_bytes):
    """Assert that ordered (size, batch_no) `records` form consecutive batches within `max_bytes`, unless single-record."""
    batches = defaultdict(list)
    for size, batch_no in records:
        batches[batch_no].append(size)
    batch_numbers = [batch_no for _, batch_no in records]
    assert batch_numbers == sorted(batch_numbers) and list(batches) == list(
        range(1, len(batches) + 1)
    )
    assert all(sum(sizes) <= max_bytes or len(sizes) == 1 for sizes in batches.values())
    assert len(batches) <= 1 + 3 * sum(size for size, _ in records) / max_bytes


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.integers(0, 20), st.integers(40, 250)), min_size=30, max_size=200
    )
)
@example([101, 1, 100, 100, 1, 87, 14, 0, 300, 0])
@example([])
def test_byte_batches_respect_size_limit(spark, sizes):
    df = make_df(spark, "id int, size bigint", list(enumerate(sizes)))
    batched_rows = assign_byte_batches(df, "size", 100, ["id"]).orderBy("id").collect()
    assert [row.size for row in batched_rows] == sizes
    assert_within_cap([(row.size, row.batch_no) for row in batched_rows], 100)


def test_byte_batches_do_not_depend_on_row_order(spark):
    df = spark.range(1000).withColumn("size", col("id") * 37 % 120)
    assignments = [
        bag(assign_byte_batches(input_df, "size", 100, ["id"]))
        for input_df in (df, df.repartition(7, "size"))
    ]
    assert assignments[0] == assignments[1]


def test_contacts_are_batched_by_byte_size(spark, any_data_dir):
    text_columns = ("email", "first_name", "last_name", "notes")
    sizes = {
        contact["account_id"]: 32
        + sum(len((contact[column] or "").encode()) for column in text_columns)
        for contact in read_input_rows(any_data_dir, "fan_contacts")
    }
    batched_rows = (
        byte_capped_batches(spark, any_data_dir).orderBy("account_id").collect()
    )
    assert [row[:3] for row in batched_rows] == [
        (account_id, size, size > 65_536) for account_id, size in sorted(sizes.items())
    ]
    assert_within_cap(
        [(row.record_bytes, row.batch_no) for row in batched_rows], 65_536
    )
