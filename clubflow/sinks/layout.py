"""Physical table layouts: partitioning, bucketing and sort order."""

import json
import math
from bisect import bisect
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    regexp_extract,
)

from clubflow.functions.names import column, quoted
from clubflow.operators.ordering import range_partition
from clubflow.storage import generate_unique_name

DISTRIBUTION_STYLES = ("even", "all")
# Internal partition column for partitioned tables. It is not part of their logical schema.
PART_COLUMN = "_part"

_LAYOUT_PROPERTY = "clubflow.layout"
_NULL_RANGE, _FIRST_RANGE = -(2**63), 1 - 2**63
_TASKS_PER_RANGE = 4
_MAX_RANGES_PER_WRITE = 4096
_ROWS_PER_SLICE = 4_000_000


@dataclass(frozen=True)
class TableLayout:
    """Default layout: rows are written without repartitioning or sorting."""

    @property
    def range_key(self) -> str | None:
        """The range partition key, if any, used to limit a rewrite to the affected partitions."""
        return None

    def sized_for(self, df: DataFrame) -> "TableLayout":
        """Return the layout with any unspecified sizes derived from `df`."""
        return self

    def arrange(self, df: DataFrame) -> DataFrame:
        return df

    def write(self, arranged_df: DataFrame, folder: str, database: str) -> None:
        arranged_df.write.parquet(folder)

    @property
    def clause(self) -> str:
        """The CREATE TABLE clause for this layout."""
        return ""

    @property
    def properties(self) -> dict[str, str]:
        """The layout serialized as catalog table properties."""
        return {
            _LAYOUT_PROPERTY: json.dumps({"kind": type(self).__name__, **asdict(self)})
        }


def parse_table_layout(properties: Mapping[str, str]) -> TableLayout | None:
    """Parse the layout from catalog table properties. Return None for tables not created by clubflow."""
    if _LAYOUT_PROPERTY not in properties:
        return None
    settings = json.loads(properties[_LAYOUT_PROPERTY])
    layout_classes = {
        cls.__name__: cls for cls in (TableLayout, Distribution, KeyRanges)
    }
    return layout_classes[settings.pop("kind")](**settings)


@dataclass(frozen=True)
class KeyRanges(TableLayout):
    """Range partitioning by id, so that an upsert rewrites only the affected partitions.

    Each range is identified by its lower bound. A table starts with the given `bounds`, usually none.
    When a rewritten range reaches twice `target_bytes`, it is split at its quantiles. The number of
    partitions therefore scales with table size, regardless of how dense or sparse the ids are.
    """

    key: str
    bounds: Sequence[int] = ()
    target_bytes: int = 512 * 1024**2

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "bounds",
            tuple(sorted({bound for bound in self.bounds if bound > _FIRST_RANGE})),
        )

    @property
    def range_key(self) -> str | None:
        return self.key if self.bounds else None

    @property
    def starts(self) -> tuple[int, ...]:
        return _NULL_RANGE, _FIRST_RANGE, *self.bounds

    def range_start(self) -> Column:
        """Return the lower bound of each row's range, found by binary search."""
        starts_sql = f"array({', '.join(f'{start:d}L' for start in self.starts)})"
        strides_sql = ", ".join(
            str(2**power)
            for power in reversed(range((len(self.starts) - 1).bit_length()))
        )
        step_sql = f"if(get({starts_sql}, _place + _stride) <= {quoted(self.key)}, _place + _stride, _place)"
        index_sql = (
            f"aggregate(array({strides_sql}), 0, (_place, _stride) -> {step_sql})"
        )
        if not self.bounds:
            index_sql = f"if({quoted(self.key)} >= {_FIRST_RANGE}L, 1, 0)"
        return expr(f"{starts_sql}[{index_sql}] AS {PART_COLUMN}")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Salt rows to spread each range and hot key over a few tasks. Rebalancing adds more if needed."""
        if not self.bounds:
            return self.in_place(df)
        salt = expr(
            f"pmod(xxhash64({quoted(self.key)}, spark_partition_id()), {_TASKS_PER_RANGE})"
        )
        salted_df = self.in_place(df).withColumn("_lane", salt)
        return salted_df.hint("rebalance", PART_COLUMN, "_lane").drop("_lane")

    def in_place(self, df: DataFrame) -> DataFrame:
        """Like `arrange`, but without a shuffle, for rows read directly from the table's own files."""
        return df.select("*", self.range_start())

    def split(
        self, stored_df: DataFrame, range_bytes: Mapping[int, int]
    ) -> "KeyRanges":
        """Return the layout with additional bounds that split the oversized stored ranges."""
        target_bytes = max(
            self.target_bytes, sum(range_bytes.values()) // _MAX_RANGES_PER_WRITE
        )
        oversized = {
            start: size
            for start, size in range_bytes.items()
            if size >= 2 * target_bytes and start != _NULL_RANGE
        }
        if not oversized:
            return self
        n_splits = sum(oversized.values()) // target_bytes
        probabilities = [i / n_splits for i in range(1, n_splits)]
        quantiles = percentile_approx(
            column(self.key).cast("bigint"), probabilities, 100 * n_splits
        )
        candidate_bounds = (
            stored_df.filter(col(PART_COLUMN).isin(*oversized))
            .agg(quantiles)
            .first()[0]
        )
        # Quantiles are computed as doubles, so precision loss can move one into a range not being rewritten.
        new_bounds = [
            bound
            for bound in candidate_bounds
            if self.starts[bisect(self.starts, bound) - 1] in oversized
        ]
        return replace(self, bounds=[*self.bounds, *new_bounds])

    def write(self, arranged_df: DataFrame, folder: str, database: str) -> None:
        arranged_df.write.partitionBy(PART_COLUMN).parquet(folder)

    @property
    def clause(self) -> str:
        return f"PARTITIONED BY ({PART_COLUMN} bigint)"


@dataclass(frozen=True)
class Distribution(TableLayout):
    """Bucket rows by `key` into `n_slices` buckets, so that joins on the key avoid a shuffle.

    Without a key, `style` applies: 'even' spreads rows over `n_slices` files, and 'all' marks a small
    table to be broadcast in joins.

    The default is one bucket per few million rows, and at least one per core. With the 'even' style,
    file sizes default to the partition sizes chosen by adaptive query execution.
    """

    key: str | None = None
    style: str = "even"
    sort_by: Sequence[str] = ()
    n_slices: int | None = None

    def __post_init__(self) -> None:
        if self.key is None and self.style not in DISTRIBUTION_STYLES:
            raise ValueError(
                f"without a key the style must be one of {DISTRIBUTION_STYLES}, not {self.style!r}"
            )
        if self.n_slices is not None and self.n_slices < 1:
            raise ValueError("a table has at least one slice")

    def sized_for(self, df: DataFrame) -> "Distribution":
        if self.n_slices or not self.key:
            return self
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return replace(
            self, n_slices=max(2, n_cores, math.ceil(df.count() / _ROWS_PER_SLICE))
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows for writing.

        With a key, rows are range-partitioned by bucket and sort key instead of one bucket per task.
        A skewed bucket is thus written by many tasks, as consecutive files in sort order.
        """
        if self.key:
            # Matches the hash function Spark uses to assign buckets.
            bucket_id = pmod(F.hash(self.key), lit(self.n_slices))
            return range_partition(df, [bucket_id, *self.sort_by])
        if self.style == "even":
            df = (
                df.repartition(self.n_slices) if self.n_slices else df.hint("rebalance")
            )
        return df.sortWithinPartitions(*self.sort_by) if self.sort_by else df

    def write(self, arranged_df: DataFrame, folder: str, database: str) -> None:
        if not self.key:
            arranged_df.write.parquet(folder)
            return
        # Bucketed writes require a table. This one is external, so dropping it keeps the files.
        temp_table = f"{quoted(database)}.{generate_unique_name('buckets')}"
        writer = arranged_df.write.format("parquet").bucketBy(self.n_slices, self.key)
        if self.sort_by:
            writer = writer.sortBy(*self.sort_by)
        try:
            writer.option("path", folder).saveAsTable(temp_table)
        finally:
            arranged_df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")

    @property
    def clause(self) -> str:
        if not self.key:
            return ""
        sort_clause = (
            f"SORTED BY ({', '.join(map(quoted, self.sort_by))})"
            if self.sort_by
            else ""
        )
        return f"CLUSTERED BY ({quoted(self.key)}) {sort_clause} INTO {self.n_slices} BUCKETS"


def with_storage_position(df: DataFrame) -> DataFrame:
    """Add the 1-based `slice_no` (bucket) and `row_no` (position in the bucket) to a bucketed table.

    Each file name encodes its bucket id and the id of the task that wrote it. Task ids increase with
    the sort key.
    """
    rows_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy("slice_no").orderBy("_task", "_file")
    )
    file_offsets_df = (
        rows_df.groupBy("_file")
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "slice_no": regexp_extract("_file", r"_(\d+)\.c\d+", 1).cast("int") + 1,
                "_task": regexp_extract("_file", r"\Apart-(\d+)", 1).cast("int"),
            }
        )
        .select("_file", "slice_no", (cumulative_rows - col("_rows")).alias("_before"))
    )
    return rows_df.join(file_offsets_df, "_file").selectExpr(
        *map(quoted, df.columns), "slice_no", "_before + _index + 1 AS row_no"
    )
