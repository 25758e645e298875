"""Table models for schema validation and data quality checks."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    raise_error,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from clubflow.functions.names import column, quoted
from clubflow.operators.columns import union_by_name
from clubflow.operators.joins import build_lookup_table
from clubflow.storage import materialize_with_metrics, create_empty_df

_REPORT_SCHEMA = "check_name string, n_rows bigint, n_failed bigint, passed boolean"


class ValidationError(ValueError):
    """Raised when a table does not conform to its model."""


def not_null_checks(*names: str) -> dict[str, str]:
    """Build a NOT NULL check for each column, with names such as 'email_filled'."""
    return {f"{name}_filled": f"{quoted(name)} IS NOT NULL" for name in names}


def raise_on_failures(failure_counts: Mapping[str, int]) -> None:
    failures = [f"{name} ({n} rows)" for name, n in sorted(failure_counts.items()) if n]
    if failures:
        raise ValidationError("failed checks: " + ", ".join(failures))


@dataclass(frozen=True)
class Model:
    """The schema and constraints of a table.

    columns: Spark type by column name, in column order.
    checks: SQL predicate by check name. As with SQL CHECK constraints, a null result passes.
    unique: unique key columns by check name. Rows with a null in the key pass.
    optional: columns that may be missing.
    strict: whether to reject columns not declared in the model.
    """

    columns: Mapping[str, str]
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    optional: Collection[str] = ()
    strict: bool = False

    def with_columns(self, **columns: str) -> "Model":
        return replace(self, columns={**self.columns, **columns})

    def project(
        self, df: DataFrame, fill: bool = False, coerce: bool = False
    ) -> DataFrame:
        """Select the model's columns in order, casting those declared as strings.

        With `fill`, missing optional columns are added as nulls. With `coerce`, every column is cast
        to its declared type, and an invalid value fails the job.
        """
        actual_types, selected_cols = dict(df.dtypes), []
        for name, dtype in self.columns.items():
            if name not in actual_types:
                if fill and name in self.optional:
                    selected_cols.append(lit(None).cast(dtype).alias(name))
            elif actual_types[name] != dtype and (coerce or dtype == "string"):
                selected_cols.append(cast_or_fail(name, dtype))
            else:
                selected_cols.append(quoted(name))
        return df.select(*selected_cols)

    def require_schema(self, df: DataFrame) -> DataFrame:
        """Raise if the column names or types do not match the model. Does not read any data."""
        actual_types, errors = dict(df.dtypes), []
        for name, dtype in self.columns.items():
            if name not in actual_types:
                if name not in self.optional:
                    errors.append(f"{name} is missing")
            elif (
                actual_types[name] != dtype
                and actual_types[name] != DataType.fromDDL(dtype).simpleString()
            ):
                errors.append(f"{name} is {actual_types[name]}, not {dtype}")
        if self.strict:
            errors += [
                f"{name} is not expected"
                for name in actual_types
                if name not in self.columns
            ]
        if errors:
            raise ValidationError("; ".join(errors))
        return df

    def failure_counts(self) -> dict[str, Column]:
        """Map each row-level check to an aggregate expression that counts its failing rows."""
        return {
            name: expr(f"count_if(NOT ({predicate}))")
            for name, predicate in self.checks.items()
        }

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per check with `check_name`, `n_rows`, `n_failed` and `passed`.

        All row-level checks run in a single pass. Each unique constraint adds an aggregation by key.
        """
        self.require_schema(df)
        report_dfs = [
            _check_uniqueness(df, name, keys) for name, keys in self.unique.items()
        ]
        if self.checks:
            count_exprs = [
                count.alias(name) for name, count in self.failure_counts().items()
            ]
            totals_df = df.agg(F.count("*").alias("n_rows"), *count_exprs)
            report_dfs.append(
                totals_df.unpivot("n_rows", None, "check_name", "n_failed")
            )
        if not report_dfs:
            return create_empty_df(df.sparkSession, _REPORT_SCHEMA)
        return union_by_name(report_dfs).selectExpr(
            "check_name", "n_rows", "n_failed", "n_failed = 0 AS passed"
        )

    def validate(self, df: DataFrame) -> DataFrame:
        """Check every row and raise on any violation."""
        self.require_schema(df)
        if self.checks or self.unique:
            raise_on_failures(
                dict(self.report(df).select("check_name", "n_failed").collect())
            )
        return df

    def checked_copy(self, df: DataFrame) -> DataFrame:
        """Validate a DataFrame while materializing it, to avoid expensive recomputation."""
        materialized_df, metrics = materialize_with_metrics(
            self.require_schema(df), _rows=F.count("*"), **self.failure_counts()
        )
        return self.finish_validation(materialized_df, metrics)

    def finish_validation(
        self, materialized_df: DataFrame, metrics: Mapping[str, int]
    ) -> DataFrame:
        """Raise on nonzero `failure_counts` observed during a write, then check uniqueness."""
        raise_on_failures(
            {check_name: metrics[check_name] for check_name in self.checks}
        )
        return replace(self, checks={}).validate(materialized_df)

    def with_failed_checks(
        self, df: DataFrame, output_col: str = "failed_checks"
    ) -> DataFrame:
        """Add a column with the sorted names of the checks that each row fails."""
        input_cols = [quoted(name) for name in self.require_schema(df).columns]
        failure_exprs = [
            when(~expr(predicate), check_name)
            for check_name, predicate in self.checks.items()
        ]
        for index, (check_name, keys) in enumerate(self.unique.items()):
            count_col = f"_copies_{index}"
            duplicates_df = build_lookup_table(
                df, keys, **{count_col: F.count("*")}
            ).filter(f"{count_col} > 1")
            df = df.join(duplicates_df, list(keys), "left")
            failure_exprs.append(when(col(count_col).isNotNull(), check_name))
        failed_checks = sort_array(
            array_compact(array(*failure_exprs).cast("array<string>"))
        )
        return df.select(*input_cols, failed_checks.alias(output_col))


def cast_or_fail(name: str, type_name: str) -> Column:
    """Cast a column and fail the job on invalid values, regardless of the session's ANSI mode."""
    value = column(name)
    cast_value = value.try_cast(type_name)
    cast_error = raise_error(f"a value of {name} is not a {type_name}")
    return (
        when(value.isNotNull() & cast_value.isNull(), cast_error)
        .otherwise(cast_value)
        .alias(name)
    )


def _check_uniqueness(df: DataFrame, check_name: str, keys: Sequence[str]) -> DataFrame:
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    return (
        df.groupBy(*map(quoted, keys))
        .agg(F.count("*").alias("_n"))
        .agg(
            lit(check_name).alias("check_name"),
            expr("coalesce(sum(_n), 0) AS n_rows"),
            expr(
                f"coalesce(sum(_n) FILTER (WHERE _n > 1 AND {keys_not_null}), 0) AS n_failed"
            ),
        )
    )


def draw_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform random sample of `size` rows, or all rows if there are fewer.

    Selects the lowest hashes of a unique `key`, so a given seed returns the same rows under any
    partitioning. Hashes more than ten standard deviations above the expected cutoff are filtered
    out first, leaving little more than `size` rows to sort.
    """
    fraction = (size + 10 * math.sqrt(size) + 50) / max(df.count(), 1)
    key_hash = xxhash64(lit(seed), key)
    if fraction < 1:
        df = df.filter(key_hash <= int(fraction * 2**64) - 2**63)
    return df.orderBy(key_hash, key).limit(size)
