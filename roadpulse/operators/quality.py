"""Data-quality checks: each returns the offending rows or violation counts,
where a database would reject the row. Nulls pass value and range rules,
as SQL CHECK constraints do."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keys (all non-null) held by more than one row, with their count."""
    keys = list(keys)
    nn = df
    for k in keys:
        nn = nn.where(F.col(k).isNotNull())
    return nn.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb")).where(F.col("nb") > 1)


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column with its null count, all counted in one pass."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("colonne"), F.col(c).cast("bigint").alias("nb_nuls"))
                               for c in cols]))
    return counts.select(stack)


def not_accepted(df: DataFrame, column: str, accepted: Iterable[str]) -> DataFrame:
    """Rows whose value is not in the accepted set (case-sensitive); null passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))


def counted(df: DataFrame, conditions: dict[str, Column], name: str, count: str) -> DataFrame:
    """(``name``, ``count``): per named condition the rows where it is true, all
    counted in one pass. Null is not true."""
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, cond in enumerate(conditions.values())])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(key).alias(name), F.col(f"r{i}").cast("bigint").alias(count))
                                            for i, key in enumerate(conditions)])))


def rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Per named rule, the rows where it is false (null passes)."""
    return counted(df, {name: ~cond for name, cond in rules.items()}, "regle", "nb_violations")
