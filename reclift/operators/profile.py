"""Table profiling: numeric and text summaries, value counts, missing values.

Each summary runs over a long ``(table_name, column_name, value)`` frame, so
one plan covers any number of columns and every statistic is a partial
aggregate; quantiles are exact and computed without gathering a column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reclift.operators.ordering import exact_quantiles

KEYS = ["table_name", "column_name"]


def column_keys(spark, columns: list[tuple[str, str]]) -> DataFrame:
    """The profiled ``(table_name, column_name)`` pairs, so that a column with
    no non-null value still gets its row."""
    return spark.createDataFrame(columns, "table_name string, column_name string")


def long_values(sources: list[tuple[str, DataFrame, str]], cast: str) -> DataFrame:
    """Stack ``(table_name, column_name, value)`` from ``(name, df, column)`` triples."""
    parts = [df.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                       F.col(col).cast(cast).alias("value"))
             for name, df, col in sources]
    return reduce(DataFrame.unionByName, parts)


def describe_numeric(values: DataFrame, keys: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    NULL and NaN are skipped. The mean is summed in decimal so it is exact for
    values with up to eight decimals; the deviation is taken around that mean
    (two passes) rather than from raw sums of squares.
    """
    v = F.col("value")
    clean = values.where(v.isNotNull() & ~F.isnan(v))
    first = clean.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(v.cast("decimal(38,8)")) / F.count(F.lit(1))).cast("double").alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    # One row per profiled column: a broadcast bounded by the column count.
    dev = (clean.join(F.broadcast(first.select(*KEYS, "mean", "n")), KEYS)
           .groupBy(*KEYS)
           .agg(F.sum((v - F.col("mean")) * (v - F.col("mean"))).alias("_ss"),
                F.first("n").alias("_n")))
    std = F.when(F.col("_n") >= 2, F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
    quart = exact_quantiles(clean, KEYS, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return (keys.join(first, KEYS, "left").join(dev.select(*KEYS, std.alias("std")), KEYS, "left")
            .join(quart, KEYS, "left")
            .select(*KEYS, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std", "min",
                    "q25", "q50", "q75", "max"))


def value_counts(values: DataFrame) -> DataFrame:
    """``(keys..., value, n)`` for every non-null value."""
    return (values.where(F.col("value").isNotNull())
            .groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias("n")))


def describe_text(values: DataFrame, keys: DataFrame) -> DataFrame:
    """Non-null count, distinct count, most frequent value and its count.

    Ties for the most frequent value go to the smallest value in binary
    (UTF-8 byte) order, which is Spark's default string order.
    """
    counts = value_counts(values)
    summary = (counts.groupBy(*KEYS)
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
                    F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
                    F.max("n").alias("freq")))
    return (keys.join(summary, KEYS, "left")
            .select(*KEYS, F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "top", "freq"))


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows and missing values (NULL, or NaN in floating columns) per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                           F.col(f.name).alias("n_null"))
                                  for f in df.schema.fields]))
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"),
                       stacked.alias("_c")).select(
        "table_name", "_c.column_name", "n_rows", F.col("_c.n_null").cast("long").alias("n_null"))


def distinct_counts(values: DataFrame, keys: DataFrame) -> DataFrame:
    found = (values.where(F.col("value").isNotNull()).groupBy(*KEYS)
             .agg(F.count_distinct("value").alias("n_distinct")))
    return keys.join(found, KEYS, "left").select(
        *KEYS, F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def preview(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-n), as JSON text."""
    return (df.orderBy(*order).limit(n)
            .select(F.to_json(F.struct(*df.columns)).alias("row")))


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is missing (NULL, or NaN for floating columns)."""
    c = F.col(col)
    missing = c.isNull()
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(c)
    return df.where(missing)
