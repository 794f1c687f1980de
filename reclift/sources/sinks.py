"""Writers for the job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a table folder. The default mode refuses to
    overwrite an existing folder; pass ``mode='overwrite'`` to replace it."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_splits(labelled: DataFrame, path: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Persist train, validation and test as one table partitioned by ``split``,
    so readers of one split prune the others."""
    write_table(labelled, path, fmt=fmt, mode=mode, partition_by=["split"])


def write_ranked_list(ranked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A ranked list as CSV with ``rank, movie_id`` and no scores, in one file."""
    write_table(ranked.select("rank", "movie_id").coalesce(1).sortWithinPartitions("rank"),
                path, fmt="csv", mode=mode)


def write_csv_rows(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Flat rows as headed CSV; refuses an existing folder unless ``overwrite``."""
    write_table(df, path, fmt="csv", mode="overwrite" if overwrite else "errorifexists")
