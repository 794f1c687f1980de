"""A table of current ratings into which a stream merges its batches.

The table is kept in runs. A run holds the newest version of every pair in a stretch
of batches. Batch ``b`` absorbs the runs right before it so that the stretches have
lengths of powers of two, as a binary counter carries: after a thousand batches the
table has at most ten runs, and no rating was rewritten more than ten times. Which runs
a batch reads and writes follows from its number alone, so a batch that is run again
after a failure gives the same table.

Absorbed runs are not deleted. Whoever owns the folder may remove every run that
:meth:`MergedRatings.runs` no longer lists and that no reader uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.session import path_exists

SCHEMA = "user_id long, movie_id long, version long"


def runs_of(n_batches: int) -> list[tuple[int, int]]:
    """First and last batch of each run that the first ``n_batches`` leave, newest run first."""
    runs = []
    while n_batches:
        length = n_batches & -n_batches
        runs.append((n_batches - length, n_batches - 1))
        n_batches -= length
    return runs


def newest(parts: list[DataFrame]) -> DataFrame:
    """The greatest version of each user and movie."""
    return reduce(DataFrame.unionByName, parts).groupBy("user_id", "movie_id").agg(F.max("version").alias("version"))


class MergedRatings:
    """Current ratings ``user_id, movie_id, version`` in a folder; a greater version is newer."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _run(self, last: int) -> str:
        return f"{self.folder}/run-{last}"

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]]) -> list[DataFrame]:
        return [spark.read.schema(SCHEMA).parquet(self._run(last)) for _, last in runs]

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the rows of batch ``batch_id``; batches are numbered from 0 without gaps."""
        spark, (first, _) = batch.sparkSession, runs_of(batch_id + 1)[0]
        absorbed = [run for run in runs_of(batch_id) if run[0] >= first]
        newest([batch, *self._read(spark, absorbed)]).write.mode("overwrite").parquet(self._run(batch_id))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as it was before batch ``batch_id``."""
        parts = self._read(spark, runs_of(batch_id))
        return newest(parts) if parts else spark.createDataFrame([], SCHEMA)

    def n_batches(self, spark: SparkSession) -> int:
        """Batches merged so far, found by doubling and halving steps."""
        def merged(count: int) -> bool:
            return path_exists(spark, f"{self._run(count - 1)}/_SUCCESS")

        high = 1
        while merged(high):
            high *= 2
        low = high // 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if merged(middle) else (low, middle)
        return low

    def runs(self, spark: SparkSession) -> list[str]:
        """Folders that make up the current table."""
        return [self._run(last) for _, last in runs_of(self.n_batches(spark))]

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table."""
        return self.before(spark, self.n_batches(spark))
