"""Positions of rows in an ordered sequence, without one-task windows.

A window such as ``row_number() OVER (PARTITION BY user ORDER BY ts)`` sends
every row of a user to one task, and a window with no partition sends the
whole table to one task. When one user (or the whole table) is big, that task
is the job. :func:`ordered_positions` gives the same numbering with the work
spread evenly:

1. ``repartitionByRange`` on ``(group, order...)`` sorts the data into
   partitions of even size; a hot group spans several partitions.
2. Within each sorted partition an Arrow pass numbers the rows of every group
   and counts them (``_lpre``, ``_lcnt``).
   The numbered rows are written once, as a table in the shared work folder.
3. Only groups touching a partition edge can continue in another partition.
   Their per-partition counts are at most two rows per partition. Prefix sums
   over these give each edge group its offset and true size, and are broadcast
   back to the numbered rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reclift.session import fresh_dir, shuffle_partitions


def _emit(batch: pa.RecordBatch, lpre: np.ndarray, lcnt: np.ndarray, edge: np.ndarray,
          schema: pa.Schema) -> pa.RecordBatch:
    cols = list(batch.columns) + [pa.array(lpre, pa.int64()), pa.array(lcnt, pa.int64()),
                                  pa.array(edge, pa.bool_())]
    return pa.RecordBatch.from_arrays(cols, schema=schema)


def _local_positions(group_cols, schema, batches):
    """Number rows per group inside one sorted partition (streaming).

    Only the rows of the group still open at a batch end are held back, so
    memory is bounded by the largest group slice of one partition. Rows of the
    partition's first and last group are flagged as edge rows.
    """
    pending: list[tuple[pa.RecordBatch, np.ndarray]] = []
    pending_key = None
    pending_w = 0
    emitted = False

    def flush(is_last: bool):
        run = 0
        edge = is_last or not emitted
        for b, ws in pending:
            cs = np.cumsum(ws)
            yield _emit(b, run + cs - ws, np.full(len(ws), pending_w, np.int64),
                        np.full(len(ws), edge), schema)
            run += int(cs[-1])

    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in group_cols]
        w = batch.column("_w").to_numpy(zero_copy_only=False).astype(np.int64)
        change = np.zeros(n, dtype=bool)
        for k in keys:
            change[1:] |= k[1:] != k[:-1]
        first_key = tuple(k[0] for k in keys)
        change[0] = (not pending) or first_key != pending_key
        starts = np.flatnonzero(change)
        cut = int(starts[0]) if len(starts) else n
        if cut > 0:
            pending.append((batch.slice(0, cut), w[:cut]))
            pending_w += int(w[:cut].sum())
        if len(starts) == 0:
            continue
        if pending:
            yield from flush(False)
            emitted = True
        last = int(starts[-1])
        if last > cut:
            ws = w[cut:last]
            rel = starts[starts < last] - cut
            sizes = np.add.reduceat(ws, rel)
            gid = np.cumsum(change[cut:last]) - 1
            cs = np.cumsum(ws)
            before_group = (cs - ws)[rel]
            lpre = cs - ws - before_group[gid]
            edge = (gid == 0) if not emitted else np.zeros(len(gid), dtype=bool)
            yield _emit(batch.slice(cut, last - cut), lpre, sizes[gid].astype(np.int64), edge, schema)
            emitted = True
        pending = [(batch.slice(last), w[last:])]
        pending_w = int(w[last:].sum())
        pending_key = tuple(k[last] for k in keys)
    if pending:
        yield from flush(True)


def ordered_positions(df: DataFrame, group_cols: list[str], order: list[Column],
                      weight: str | None = None, num_partitions: int | None = None,
                      pos_col: str = "pos", total_col: str = "group_total") -> DataFrame:
    """Add each row's position within its group and the group's size.

    ``pos`` is the summed weight (1 per row by default) of the rows before it
    in ``order``; with unit weights it is the 0-based row number. ``order``
    must make the order total within a group. Group keys must not be null;
    an empty ``group_cols`` numbers the whole table as one group.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    gcols = list(group_cols)
    base = df
    if not gcols:
        base = base.withColumn("_grp", F.lit(0))
        gcols = ["_grp"]
    base = base.withColumn("_w", (F.col(weight) if weight else F.lit(1)).cast("long"))
    sort_exprs = [F.col(c).asc() for c in gcols] + list(order)
    tagged = (base.repartitionByRange(parts, *sort_exprs)
              .withColumn("_pid", F.spark_partition_id())
              .sortWithinPartitions(*sort_exprs))
    out_schema = T.StructType(tagged.schema.fields + [
        T.StructField("_lpre", T.LongType()), T.StructField("_lcnt", T.LongType()),
        T.StructField("_edge", T.BooleanType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
    # The numbered rows are written once and read twice. Planned twice, they could
    # be dealt to other partitions the second time, and offsets would not fit.
    path = fresh_dir(spark, "ordered-positions")
    tagged.mapInArrow(partial(_local_positions, gcols, arrow_schema), out_schema).write.parquet(path)
    local = spark.read.schema(out_schema).parquet(path)
    edge_counts = (local.where("_edge").groupBy("_pid", *gcols)
                   .agg(F.max("_lcnt").alias("_cnt")))
    by_group = Window.partitionBy(*gcols)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = edge_counts.select(
        "_pid", *gcols,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0).cast("long")).alias("_off"),
        F.sum("_cnt").over(by_group).alias("_gtot"))
    # At most two edge groups per partition: a broadcast bounded by 2 * parts rows.
    joined = local.join(F.broadcast(offsets), ["_pid", *gcols], "left")
    out = (joined
           .withColumn(pos_col, F.col("_lpre") + F.coalesce(F.col("_off"), F.lit(0).cast("long")))
           .withColumn(total_col, F.coalesce(F.col("_gtot"), F.col("_lcnt")))
           .drop("_lpre", "_lcnt", "_off", "_gtot", "_pid", "_w", "_edge"))
    if not group_cols:
        out = out.drop("_grp")
    return out


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def dense_index(df: DataFrame, col: str, pos_col: str = "pos",
                num_partitions: int | None = None) -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based ascending position."""
    ids = df.select(col).where(F.col(col).isNotNull()).distinct()
    out = ordered_positions(ids, [], [F.col(col).asc()], pos_col=pos_col,
                            total_col="_n", num_partitions=num_partitions)
    return out.select(col, F.col(pos_col).cast("int").alias(pos_col))


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str,
                    probs: list[float], names: list[str] | None = None) -> DataFrame:
    """Exact quantiles per group, interpolating linearly between order statistics.

    The quantile at ``p`` sits at 0-based position ``p * (n - 1)`` of the
    sorted non-null, non-NaN values. Values are first counted per distinct
    value (a partial aggregate), then positioned with :func:`ordered_positions`,
    so neither a large group nor many repeats lands in one task.
    """
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    v = F.col(value)
    clean = df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
    counts = clean.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = ordered_positions(counts, group_cols, [v.asc()], weight="_n",
                               pos_col="_pre", total_col="_tot")
    aggs = [F.first("_tot").alias("_tot")]

    def inside(k: Column) -> Column:
        return (F.col("_pre") <= k) & (k < F.col("_pre") + F.col("_n"))

    for p, name in zip(probs, names):
        t = F.lit(p) * (F.col("_tot") - 1)
        lo, hi = F.floor(t), F.ceil(t)
        aggs.append(F.max(F.when(inside(lo), v)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(inside(hi), v)).alias(f"_{name}_hi"))
        aggs.append(F.max(t - lo).alias(f"_{name}_frac"))
    grouped = placed.groupBy(*group_cols).agg(*aggs) if group_cols else placed.agg(*aggs)
    cols = [F.col(c) for c in group_cols]
    for name in names:
        lo = F.col(f"_{name}_lo").cast("double")
        hi = F.col(f"_{name}_hi").cast("double")
        cols.append((lo + F.col(f"_{name}_frac") * (hi - lo)).alias(name))
    return grouped.select(*cols)
