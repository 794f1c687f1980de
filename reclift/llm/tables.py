"""Shared helpers: reading text tables, word rules and intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.session import stored

#: A word is a maximal run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, as it is stored."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(doc_id: Column, parts: int) -> Column:
    """A stable part number of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a variation of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not among ``ids`` (one column).

    All columns are returned as they are; rows without an id stay.
    """
    key = free_name(docs, "removed_id")
    ids = ids.toDF(key)
    return docs.join(ids, docs["doc_id"] == ids[key], "left_anti")


def slices(batches: Iterable[pa.RecordBatch], text: str,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of ``text``.

    Rows are never cut, so one very long text makes a slice of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start, size = 0, 0
        lengths = pc.binary_length(column).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < len(lengths):
            yield batch.slice(start)
