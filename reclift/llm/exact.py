"""Exact duplicates through an extendible-hash index on shared files.

Every document gets a 64-bit key of its normalised text, written to shared files.
A directory over the leading bits of the keys doubles until no bucket is overfull (a
key with many copies cannot be split and stays whole), and names the bucket by which
entries are grouped. Each key forms a chain led by its largest id, and the bytes of
every other member are compared with the leader's. Members that only collide with
it form the next chain of that key, until none are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclift.llm.tables import lower_ascii, stored, without

#: The directory has at most 2 ** MAX_DEPTH slots, whatever the input.
MAX_DEPTH = 12


def directory(slot_rows: dict[int, int], bucket_rows: int) -> list[int]:
    """Bucket number of each slot, splitting buckets of over ``bucket_rows`` rows.

    A bucket covers all slots that share its leading bits. It starts as one
    bucket for everything and splits on the next bit while it is overfull.
    """
    slots = 1 << MAX_DEPTH
    sums = [0]
    for slot in range(slots):
        sums.append(sums[-1] + slot_rows.get(slot, 0))
    table, number, open_ranges = [0] * slots, 0, [(0, slots)]
    while open_ranges:
        low, high = open_ranges.pop()
        if high - low > 1 and sums[high] - sums[low] > bucket_rows:
            middle = (low + high) // 2
            open_ranges += [(middle, high), (low, middle)]
        else:
            table[low:high] = [number] * (high - low)
            number += 1
    return table


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def exact_copies(docs: DataFrame, *, bucket_rows: int = 100_000, key=text_key) -> DataFrame:
    """Which documents are copies, and which one of each group stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Returns one row per ``doc_id``: doc_id, keep_id (the group's
    largest id), group_size, kept, text_sha256 of the normalised text. Where
    rows repeat an id, the text with the largest key stands for it; rows
    without an id are left out. Other columns are neither read nor returned.
    ``key`` maps a text column to a long and may be weak: collisions cost time only.
    """
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    normal = docs.where("doc_id is not null").select("doc_id", text.alias("normal"))
    entries = stored(
        normal.select("doc_id", key(F.col("normal")).alias("key"), F.sha2("normal", 256).alias("sha"))
        .groupBy("doc_id").agg(F.max(F.struct("key", "sha")).alias("e"))
        .select("doc_id", "e.key", F.col("e.sha").alias("text_sha256")), "hash-entries")
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    counts = entries.groupBy(slot.alias("slot")).count().collect()
    table = directory({r["slot"]: r["count"] for r in counts}, bucket_rows)
    bucket = F.element_at(F.array(*[F.lit(b) for b in table]), slot + 1) if max(table) else F.lit(0)
    index = entries.withColumn("bucket", bucket)

    open_entries, groups = index, None
    while True:
        chains = (open_entries.groupBy("bucket", "key")
                  .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")).where("n > 1")
                  .select(F.col("bucket").alias("b"), F.col("key").alias("k"), "keep_id"))
        members = (open_entries.join(chains, (F.col("bucket") == F.col("b")) & (F.col("key") == F.col("k")))
                   .where("doc_id <> keep_id").select("doc_id", "keep_id", "bucket", "key", "text_sha256"))
        compared = stored(_compare(members, normal), "hash-chain")
        same = compared.where("same").select("doc_id", "keep_id")
        groups = same if groups is None else groups.unionByName(same)
        differing = compared.where("not same").drop("same", "keep_id")
        if differing.isEmpty():
            break
        open_entries = differing
    sizes = groups.groupBy("keep_id").agg((F.count("*") + 1).alias("size")).withColumnRenamed("keep_id", "leader")
    member = groups.select(F.col("doc_id").alias("member_id"), "keep_id")
    return (entries.join(member, F.col("doc_id") == F.col("member_id"), "left")
            .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
            .join(sizes, F.col("keep_id") == F.col("leader"), "left")
            .select("doc_id", "keep_id", F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def _compare(members: DataFrame, normal: DataFrame) -> DataFrame:
    """``members`` with ``same``: whether their bytes are those of ``keep_id``."""
    own = normal.select(F.col("doc_id").alias("own_id"), F.col("normal").alias("own"))
    led = normal.select(F.col("doc_id").alias("led_id"), F.col("normal").alias("led"))
    return (members.join(own, F.col("doc_id") == F.col("own_id"))
            .join(led, F.col("keep_id") == F.col("led_id"))
            .groupBy("doc_id", "keep_id", "bucket", "key", "text_sha256")
            .agg(F.max(F.col("own") == F.col("led")).alias("same")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return without(docs, exact_copies(docs).where("not kept").select("doc_id"))
