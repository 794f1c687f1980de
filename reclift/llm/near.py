"""Near duplicates by Jaccard similarity of word shingles, with signature trees.

Documents are first gathered in candidate groups by banded minimum hashes, with
enough bands that a pair right at the threshold is missed once in a million
times, and more similar pairs practically never. In each group (large ones are
cut into blocks) a signature tree is built, whose nodes hold the OR of their
members' bitmaps and the range of set sizes. Pairs of nodes are visited
together and dropped once even the largest possible overlap would be too small;
what is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclift.llm.components import components
from reclift.llm.hashing import SpanHasher, lower_bytes, mix
from reclift.llm.tables import slices, stored, without

LEAF = 64
ROWS = 8
MISSED = 1e-6
#: Largest number of sets compared in one block of a group.
BLOCK = 1000
#: Bits that mark wanted documents, and bytes in one of Spark's bitmaps.
MARKS, BUCKET_BYTES = 1 << 27, 4096
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's run starts.

    Words are runs of characters other than ASCII white space, after
    lower-casing A-Z. A text with fewer than ``width`` words has its whole
    sequence as one shingle; one without words has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    data = lower_bytes(np.frombuffer(b" ".join(raw) + b" ", np.uint8))
    space = np.concatenate([[True], _SPACE[data]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:]) if len(starts) else starts
    words = SpanHasher(data).spans(starts, ends)
    limits = np.cumsum([len(r) + 1 for r in raw])
    first = np.concatenate([[0], np.searchsorted(starts, limits)])
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(raw)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
    length = np.minimum(counts, width)[owner]
    hashed = np.zeros(len(owner), np.uint64)
    for k in range(width):
        inside = length > k
        hashed[inside] = mix(hashed[inside] * np.uint64(0x9E3779B97F4A7C15) + words[at[inside] + k])
    order = np.lexsort((hashed, owner))
    hashed, owner = hashed[order], owner[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
    hashed, owner = hashed[fresh], owner[fresh]
    return hashed, np.searchsorted(owner, np.arange(len(raw) + 1))


def band_count(percent: int) -> int:
    """Bands that leave two sets of just ``percent`` % similarity apart once in a million times."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def band_keys(hashed: np.ndarray, cuts: np.ndarray, bands: int) -> np.ndarray:
    """Keys of each set, one column per band: hashes of ROWS minima under random orders."""
    filled = np.flatnonzero(np.diff(cuts))
    items = (mix(hashed) >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(5).integers(1, 1 << 31, (bands * ROWS, 2), dtype=np.uint32) * 2 + 1
    keys = np.zeros((len(cuts) - 1, bands), np.uint64)
    for band in range(bands):
        key = np.full(len(filled), band + 1, np.uint64)
        for factor, shift in factors[band * ROWS:(band + 1) * ROWS]:
            order = items * factor
            order ^= order >> np.uint32(15)
            order *= shift
            key = mix(key + np.minimum.reduceat(order, cuts[filled])) if len(filled) else key
        keys[filled, band] = key
    return keys


def bitmap_words(sets: list[np.ndarray]) -> int:
    """64-bit words of a bitmap that the largest set fills to a quarter, 1,024 words at most."""
    return min(1024, 1 << max(4, (max(map(len, sets)) // 16).bit_length()))


class SignatureTree:
    """Tree over sets: OR of bitmaps, surplus and size range per node.

    ``surplus`` is by how much a set can exceed its number of bits. The overlap
    of a set below node a with one below node b is at most the number of bits that
    both nodes have, plus the smaller surplus.
    """

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, words: int):
        sizes = np.array([len(sets[i]) for i in members])
        lead = np.array([sets[i][0] if len(sets[i]) else 0 for i in members], np.uint64)
        self.members = members[np.lexsort((lead, sizes))]
        self.sizes = np.array([len(sets[i]) for i in self.members])
        self.bits = np.zeros((len(members), words), np.uint64)
        for row, i in enumerate(self.members):
            np.bitwise_or.at(self.bits[row], (sets[i] >> np.uint64(6)) % np.uint64(words),
                             np.uint64(1) << (sets[i] & np.uint64(63)))
        self.surplus = self.sizes - np.bitwise_count(self.bits).sum(1)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, low: int, high: int) -> tuple:
        """(bitmap, surplus, smallest size, largest size) of members low to high."""
        found = self.nodes.get((low, high))
        if found is None:
            found = self.nodes[low, high] = (
                np.bitwise_or.reduce(self.bits[low:high], axis=0), int(self.surplus[low:high].max()),
                int(self.sizes[low]), int(self.sizes[high - 1]))
        return found


def tree_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of ``left``, or of ``left`` with ``right``.

    Pairs already connected through other links are not compared again, so the
    links span the components but are not all similar pairs.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links: list[tuple[int, int]] = []

    def compare(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a == b:
            return
        x, y = sets[i], sets[j]
        if min(len(x), len(y)) * 100 < percent * max(len(x), len(y)):
            return
        at = np.searchsorted(y, x)
        shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
        if 100 * shared >= percent * (len(x) + len(y) - shared):
            root[max(a, b)] = min(a, b)
            links.append((i, j))

    words = bitmap_words(sets)
    one = SignatureTree(sets, left, words)
    other = one if right is None else SignatureTree(sets, right, words)
    for tree in {id(one): one, id(other): other}.values():
        for i in tree.members[1:]:
            compare(int(one.members[0]), int(i))
    whole: dict[tuple, int] = {}

    def connected(tree: SignatureTree, low: int, high: int) -> int:
        """The root all members share, or -1."""
        known = whole.get((id(tree), low, high), -1)
        if known < 0:
            roots = {find(int(i)) for i in tree.members[low:high]}
            known = roots.pop() if len(roots) == 1 else -1
            whole[id(tree), low, high] = known
        return find(known) if known >= 0 else -1

    stack = [(0, len(one.members), 0, len(other.members))]
    while stack:
        a, b, c, d = stack.pop()
        if other is one and c < a:
            continue
        bits, surplus, least, most = one.node(a, b)
        bits2, surplus2, least2, most2 = other.node(c, d)
        if most * 100 < percent * least2 or most2 * 100 < percent * least:
            continue
        overlap = int(np.bitwise_count(bits & bits2).sum()) + min(surplus, surplus2)
        if overlap * (100 + percent) < percent * (least + least2):
            continue
        joined = connected(one, a, b)
        if joined >= 0 and joined == connected(other, c, d):
            continue
        if b - a <= LEAF and d - c <= LEAF:
            roots = np.array([find(int(j)) for j in other.members[c:d]])
            for i in range(a, b):
                shared = (np.bitwise_count(one.bits[i] & other.bits[c:d]).sum(1)
                          + np.minimum(one.surplus[i], other.surplus[c:d]))
                near = shared * (100 + percent) >= percent * (one.sizes[i] + other.sizes[c:d])
                near &= roots != find(int(one.members[i]))
                if other is one:
                    near[:max(0, i + 1 - c)] = False
                for j in np.flatnonzero(near):
                    compare(int(one.members[i]), int(other.members[c + j]))
        elif other is one and (a, b) == (c, d):
            m = (a + b) // 2
            stack += [(a, m, a, m), (m, b, m, b), (a, m, m, b)]
        elif b - a >= d - c:
            m = (a + b) // 2
            stack += [(a, m, c, d), (m, b, c, d)]
        else:
            m = (c + d) // 2
            stack += [(a, b, c, m), (a, b, m, d)]
    return links


def similar_groups(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets reach ``percent`` % Jaccard similarity.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles and
    component_id, the smallest id reachable over similar pairs. Texts without
    words, and null texts, are linked with nothing. Rows with a null id keep a
    null component. Rows that repeat an id count as one node that has each of
    their texts. Other columns are neither read nor returned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    bands = band_count(percent)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            hashed, cuts = shingles(batch.column(1), width)
            totals = np.concatenate([[0], np.cumsum(mix(hashed + np.uint64(3)), dtype=np.uint64)]).astype(np.uint64)
            totals = totals[cuts[1:]] - totals[cuts[:-1]]
            keys = band_keys(hashed, cuts, bands)
            offsets = (np.arange(len(batch) + 1) * bands).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(cuts)), pa.array(mix(totals).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "set_key", "keys"])

    described = stored(docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_key long, keys array<long>"), "shingle-keys")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are linked to their smallest id, which alone is compared further.
    leaders = filled.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("leader"))
    named = stored(filled.select("doc_id", "n_shingles", "set_key").join(leaders, ["n_shingles", "set_key"])
                   .select("doc_id", "leader"), "equal-sets")
    own = leaders.select(F.col("leader").alias("own_id"), F.col("set_key").alias("own_key"))
    keyed = (filled.join(own, (F.col("doc_id") == F.col("own_id")) & (F.col("set_key") == F.col("own_key")), "left_semi")
             .select(F.explode("keys").alias("key"), "doc_id"))
    groups = stored(components(_first_of_key(keyed, kind)), "candidate-groups")
    links = _verified(docs, groups, kind, width, percent)
    everything = links.unionByName(named.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    found = components(everything)
    return (described.select("doc_id", "n_shingles")
            .join(found, described["doc_id"] == found["id"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _first_of_key(keyed: DataFrame, kind: str) -> DataFrame:
    """Link every document to the first one with the same key, a batch at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_first = None
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(0).to_numpy()
            ids = batch.column(1).to_numpy()
            starts = np.concatenate([[True], keys[1:] != keys[:-1]])
            places = np.flatnonzero(starts)
            firsts = ids[places].copy()
            if last_key is not None and keys[0] == last_key:
                firsts[0] = last_first
            first = firsts[np.cumsum(starts) - 1]
            last_key, last_first = keys[-1], first[-1]
            apart = first != ids
            pairs = np.unique(np.column_stack([ids[apart], first[apart]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (keyed.repartition("key").sortWithinPartitions("key", "doc_id")
            .mapInArrow(run, f"a {kind}, b {kind}"))


def _mark_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))


def _marks(ids: DataFrame) -> np.ndarray:
    """A table of ``MARKS`` bits, packed, with a bit set for the hash of every id: 16 MB at any size.

    Bits that several ids share only let a document through that is not wanted.
    """
    at = _mark_of(F.col("id")) + 1      # Spark numbers bits from 1
    rows = ids.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(MARKS // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * BUCKET_BYTES
        table[start:start + BUCKET_BYTES] |= np.frombuffer(row["bits"], np.uint8)
    return table


def _verified(docs: DataFrame, groups: DataFrame, kind: str, width: int, percent: int) -> DataFrame:
    """Similar pairs (a, b) that span the components inside each candidate group."""
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("n")).select(
        F.col("component_id").alias("c"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, F.col("component_id") == F.col("c")).select(
        "id", F.col("component_id").alias("group"), "blocks",
        F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))

    marked = docs.sparkSession.sparkContext.broadcast(_marks(groups.select("id")))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = marked.value
        for batch in slices(batches, "text", 4 << 20):
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(marks[at >> 3] >> (at & 7) & 1 == 1))
            if not len(batch):
                continue
            hashed, cuts = shingles(batch.column(1), width)
            packed = [hashed[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["own_id", "items"])

    # Only documents in a candidate group are needed; the marks keep nearly all others from being shuffled.
    own = (docs.where("doc_id is not null").select("doc_id", "text", _mark_of(F.col("doc_id")))
           .mapInArrow(sets, f"own_id {kind}, items binary"))
    members = own.join(placed, own["own_id"] == placed["id"]).select("id", "group", "blocks", "block", "items")
    # Block b meets every block: its copies go to the pairs (least, greatest) of b and each other.
    paired = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "block", "id", "items"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, found = None, [], []

        def finish():
            if len(rows) > 1:
                items = [np.frombuffer(r[2], np.uint64) for r in rows]
                i, j = current[1:]
                own = np.array([k for k, r in enumerate(rows) if r[0] == i])
                rest = None if i == j else np.array([k for k, r in enumerate(rows) if r[0] == j])
                if len(own) and (rest is None or len(rest)):
                    found.extend((rows[a][1], rows[b][1]) for a, b in tree_links(items, own, rest, percent))
            rows.clear()

        def links():
            out = pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], id_kind),
                                              pa.array([b for _, b in found], id_kind)], names=["a", "b"])
            found.clear()
            return out

        id_kind = None
        for batch in batches:
            id_kind = batch.schema.field(4).type
            columns = [batch.column(k).to_pylist() for k in range(6)]
            for group, i, j, block, doc, item in zip(*columns):
                if (group, i, j) != current:
                    finish()
                    current = (group, i, j)
                rows.append((block, doc, item))
            if len(found) > 10_000:
                yield links()
        if id_kind is not None:
            finish()
            yield links()

    return (paired.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def drop_similar(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each group of similar documents, all columns kept."""
    groups = similar_groups(docs, width=width, percent=percent)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"))
