"""Language-model scores from a probabilistic suffix tree.

A text is read as bytes: its lower-cased words, each followed by a space, and
one end mark, so the model gives a probability to any sequence of words. The
tree holds contexts of up to DEPTH bytes. A context is a state if its next-byte
distribution diverges enough from that of its suffix; distributions are
smoothed with those of shorter states, and each byte is scored by the longest state
that ends before it.

All training text is counted, and a run of bytes needs ``LEAST`` occurrences,
however large the corpus is, so the tree grows with the text. It is never in one
place: contexts that end in the same HEAD bytes form a branch, and each branch is
grown in one task, which also scores the runs that texts ask of it. Only the
distributions after fewer than HEAD bytes, whose number the alphabet bounds, are
known to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.hashing import SpanHasher, lower_bytes, mix
from reclift.llm.tables import slices, stored

DEPTH = 6
#: Occurrences that a context, or a next byte after it, needs.
LEAST = 2
#: Bytes that the contexts of one branch have in common.
HEAD = 3
#: Groups into which branches are dealt.
GROUPS = 1024
#: Words above this share of all tokens, at most its inverse, are looked up inside the tasks.
FREQUENT = 2e-6
#: Least gain in bits, over all training text, for a context to become a state.
GAIN = 10.0
END = 10
#: Bytes or runs that are hashed or looked up at once.
STEP = 1 << 20


def read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, text of each byte), in normal form."""
    raw = [b" ".join([*(t or "").encode("utf-8", "surrogatepass").split(), b"\n"]) for t in texts.to_pylist()]
    text = np.repeat(np.arange(len(raw), dtype=np.int32), [len(r) for r in raw])
    return lower_bytes(np.frombuffer(b"".join(raw), np.uint8)), text


def read_words(data: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, text of each word) of bytes in normal form."""
    space = np.concatenate([[True], (data == 32) | (data == END)])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    words = np.empty(len(starts), np.int64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + STEP, STEP))
    for low, high in zip(cuts[:-1], cuts[1:]):
        if low < high:
            base = starts[low]
            hasher = SpanHasher(data[base:ends[high - 1]])
            words[low:high] = hasher.spans(starts[low:high] - base, ends[low:high] - base).view(np.int64)
    return words, text[starts]


def runs(data: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each byte with its DEPTH predecessors as one number; before a text lie end marks."""
    out = data.astype(np.uint64)
    for low in range(0, len(data), STEP):
        part = out[low:low + STEP]
        for back in range(1, DEPTH + 1):
            skip = max(back - low, 0)
            part[skip:] |= data[low + skip - back:low + len(part) - back].astype(np.uint64) << np.uint64(8 * back)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(starts, append=len(text))
    for place in range(DEPTH):
        at = starts[sizes > place] + place
        marks = sum(END << 8 * back for back in range(place + 1, DEPTH + 1))
        out[at] = out[at] & np.uint64((1 << 8 * (place + 1)) - 1) | np.uint64(marks)
    return out


def distinct_runs(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct ``keys``, found step by step, so that no sorted copy of all of them is held."""
    def once(part: np.ndarray) -> np.ndarray:
        part = np.sort(part)
        return part[np.concatenate([np.ones(min(len(part), 1), bool), part[1:] != part[:-1]])]

    return once(np.concatenate([once(keys[low:low + STEP]) for low in range(0, max(len(keys), 1), STEP)]))


def runs_of_texts(texts: pa.Array) -> np.ndarray:
    """Sorted distinct runs of all ``texts``, which are read in slices."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    return distinct_runs(np.concatenate([np.empty(0, np.uint64), *(
        distinct_runs(runs(*read_bytes(part.column(0)))) for part in slices([batch], "text", 2 * STEP))]))


@dataclass
class SuffixTree:
    """States by length of context: sorted (context, next byte) runs with log10 probabilities.

    ``rest[d]`` is the log10 weight with which context ``states[d][i]`` falls back on shorter ones.
    """

    runs: list[np.ndarray]
    scores: list[np.ndarray]
    states: list[np.ndarray]
    rest: list[np.ndarray]

    def score(self, found: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run, given the others."""
        out = np.full(len(found), -np.log10(257.0))
        for depth in range(len(self.states)):
            own = found & np.uint64((1 << 8 * (depth + 1)) - 1)
            state, place = _lookup(self.states[depth], own >> np.uint64(8))
            out = np.where(state, out + self.rest[depth][place] if len(self.rest[depth]) else out, out)
            seen, place = _lookup(self.runs[depth], own)
            if seen.any():
                out[seen] = self.scores[depth][place[seen]]
        return out


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[place] == keys, place


def grow_tree(keys: np.ndarray, counts: np.ndarray, depths: np.ndarray, totals: dict[int, tuple],
              head: SuffixTree | None = None) -> SuffixTree:
    """Tree from frequent runs: ``keys`` of ``depths`` + 1 bytes with ``counts``.

    ``totals[d]`` holds sorted contexts of d bytes and how often each occurs.
    The depths that ``head`` has are taken from it.
    Every distribution keeps the share that its runs leave, and one count more,
    for the distribution of the next shorter state.
    """
    tree = SuffixTree(*map(list, (head.runs, head.scores, head.states, head.rest))) if head else SuffixTree([], [], [], [])
    for depth in range(len(tree.runs), max(totals) + 1):
        own = depths == depth
        order = np.argsort(keys[own])
        key, count = keys[own][order], counts[own][order].astype(float)
        context = key >> np.uint64(8)
        contexts, sizes = totals[depth]
        known, place = _lookup(contexts, context)
        key, count, context, place = key[known], count[known], context[known], place[known]
        total = sizes.astype(float)
        kept = np.bincount(place, count, minlength=len(contexts))
        spare = total - kept + 1 + np.bincount(place, minlength=len(contexts)) / 2
        shorter = tree.score(key)
        whole = kept + spare
        chance = (count + spare[place] * 10 ** shorter) / whole[place]
        gain = np.bincount(place, count * (np.log2(chance) - shorter / np.log10(2)), minlength=len(contexts)).astype(float)
        gain += np.maximum(total - kept, 0) * np.log2(spare / whole)
        state = gain >= GAIN if depth else np.ones(len(contexts), bool)
        used = state[place]
        tree.runs.append(key[used])
        tree.scores.append(np.log10(chance[used]))
        tree.states.append(contexts[state])
        tree.rest.append(np.log10(spare / whole)[state])
    return tree


def grow_from_runs(keys: np.ndarray, counts: np.ndarray, depths: range, head: SuffixTree | None = None) -> SuffixTree:
    """Tree whose contexts of ``depths`` bytes come from all distinct runs of the greatest depth."""
    found, sums, of, totals = [], [], [], {}
    for depth in reversed(depths):
        keys, place = np.unique(keys & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        counts = np.bincount(place, counts, minlength=len(keys))
        often = counts >= LEAST
        found.append(keys[often]), sums.append(counts[often]), of.append(np.full(often.sum(), depth))
        contexts, place = np.unique(keys >> np.uint64(8), return_inverse=True)
        total = np.bincount(place, counts, minlength=len(contexts))
        totals[depth] = (contexts[total >= LEAST], total[total >= LEAST])
    return grow_tree(np.concatenate(found), np.concatenate(sums), np.concatenate(of), totals, head)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all ``parts`` (keys, counts) with the sums of their counts."""
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    counts = np.concatenate([n for _, n in parts])[order]
    return keys[first], np.add.reduceat(counts, first).astype(np.int64) if len(keys) else counts


def dealt(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted runs group by group, and where each group begins and ends."""
    group = mix(keys >> np.uint64(8) & np.uint64((1 << 8 * HEAD) - 1)) % np.uint64(GROUPS)
    order = np.argsort(group.astype(np.int16), kind="stable")
    return order, np.searchsorted(group[order], np.arange(GROUPS + 1, dtype=np.uint64)).astype(np.int32)


def _packed(part: int, keys: np.ndarray, counts: np.ndarray | None) -> pa.RecordBatch:
    """One row for each group that ``keys`` touch; keys are stored as steps, which compress well."""
    order, cuts = dealt(keys)
    keys = keys[order].view(np.int64)
    steps = np.diff(keys, prepend=0)
    first = cuts[:-1][np.diff(cuts) > 0]
    steps[first] = keys[first]
    none = np.zeros(GROUPS + 1, np.int32)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(GROUPS, dtype=np.int32)), pa.array(np.full(GROUPS, part)),
         pa.ListArray.from_arrays(pa.array(cuts), pa.array(steps)),
         pa.ListArray.from_arrays(pa.array(none if counts is None else cuts),
                                  pa.array(np.empty(0, np.int64) if counts is None else counts[order]))],
        names=["group", "part", "steps", "counts"])
    return batch.filter(pa.array(np.diff(cuts) > 0))


PACKED = "group int, part long, steps array<long>, counts array<long>"


def _training_runs(docs: DataFrame) -> DataFrame:
    """Distinct runs of DEPTH + 1 bytes with their counts, packed by group, as part -1."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches, "text", 4 << 20):
            held.append(np.unique(runs(*read_bytes(batch.column(0))), return_counts=True))
            if sum(len(k) for k, _ in held) > 4_000_000:
                held = [merged(held)]
                if len(held[0][0]) > 2_000_000:
                    yield _packed(-1, *held.pop())
        if held:
            yield _packed(-1, *merged(held))

    return docs.select("text").mapInArrow(run, PACKED)


def _wanted_runs(parts: DataFrame) -> DataFrame:
    """Distinct runs of each part of the texts, packed by group."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _packed(batch.column(0)[i].as_py(), runs_of_texts(batch.column(1)[i].values), None)

    return parts.select("part", "texts").mapInArrow(run, PACKED)


def _run_scores(training: DataFrame, wanted: DataFrame, head: SuffixTree) -> DataFrame:
    """Scores of the ``wanted`` runs of each part and group, by the branches that ``training`` gives."""
    known = training.sparkSession.sparkContext.broadcast(head)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, tree = None, [], None
        for batch in batches:
            groups, parts = (batch.column(i).to_numpy() for i in range(2))
            cuts = np.flatnonzero((np.diff(groups, prepend=-1) != 0) | (np.diff(parts < 0, prepend=False) != 0)
                                  | (np.arange(len(batch)) % 256 == 0))
            for start, end in zip(cuts, np.append(cuts[1:], len(batch))):
                rows = batch.slice(start, end - start)
                if groups[start] != group:
                    group, held, tree = groups[start], [], None
                ends = np.cumsum(pc.list_value_length(rows.column(2)).to_numpy())
                sums = np.cumsum(rows.column(2).flatten().to_numpy())
                before = np.concatenate([[0], ends[:-1]])
                keys = (sums - np.repeat(np.where(before > 0, sums[before - 1], 0), ends - before)).view(np.uint64)
                if parts[start] < 0:
                    held.append((keys, rows.column(3).flatten().to_numpy()))
                    if sum(len(k) for k, _ in held[1:]) > 2_000_000:
                        held = [merged(held)]
                    continue
                if tree is None:
                    tree = grow_from_runs(*merged(held), range(HEAD, DEPTH + 1), known.value) if held else known.value
                    held = []
                scores = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                                  pa.array(tree.score(keys).astype(np.float32)))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), scores], names=["group", "part", "scores"])

    return (training.unionByName(wanted).repartition("group").sortWithinPartitions("group", "part")
            .mapInArrow(run, "group int, part long, scores array<float>"))


def _counted(docs: DataFrame) -> DataFrame:
    """How often each word hash (depth -1) and each run of HEAD bytes occurs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {-1: [], HEAD - 1: []}

        def out():
            for depth, parts in held.items():
                if parts:
                    keys, counts = merged(parts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), depth, np.int8)), pa.array(keys), pa.array(counts)],
                        names=["depth", "key", "n"])
                held[depth] = []

        for batch in slices(batches, "text", 4 << 20):
            data, text = read_bytes(batch.column(0))
            held[-1].append(np.unique(read_words(data, text)[0], return_counts=True))
            short, often = np.unique(runs(data, text).astype(np.uint32) & np.uint32((1 << 8 * HEAD) - 1), return_counts=True)
            held[HEAD - 1].append((short.astype(np.int64), often))
            if sum(len(k) for parts in held.values() for k, _ in parts) > 6_000_000:
                yield from out()
        yield from out()

    return (docs.select("text").mapInArrow(run, "depth byte, key long, n long")
            .groupBy("depth", "key").agg(F.sum("n").alias("n")))


def _collected(df: DataFrame, *columns: str) -> list[np.ndarray]:
    table = df.select(*columns).toArrow()
    return [table.column(c).to_numpy() for c in columns]


def _parts(docs: DataFrame) -> DataFrame:
    """The texts in numbered parts of about 8 MB."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", 8 << 20)):
            ends = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([first + number]), *(
                pa.ListArray.from_arrays(ends, pa.concat_arrays([c])) for c in batch.columns)], names=["part", "ids", "texts"])

    return docs.select("doc_id", "text").mapInArrow(run, f"part long, ids array<{kind}>, texts array<string>")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of the texts of ``training``.

    Returns doc_id, n_tokens (words and one end mark), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability with add-one word
    frequencies) and score (log10 probability by the tree). Null texts count as
    empty: an end mark alone. Rows are expected to have distinct ids; rows that
    repeat one share the sums of their rare words. Other columns are neither read
    nor returned. Without training text every byte is equally likely.
    """
    counts = stored(_counted(training), "language-counts")
    short, often = _collected(counts.where(F.col("depth") == HEAD - 1), "key", "n")
    head = grow_from_runs(short.astype(np.uint64), often, range(HEAD))
    # Spark reads many rows of a file at once, and each of these is a whole part.
    parts = stored(_parts(docs), "language-parts", maxRecordsPerFile=8)
    answers = _run_scores(_training_runs(training), _wanted_runs(parts), head)
    words = counts.where("depth = -1")
    texts = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    least = FREQUENT * total
    common, often = _collected(words.where(F.col("n") >= least), "key", "n")
    order = np.argsort(common)
    model = docs.sparkSession.sparkContext.broadcast((common[order], np.log10(often[order] + 1.0)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, weight = model.value

        def scored(ids: pa.Array, texts: pa.Array, answers: list[np.ndarray]) -> pa.RecordBatch:
            data, text = read_bytes(texts)
            size = len(texts)
            asked = runs(data, text)
            found = distinct_runs(asked)
            scores = np.empty(len(found), np.float32)
            scores[dealt(found)[0]] = np.concatenate(answers)
            score = np.zeros(size)
            for low in range(0, len(asked), STEP):
                # Sorted runs are looked up much faster.
                order = np.argsort(asked[low:low + STEP])
                own = np.empty(len(order))
                own[order] = scores[np.searchsorted(found, asked[low:low + STEP][order])]
                first, last = text[low], text[low + len(order) - 1] + 1
                score[first:last] += np.bincount(text[low:low + STEP] - first, own)
            del asked, found, scores
            words, owner = read_words(data, text)
            known, place = _lookup(common, words)
            base = np.bincount(owner[known], weight[place[known]] if known.any() else None, minlength=size)
            rare = words[~known]
            offsets = np.searchsorted(owner[~known], np.arange(size + 1)).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(np.bincount(owner, minlength=size) + 1),
                 pa.array(np.bincount(owner[known], minlength=size)), pa.array(base.astype(float)), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare))],
                names=["doc_id", "n_tokens", "n_common", "common_score", "score", "rare"])

        ids = texts = None
        answers = []
        for batch in batches:
            for i, group in enumerate(batch.column(1).to_pylist()):
                if group < 0:
                    if answers:
                        yield scored(ids, texts, answers)
                    # Copies, so that the batch can go.
                    ids, texts = (pa.concat_arrays([batch.column(c)[i].values, batch.column(c)[i].values[:0]]) for c in (2, 3))
                    answers = []
                else:
                    answers.append(batch.column(4)[i].values.to_numpy().copy())
        if answers:
            yield scored(ids, texts, answers)

    # The texts of a part come first, then the scores of its runs by group.
    together = (parts.withColumn("group", F.lit(-1)).unionByName(answers, allowMissingColumns=True)
                .repartition("part").sortWithinPartitions("part", "group"))
    scored = stored(together.select("part", "group", "ids", "texts", "scores").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_common long, common_score double, score double, rare array<long>"),
        "language-scores")
    rare = (scored.select("doc_id", F.explode("rare").alias("word"))
            .join(words.where(F.col("n") < least).select("key", "n"), F.col("word") == F.col("key"))
            .groupBy(F.col("doc_id").alias("rare_id")).agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score")))
    return (scored.join(rare, F.col("doc_id") == F.col("rare_id"), "left").select(
        "doc_id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + float(np.log10(texts + 1.0))
         - F.col("n_tokens") * float(np.log10((total + 1.0) * 1.0 + distinct))).alias("base_score"),
        "score"))
