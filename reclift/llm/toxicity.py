"""Toxicity scores from compression distance.

Two Zstandard dictionaries are trained on labelled text: one on ordinary text,
one on the same text plus what sets toxic text apart. Every word of a text is a
window; a window that the toxic dictionary compresses clearly better than the
ordinary one is evidence. Thresholds on that gain are calibrated on labelled
documents and give a probability per document.

Zstandard spends two or three bytes on any match, as much as a short word is
worth. Windows are therefore compressed in a wider alphabet: each run of five
bytes becomes four pseudo-random bytes. A match then stands for at least five
letters in a row, and what it saves outweighs what it costs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.tables import WORD, slices, stored

GRAM = 5
WIDTH = 4
LEVEL = 19
#: Compression gains, in letters, whose number of windows is a feature.
GAINS = (0.5, 1.5, 2.5, 3.5)
WINDOW_BYTES = 64
CACHED_WINDOWS = 400_000

def _pad(word: bytes) -> bytes:
    return b"  " + word + b" "


def _grams(word: bytes) -> set[bytes]:
    padded = _pad(word)
    return {padded[i:i + GRAM] for i in range(len(padded) - GRAM + 1)}


def _widen(text: bytes) -> bytes:
    return b"".join(
        ((int.from_bytes(text[i:i + GRAM], "little") + 1) * 0x9E3779B97F4A7C15 >> 20 & 0xFFFFFFFF)
        .to_bytes(WIDTH, "little") for i in range(len(text) - GRAM + 1))


def _cover(words: Iterable[bytes], max_bytes: int, wanted: frozenset[bytes] | None = None) -> tuple[bytes, frozenset[bytes]]:
    """A dictionary of words, most wanted last, that each add letter runs, and these runs.

    With ``wanted``, only such runs count, and a word is cut to the part that holds them.
    """
    chosen, size, seen = [], 0, set()
    for word in words:
        padded = _pad(word)
        at = [i for i in range(len(padded) - GRAM + 1) if wanted is None or padded[i:i + GRAM] in wanted]
        new = {padded[i:i + GRAM] for i in at} - seen
        if new:
            part = padded[at[0]:at[-1] + GRAM]
            size += len(part) + 1
            if size > max_bytes:
                break
            seen |= new
            chosen.append(part)
    return b" ".join(reversed(chosen)) + b"  ", frozenset(seen)


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibrated weights of the gain counts."""

    ordinary: bytes = b""
    toxic: bytes = b""
    marks: frozenset[bytes] = frozenset()
    weights: list[float] = field(default_factory=lambda: [0.0] * (len(GAINS) + 1))
    bias: float = -5.0

    def counts(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text, how many windows reach each gain of ``GAINS``, and how many in a hundred reach the least."""
        gain = _gain_function(self)
        out = []
        for text in texts:
            words = (text or "").lower().encode().split()
            found = [g for word in words for g in gain(word)]
            reached = [sum(g >= least for g in found) for least in GAINS]
            out.append([*reached, 100 * reached[0] / max(len(words), 1)])
        return np.array(out, dtype=float).reshape(-1, len(GAINS) + 1)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) @ np.array(self.weights) + self.bias
        return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _gain_function(model: ToxicityModel):
    """Gains of a word's windows, remembered because words repeat.

    A window without any letter run that only the toxic dictionary has cannot
    gain from it, so only the others are compressed.
    """
    if not model.toxic:
        return lambda word: ()

    def sizes(content: bytes):
        data = zstandard.ZstdCompressionDict(_widen(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False).compress

    ordinary, toxic = sizes(model.ordinary), sizes(model.toxic)
    known: dict[bytes, tuple[float, ...]] = {}

    def gain(word: bytes) -> tuple[float, ...]:
        found = known.get(word)
        if found is None:
            gains = []
            for start in range(0, len(word), WINDOW_BYTES):
                window = word[start:start + WINDOW_BYTES]
                if not model.marks.isdisjoint(_grams(window)):
                    wide = _widen(_pad(window))
                    gains.append((len(ordinary(wide)) - len(toxic(wide))) / WIDTH)
            found = tuple(gains)
            if len(known) >= CACHED_WINDOWS:
                known.clear()
            if len(word) <= WINDOW_BYTES:
                known[word] = found
        return found

    return gain


def _fit_weights(counts: np.ndarray, labels: np.ndarray) -> tuple[list[float], float]:
    """Logistic regression by Newton steps, lightly regularised."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (p - labels) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1].tolist(), float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, fit_rows: int = 16_000,
                 words: int = 60_000, ordinary_bytes: int = 32_768,
                 toxic_bytes: int = 8_192, seed: int = 7) -> ToxicityModel:
    """Train dictionaries and thresholds on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most about ``fit_rows`` labelled documents are read, drawn by a hash of
    their id; they are counted and scored on the cluster, and the driver gets
    the ``words`` most telling words of either kind and one row of counts per document.
    Rows with a null label, id or text are left out. Without both kinds of
    label the model finds no evidence anywhere and gives every text a low score.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").alias("label_id"), (F.col("toxic") > 0).cast("int").alias("label"))
    total = labels.count()
    share = min(1.0, fit_rows / max(total, 1))
    drawn = labels.where(F.pmod(F.xxhash64(F.lit(seed), "label_id"), F.lit(1_000_000)) < int(share * 1e6))
    sample = stored(docs.join(drawn, docs["doc_id"] == drawn["label_id"])
                    .where(docs["text"].isNotNull())
                    .select("label_id", "label", docs["text"].alias("text")), "toxicity-sample")
    kinds = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = kinds.get(1, 0), kinds.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel()
    found = (sample.select("label", F.explode(F.array_distinct(
                 F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
             .where(F.octet_length("word") <= WINDOW_BYTES)
             .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    toxic_rate = (F.col("toxic") + 0.5) / (n_toxic + 1)
    clean_rate = (F.col("clean") + 0.5) / (n_clean + 1)
    usual = found.where("clean >= 3").orderBy(F.desc("clean"), "word").limit(words)
    # Forms of one word rarely repeat, so what tells is its letter runs, counted over all forms.
    padded = F.concat(F.lit("  "), "word", F.lit(" ")).cast("binary")
    runs = found.select("word", "toxic", "clean", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.octet_length("word") + 4 - GRAM, F.lit(1))),
        lambda i: F.substring(padded, i, F.lit(GRAM))))).alias("run"))
    telling = (runs.groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("toxic") >= 4) & (toxic_rate > 10 * clean_rate))
               .select(F.col("run").alias("telling"), (F.col("toxic") * F.log(toxic_rate / clean_rate)).alias("contrast"))
               .orderBy(F.desc("contrast"), "telling").limit(words))
    telling = stored(telling, "toxicity-runs")
    worst = (runs.where("toxic > 0").join(telling, F.col("run") == F.col("telling"))
             .groupBy("word").agg(F.max("contrast").alias("contrast"), F.first("toxic").alias("toxic"))
             .orderBy(F.desc("contrast"), F.desc("toxic"), "word").limit(words))
    ordinary, _ = _cover((r["word"].encode() for r in usual.select("word").collect()), ordinary_bytes)
    extra, marks = _cover((r["word"].encode() for r in worst.select("word").collect()), toxic_bytes,
                          frozenset(bytes(r["telling"]) for r in telling.select("telling").collect()))
    model = ToxicityModel(ordinary, extra + ordinary, marks)
    rows = _counted(sample, model, "label_id").join(
        sample.select(F.col("label_id").alias("id"), "label"), F.col("doc_id") == F.col("id")).collect()
    counts = np.array([r["counts"] for r in rows], dtype=float)
    model.weights, model.bias = _fit_weights(counts, np.array([r["label"] for r in rows], dtype=float))
    return model


def _counted(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = model.counts(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts.tolist(), pa.list_(pa.float64())),
                 pa.array(model.probabilities(counts))], names=["doc_id", "counts", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), "text").mapInArrow(
        run, f"doc_id {kind}, counts array<double>, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, score, windows) per row of ``docs``; 1 is surely toxic.

    ``windows`` counts the windows at each gain, then how many in a hundred reach the least gain. Null and empty texts have no
    windows and get the score of a text without evidence. Repeated rows are
    scored each, ties cannot arise, and other columns are neither read nor returned.
    """
    return _counted(docs, model).select("doc_id", "score", F.col("counts").alias("windows"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns kept.

    Every row is judged by its own text, in the pass that scores it.
    """
    place = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            scores = model.probabilities(model.counts(batch.column(place).to_pylist()))
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
