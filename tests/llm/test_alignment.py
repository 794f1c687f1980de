"""Cross-tokenizer alignment against whole texts encoded and compared token by token; the texts are made up."""

import collections
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reclift.llm.alignment import Aligner, PerfectHash, align_documents, default_models

TEXTS = [None, "", " ", "a", "The quick brown fox, isn't it?  Two  spaces.\n\nLines\t tabs ", " starts with a space", "naïve café — 12345 67.89",
         "<|endoftext|> and <s> </s> <unk> stay text", "日本語のテキスト と English", "emoji 👩‍👩‍👧 and ​ zero width", "é composed é",
         "a\x1cb \x1c c \x00 d", "x" * 3000, "word " * 400, "The quick brown fox again", "▁ piece space ▁word", "\xa0 a\xa0b 　 c",
         "don't won't we'll I'M", "\r\n \r\n end  "]


def content(pieces, i):
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()


@pytest.fixture(scope="module")
def expected():
    byte_model, piece_model = default_models()
    a_side, b_side = Tokenizer.from_file(byte_model), sentencepiece.SentencePieceProcessor(model_file=piece_model)
    a_side.encode_special_tokens = True
    aligned, counts = [], collections.Counter()
    for text in TEXTS:
        a = b = []
        if text:
            encoding = a_side.encode(" " + text, add_special_tokens=False)
            a, b = encoding.ids, b_side.encode(text)
            if b"".join(content(b_side, i) for i in b) != (" " + text).encode():
                a = b = []
        spans = []
        for ids, size in ((a, lambda i: byte_size(a_side, i)),
                          (b, lambda i: len(content(b_side, i)))):
            at, own = 0, []
            for i in ids:
                own.append((at, at + size(i), i))
                at += size(i)
            spans.append(own)
        links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in own if low < e <= high) for own in spans)
                          for low, high in zip([0, *cuts], cuts))
        aligned.append((len(a), len(b), len(cuts), links, groups))
        counts.update(links)
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(i, a, b, n, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), groups)
            for i, (a, b, n, links, groups) in enumerate(aligned)]


def byte_size(tokenizer, i):
    return len(tokenizer.id_to_token(i))     # one character stands for one byte


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 120])
def test_alignment_matches_brute_force(spark, expected, pairs_at_once, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1, "g") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, groups string")
    found = align_documents(docs.repartition(3), *default_models(), pairs_at_once=pairs_at_once).collect()
    assert sorted(tuple(r) for r in found) == expected


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, "two words")], "doc_id long, text string")
    rows = align_documents(docs, *default_models()).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {3 * rows[0].n_links}
    assert align_documents(docs.limit(0), *default_models()).count() == 0


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 63, 5000):
        keys = np.unique(rng.integers(0, 1 << 60, n))
        hash_ = PerfectHash.of(keys)
        assert sorted(hash_.number(keys).tolist()) == list(range(len(keys))) and hash_.size == len(keys)


def test_stretches_give_the_tokens_of_whole_texts(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect() if r.text]
    models = [open(path, "rb").read() for path in default_models()]
    aligner = Aligner(*models)
    codes, sizes = aligner.align(texts)
    pieces = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    tokenizer = Tokenizer.from_str(models[0].decode())
    ends = np.cumsum(sizes)
    for text, start, end in zip(texts, ends - sizes, ends):
        n_a, n_b = aligner.stats[codes[start:end], :2].sum(axis=0)
        assert (n_a, n_b) == (len(tokenizer.encode(" " + text).ids), len(pieces.encode(text)))
