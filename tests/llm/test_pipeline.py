"""The corpus pipeline on a small corpus that the test makes up, odd rows included."""

import numpy as np
import pytest

import corpus_pipeline
from reclift.llm import tokens
from reclift.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = np.random.default_rng(21)
    vocabulary = [f"word{i}" for i in range(400)]
    rows, toxic = [], {}
    for i in range(400):
        own = rng.choice(vocabulary, 60).tolist()
        if i % 4 == 0:
            for place in rng.choice(60, 12, replace=False):                      # made-up insults
                own[place] = f"zorgblat{rng.choice(list('abcdef'))}"
        toxic[i] = int(i % 4 == 0)
        rows.append((i, " ".join(own)))
    clean = {i: text for i, text in rows if i % 4}
    rows += [(1001, clean[1].upper()), (1002, clean[1]), (1003, clean[2] + " end"), (1004, None), (1005, ""), (1006, None)]
    docs = [(i, text, "en", None if i % 9 == 0 else f"s{i % 3}", len(text or "")) for i, text in rows]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, clean


def test_every_stage_takes_effect(spark, corpus):
    folder, clean = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, folder), "stage")
        left[name] = docs.select("doc_id").toPandas()["doc_id"]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name == "source mix":
            texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["toxicity"]) == {*clean, *range(1001, 1007)}
    assert set(left["exact copies"]) == set(left["toxicity"]) - {1, 1001, 1004, 1005}
    assert set(left["near copies"]) == set(left["exact copies"]) - {1003}
    assert set(left["source mix"]) <= set(left["near copies"]) and left["source mix"].value_counts().max() <= 2
    assert sorted(left["encoding"]) == sorted(left["source mix"])
    decoded = tokens.decode_documents(docs, tokens.default_model())
    assert all(r.text == (texts[r.doc_id] or "") for r in decoded.collect())


def test_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
