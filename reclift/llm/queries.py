"""Training-data jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.llm import alignment, exact, lattice, licenses, manifest, mixing, near, pages, substrings, suffix_tree, tokens, toxicity
from reclift.llm.tables import fold, lower_ascii, read


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 50 bytes from earlier documents go."""
    return substrings.remove_repeats(read(spark, data_dir, "documents"), 50).drop("spans")


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.9, and which vector of each stays."""
    return lattice.near_vectors(read(spark, data_dir, "embeddings"), cosine=0.9)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return near.similar_groups(read(spark, data_dir, "documents"), width=3, percent=90)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Model of the labelled documents outside the held-out third."""
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), labels)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out third marked."""
    scores = toxicity.score_toxicity(read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(read(spark, data_dir, "pages"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A-Z, and which one stays."""
    return exact.exact_copies(read(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    documents, draws = mixing.plan_mix(read(spark, data_dir, "documents"))
    drawn = draws.groupBy("drawn_id").agg(F.count("*").alias("times"))
    return documents.join(drawn, F.col("doc_id") == F.col("drawn_id"), "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids with merge dropout, and the digest of what they decode to."""
    model = tokens.default_model()
    return tokens.with_decoded_digest(tokens.encode_documents(read(spark, data_dir, "documents"), model), model)


def score_document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model of those outside the held-out seventh."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = suffix_tree.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def prove_tampering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle digests of every document, and the root that a lower-cased copy of every fifth one folds to."""
    tampered = fold(F.col("doc_id"), 5) == 0
    rows = manifest.build_manifest(read(spark, data_dir, "documents"), tampered, {"text": lower_ascii(F.col("text"))})
    return rows.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or grants.

    ``score`` says how firmly: 1 where the wording of a notice or licence puts the
    text under it, 0.5 where a licence is only named, 0 without any.
    """
    found = licenses.find_licenses(read(spark, data_dir, "documents"))
    named = F.filter("matches", lambda m: ~m["granted"])
    places = F.transform(named, lambda m: m["first_word"])
    score = F.when(F.exists("matches", lambda m: m["granted"]), 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0)
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        licenses.joined_labels(named).alias("base_labels"),
                        licenses.joined_labels(F.col("matches")).alias("labels"), score.alias("score"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the two default tokenizers correspond in every document."""
    rows = alignment.align_documents(read(spark, data_dir, "documents"), *alignment.default_models())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rows.withColumn("groups_sha256", digest).drop("groups")
