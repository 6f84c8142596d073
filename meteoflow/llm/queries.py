"""The corpus operators, applied to the tables of a folder.

Every function takes (spark, folder), works on whole tables, and returns one
result row for each input row, page, piece or pair as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (credentials, divergence, jaccard, languages, packing, pieces, quality, repeats, topk, toxicity, urls,
                           whitening)
from meteoflow.llm.labels import fold

#: Rules for urls in the order of their importance among equals.
URL_RULES = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"),
             urls.Rule("block", "example.com", "/de/"), urls.Rule("allow", "org", "/fr/")]
#: Names of hosts, or of a domain above them, that are blocked where no rule fits.
BLOCKED_NAMES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
#: Scores from which a document counts as good, and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every 20th vector with all other vectors, in steps of 1/64."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long"), topk.quantized(F.col("embedding"), 64).alias("weights"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document, and whether it passes them and is close to a language."""
    return divergence.judge_texts(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from nearest labelled examples; a third of the ids is never learned from."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    index = toxicity.fit_toxicity(documents, labels, fold(F.col("doc_id"), 3) != 1)
    return toxicity.toxicity_scores(documents, index).select(
        "doc_id", _held_out(3, 1), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "neighbours", "similarities")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is never learned from."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(documents, labels, fold(F.col("doc_id"), 5) != 0)
    return quality.quality_scores(documents, model).select(
        "doc_id", _held_out(5, 0), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def _held_out(folds: int, held: int) -> Column:
    return F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False)).alias("held_out")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    base_sha256 covers the spans of the fixed patterns, spans lists all.
    """
    found = credentials.scan(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document's shingle set and the group of near copies it belongs to."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to it again."""
    return pieces.encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return urls.judge_urls(table(spark, folder, "pages"), URL_RULES, BLOCKED_NAMES)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of length 200 that occur elsewhere."""
    return repeats.repeats_digest(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence of 2048 tokens for every piece of every document."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the ids is never learned from."""
    documents = table(spark, folder, "documents")
    profiles = languages.fit_profiles(documents, fold(F.col("doc_id"), 5) != 0)
    return languages.detect_languages(documents, profiles).select("doc_id", _held_out(5, 0), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened coordinates of every vector, in steps of 1/64, along the 32 strongest components."""
    steps = F.transform(topk.quantized(F.col("embedding"), 64), lambda x: x + 1_000_000)
    return whitening.whiten(table(spark, folder, "embeddings").select("vec_id", steps.alias("x")))
