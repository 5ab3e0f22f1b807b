"""Each operator applied to its whole table, one function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from ..sources.tables import read
from . import byte_bpe, personal_data
from .decontamination import with_leaks
from .near_duplicates import near_duplicates
from .nearest_vectors import nearest_vectors
from .phrases import collocations
from .repeated_passages import remove_repeated_passages
from .simhash import simhash_duplicates
from .toxicity import ToxicityModel, fit_toxicity, score_toxicity
from .url_filter import judge_pages

RANK_FILE = "byte_bpe_50k.tiktoken"
# The site policy: host, path prefix, verdict.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))
TOXIC_FROM = 0.7


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their word pairs."""
    return near_duplicates(read(spark, data_dir, "documents"), words=2, percent=80)


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the classes of those within four bits."""
    return simhash_duplicates(read(spark, data_dir, "documents"), words=4, budget=4)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations(read(spark, data_dir, "documents"), first=2000, least=10, percent=50)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled, by the site policy and its aliases."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    return judge_pages(read(spark, data_dir, "pages"), rules)


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are kept from training, to measure the model by."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> ToxicityModel:
    labels = read(spark, data_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    return fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"), label_column="_toxic")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte passages that occur elsewhere."""
    left = remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read(spark, data_dir, "documents")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks, keep=["doc_id"]), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the edits between the two."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    leaks = with_leaks(docs, read(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))


def _of_kind(kind: int):
    return lambda span: span["base"] & (span["kind"] == kind)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = written(personal_data.with_spans(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "spans")
    base = F.array_sort(F.filter("spans", lambda s: s["base"]))
    counts = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    every = personal_data.accepted(personal_data.fit_spans(found))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
                        personal_data.span_list(every).alias("spans"))
