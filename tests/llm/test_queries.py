"""Whole-table queries and pipeline stages on a table with odd rows."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listening_warehouse.llm import byte_bpe, queries

# The columns of each query, and whether it has one row for each document.
QUERIES = {
    "nearest_embeddings": ("query_id rank vec_id score", False),
    "near_duplicate_documents": ("doc_id n_shingles component_id kept", True),
    "similar_fingerprints": ("doc_id fingerprint component_id", True),
    "common_phrases": ("lang rank phrase a l r n score", False),
    "judged_pages": ("page_id host path rule verdict", False),
    "toxic_documents": ("doc_id held_out score predicted", True),
    "documents_without_repeats": ("doc_id n_bytes n_removed n_spans kept_sha256", True),
    "tokenised_documents": ("doc_id n_tokens ids_sha256 decoded_sha256", True),
    "leaked_benchmark_items": ("doc_id item_id edits", False),
    "personal_data_spans": ("doc_id n_email n_ip n_card n_phone base_sha256 spans", True),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_queries_take_odd_rows(spark, odd, name):
    columns, per_document = QUERIES[name]
    got = getattr(queries, name)(spark, odd)
    assert got.columns == columns.split()
    rows = got.collect()
    if per_document:
        docs = spark.read.parquet(f"{odd}/documents.parquet")
        assert sorted((r.doc_id for r in rows), key=str) == sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str)
    if name == "toxic_documents":
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    if name == "judged_pages":
        rules = {f"{host}{path}": verdict for host, path, verdict in queries.URL_RULES}
        assert all(r.verdict == rules[r.rule] for r in rows if r.rule)


def test_stages_keep_clean_documents(spark, sf001):
    """Made-up documents: two clean ones, a copy, one that holds a benchmark item and one with an address."""
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where(F.length("text") > 200).first().text
    clean = [" ".join(f"{word}{i}" for i in range(60)) for word in ("alpha", "beta")]
    texts = [*clean, clean[0], f"{clean[1][:100]} {item} end", "write to someone@example.org today", "", None]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    left = {name: stages[name](spark, docs, sf001) for name in ("toxicity", "near_duplicates", "decontamination", "personal_data")}
    for frame in left.values():
        assert frame.columns == docs.columns
    ids = {name: sorted(r.doc_id for r in frame.collect()) for name, frame in left.items()}
    everything = list(range(len(texts)))
    assert ids == {"toxicity": everything, "near_duplicates": [0, 1, 3, 4, 5, 6], "decontamination": [0, 1, 2, 4, 5, 6], "personal_data": everything}
    masked = {r.doc_id: r for r in left["personal_data"].collect()}
    assert "someone@" not in masked[4].text and masked[4].n_chars == len(masked[4].text)
    assert [masked[i].text for i in (0, 1, 2, 5, 6)] == [texts[i] for i in (0, 1, 2, 5, 6)]
    tokens = stages["byte_bpe"](spark, docs, sf001)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    back = {r.doc_id: hashlib.sha256(bytes(r.decoded)).digest() for r in byte_bpe.decode(tokens, ranks).collect()}
    assert back == {i: hashlib.sha256((t or "").encode()).digest() for i, t in enumerate(texts)}


def test_pipeline_runs_over_odd_rows(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    assert 0 < tokens.count() <= spark.read.parquet(f"{odd}/documents.parquet").count()
