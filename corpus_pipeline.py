"""Turn raw documents into training tokens.

Toxic documents go, one of each group of near-duplicates stays, documents that hold benchmark items
go, personal data is masked, and what is left is encoded. Each stage reads what its predecessor
wrote, so a stopped run can go on from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_warehouse.llm import byte_bpe
from listening_warehouse.llm.decontamination import with_leaks
from listening_warehouse.llm.near_duplicates import near_duplicates
from listening_warehouse.llm.personal_data import mask_personal_data
from listening_warehouse.llm.queries import RANK_FILE, TOXIC_FROM, toxicity_model
from listening_warehouse.llm.toxicity import score_toxicity
from listening_warehouse.session import written
from listening_warehouse.sources.tables import read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity_model(spark, sf_dir, docs)
    return score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, rows without an id last.
    Each row is judged by its own text, also where ids are missing or repeat."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, id_column="_row", words=5, percent=80).select(F.col("doc_id").alias("_row"), "component_id")
    # Rows that share an id are told apart by their texts, so the choice does not hang on how they are stored.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    stays = rows.select("_row", order.alias("order")).join(groups, "_row").groupBy("component_id").agg(F.min("order")["_row"].alias("_row"))
    return rows.join(stays, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return with_leaks(docs, read(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).drop("leaks")


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and the token ids of each document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_bpe.encode(docs, ranks, keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of ``documents`` after all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
