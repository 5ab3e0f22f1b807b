"""Secrets in texts, with false findings removed by a random forest.

Long tokens with digits or with capitals inside are candidates. Most are no secrets: commit ids, checksums, file
names, long words. A random forest trained on labelled findings tells them apart by length, changes
between letters and digits, how much of the token common words cover, whether it is part of a path,
and the words beside it. Features and forest run in Spark's JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import located

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9]|[A-Za-z+/_=-]*[a-z][A-Z])[A-Za-z0-9+/_=-]{16,}+(?![A-Za-z0-9+/_=-])"
_WORD_PARTS = (r"(?i)the|and|ing|ion|ent|ver|der|ich|que|con|est|ere|all|our|ment|able|file|test|data|name|user|page|"
               r"image|version|index|main|release|build|config")
_SECRET_WORDS = r"(?i)(?:token|secret|passw|api.?key|auth|credential|private.?key|bearer)[^A-Za-z]*$"
_PLAIN_WORDS = r"(?i)(?:commit|sha\d*|md5|hash|checksum|digest|etag|version|revision|id|uuid|build|tree|blob)[^A-Za-z]*$"


def features(text: Column, before: Column, after: Column) -> dict[str, Column]:
    size = F.char_length(text)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size
    letters = F.split(text, "")
    return {
        "size": size.cast("double"), "digits": share("[0-9]"), "upper": share("[A-Z]"), "signs": share("[^A-Za-z0-9]"),
        "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"), "variety": F.size(F.array_distinct(letters)) / size,
        "words": 1 - F.char_length(F.regexp_replace(text, _WORD_PARTS, "")) / size,
        "path": (F.contains(text, F.lit("/")) | before.rlike(r"[./\\]$") | after.rlike(r"^\.[A-Za-z]")).cast("double"),
        "secret_word": before.rlike(_SECRET_WORDS).cast("double"), "plain_word": before.rlike(_PLAIN_WORDS).cast("double"),
        "quoted": (before.rlike("[\"'`]$") & after.rlike("^[\"'`]")).cast("double")}


def _with_features(findings: DataFrame) -> tuple[DataFrame, list[str]]:
    columns = features(F.col("candidate"), F.col("before"), F.col("after"))
    return findings.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"_f_{n}") for n, c in columns.items()]), [f"_f_{n}" for n in columns]


def fit_secret_model(findings: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 5) -> PipelineModel | None:
    """Train on labelled findings: candidate, before, after (texts) and label (1 for a secret). At
    most about ``max_rows`` rows are used, chosen by hash. Rows with a null in them are left out. Without any there is no model."""
    usable = findings.select("candidate", "before", "after", F.col("label").cast("double").alias("label")).dropna()
    total = usable.count()
    if not total:
        return None
    share = min(1.0, max_rows / total)
    sample = usable.where(F.pmod(F.xxhash64("candidate", "before", "label"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    known, names = _with_features(sample)
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=17)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="_features"), forest]).fit(known)


def find_candidates(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row for each candidate in the whole texts: doc_id, start, end (code points), candidate,
    before and after. Null texts have none."""
    text = F.col(text_column)
    return docs.where(text.rlike(r"[A-Za-z0-9+/_=-]{16}")) \
        .select(F.col(id_column).alias("doc_id"), F.inline(located(text, CANDIDATE))).withColumnRenamed("text", "candidate")


def scan_secrets(docs: DataFrame, model: PipelineModel | None, least: float = 0.5, text_column: str = "text",
                 id_column: str = "doc_id") -> DataFrame:
    """(doc_id, start, end, secret_sha256, score) of the candidates that the model takes for secrets
    with a probability of at least ``least``. The secret itself is not returned. Without a model nothing
    tells candidates apart, and each scores a half."""
    known, _ = _with_features(find_candidates(docs, text_column, id_column))
    scored = known.withColumn("score", F.lit(0.5)) if model is None else model.transform(known).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.where(F.col("score") >= least).select("doc_id", "start", "end", F.sha2("candidate", 256).alias("secret_sha256"), "score")
