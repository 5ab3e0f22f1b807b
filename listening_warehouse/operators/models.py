"""Models learned from listening behaviour, trained and applied with Spark ML.

* ``listener_features`` - one row of behaviour rates per listener, from grouped aggregations
  (a listener with a huge share of events is combined map-side like any other);
* ``churn_scores``      - a random-forest classifier of who cancels, trained on a seeded 70%
  of listeners; the held-out ROC AUC is returned and attached to the score column's metadata;
* ``listener_segments`` - k-means clusters of the standardised features;
* ``song_recommendations`` - implicit-feedback ALS on (listener, catalog song) play counts,
  the top ``k`` songs per listener.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timeparts as tp
from ..functions.keys import dense_ids
from ..session import checkpoint_root, written
from .activity import is_play
from .best_matches import best_matches
from .sketches import uniform_from_hash


CANCEL_PAGES = ["Cancel", "Cancellation Confirmation"]
# App pages whose share of a listener's events describes how they use the app.
PAGES = ["NextSong", "Home", "Thumbs Up", "Thumbs Down", "Roll Advert", "Add to Playlist",
         "Add Friend", "Upgrade", "Submit Upgrade", "Downgrade", "Submit Downgrade", "Logout",
         "Settings", "Help", "Error", "About", "Save Settings"]
DAY_MS = 86_400_000


def _feature_name(page: str) -> str:
    return "share_" + page.lower().replace(" ", "_")


def listener_features(events: DataFrame) -> DataFrame:
    """Per listener (user_id): activity volume and rates, from every event except the
    cancellation pages and cancelled-account events."""
    rows = events.where(F.col("userId").isNotNull()
                        & ~F.col("page").isin(CANCEL_PAGES)
                        & (F.col("auth") != F.lit("Cancelled")))
    n = F.count(F.lit(1))
    shares = [(F.sum(F.when(F.col("page") == p, 1).otherwise(0)) / n).alias(_feature_name(p)) for p in PAGES]
    agg = rows.groupBy(F.col("userId").alias("user_id")).agg(
        n.cast("double").alias("events"),
        F.sum(F.when(is_play(), 1).otherwise(0)).cast("double").alias("plays"),
        F.countDistinct("sessionId").cast("double").alias("sessions"),
        F.countDistinct(tp.event_date("ts")).cast("double").alias("active_days"),
        (F.sum(F.when(F.col("level") == "paid", 1).otherwise(0)) / n).alias("paid_share"),
        (F.sum(F.when(F.col("status") == 404, 1).otherwise(0)) / n).alias("error_share"),
        F.avg("itemInSession").alias("mean_item_in_session"),
        F.max(F.when(F.col("gender") == "M", 1.0).otherwise(0.0)).alias("male"),
        ((F.min("ts") - F.min("registration")) / F.lit(DAY_MS)).alias("tenure_days_at_first_event"),
        *shares)
    # Events without a time belong to no day.
    return agg.select(
        "*",
        (F.col("plays") / F.col("sessions")).alias("plays_per_session"),
        F.try_divide("events", "active_days").alias("events_per_active_day"),
    ).na.fill(0.0)


FEATURES = (["events", "plays", "sessions", "active_days", "paid_share", "error_share", "mean_item_in_session",
             "male", "tenure_days_at_first_event", "plays_per_session", "events_per_active_day"]
            + [_feature_name(p) for p in PAGES])

VOLUMES = ["events", "plays", "sessions", "active_days", "plays_per_session", "events_per_active_day"]


def churn_labels(events: DataFrame) -> DataFrame:
    """(user_id, churned) for every listener: churned when they reached the cancellation
    confirmation page."""
    rows = events.where(F.col("userId").isNotNull())
    return rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.col("page") == F.lit("Cancellation Confirmation")).alias("churned"))


METRICS_VIEW = "churn_prediction_metrics"


def churn_scores(events: DataFrame, train_share: float = 0.7, seed: int = 7) -> tuple[DataFrame, float | None]:
    """((user_id, churned, churn_score) for every listener, held-out ROC AUC).

    A listener without any event that may count as a feature would be known by just that, so such
    listeners neither train nor test the model and score the churn rate of those who train it."""
    labels = churn_labels(events)
    data = labels.join(listener_features(events).withColumn("known", F.lit(True)), "user_id", "left").na.fill(0.0) \
        .withColumn("label", F.col("churned").cast("double"))
    in_train = uniform_from_hash(seed, F.col("user_id")) < F.lit(train_share)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=6, seed=seed),
    ]).fit(data.where(in_train & F.col("known")))
    rate = data.where(in_train & F.col("known")).agg(F.avg("label")).first()[0]
    scored = model.transform(data).withColumn(
        "churn_score", F.when(F.col("known"), vector_to_array("probability")[1]).otherwise(F.lit(rate)))
    held_out = scored.where(~in_train & F.col("known"))
    auc = None
    if held_out.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_score",
                                            metricName="areaUnderROC").evaluate(held_out)
    # Readable by name in the session; null when the held-out listeners all have one label.
    events.sparkSession.createDataFrame([(auc,)], "held_out_roc_auc double").createOrReplaceTempView(METRICS_VIEW)
    result = scored.select(
        F.col("user_id").cast("int").alias("user_id"), "churned",
        F.col("churn_score").cast("double").alias("churn_score"))
    return result, auc


def listener_segments(events: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """(user_id, segment, events, plays, sessions, paid_share, plays_per_session): k-means on
    the standardised listener features."""
    # Each pass of the clustering reads them again.
    features = written(listener_features(events), "listener-features")
    # Volumes are heavy-tailed; clustering their logarithms keeps one listener with a tenth of
    # all events from becoming a segment of its own.
    for c in VOLUMES:
        features = features.withColumn(f"log_{c}", F.log1p(c))
    inputs = [f"log_{c}" if c in VOLUMES else c for c in FEATURES]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(features)
    return model.transform(features).select(
        F.col("user_id").cast("int").alias("user_id"), F.col("segment").cast("int").alias("segment"),
        "events", "plays", "sessions", "paid_share", "plays_per_session")


def song_recommendations(events: DataFrame, catalog: DataFrame, k: int = 10, rank: int = 16,
                         iterations: int = 10, seed: int = 5) -> DataFrame:
    """Top ``k`` catalog songs per listener by implicit-feedback ALS on play counts.

    A play counts for every catalog record of its exact title (as in the fact table); songs
    get dense integer ids for the factorisation."""
    checkpoint_root(events.sparkSession)
    plays = events.where(is_play() & F.col("userId").isNotNull() & F.col("song").isNotNull())
    per_title = plays.groupBy(F.col("userId").alias("user_id"), F.col("song").alias("title")) \
        .agg(F.count(F.lit(1)).alias("plays"))
    songs = catalog.where(F.col("title").isNotNull() & F.col("song_id").isNotNull()) \
        .select("title", "song_id").distinct()
    matched = per_title.join(songs, "title").groupBy("user_id", "song_id").agg(F.sum("plays").alias("plays"))
    index = dense_ids(catalog.where(F.col("song_id").isNotNull()).select("song_id").distinct(), "item")
    ratings = matched.join(index, "song_id").select("user_id", F.col("item").cast("int").alias("item"),
                                                    F.col("plays").cast("float").alias("plays"))
    als = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=iterations, regParam=0.05, alpha=10.0, seed=seed, checkpointInterval=5,
              coldStartStrategy="drop")
    model = als.fit(ratings)
    top = best_matches(model.userFactors, model.itemFactors, k)
    return top.join(index, "item").select(
        F.col("id").cast("int").alias("user_id"), F.col("rank").cast("int").alias("rank"),
        "song_id", F.col("score").cast("double").alias("score"))
