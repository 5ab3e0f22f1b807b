"""Models: held-out churn accuracy, complete segments and well-formed recommendations."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from listening_warehouse import jobs
from listening_warehouse.operators import models
from listening_warehouse.sources import tables


def test_churn_scores_rank_cancellers_first(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    events = tables.listen_events(spark, data_dir)
    scores, held_out_auc = models.churn_scores(events)
    assert held_out_auc >= 0.7
    active = events.where(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("user_id")).count() \
        .where(F.col("count") >= 50)
    active_scores = scores.join(active, "user_id").withColumn("label", F.col("churned").cast("double"))
    assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_score").evaluate(active_scores) >= 0.7
    users = events.where(F.col("userId").isNotNull()).select("userId").distinct().count()
    assert scores.count() == users
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_listeners_with_cancellation_rows_only_all_score_the_churn_rate(spark, data_root):
    events = tables.listen_events(spark, f"{data_root}/sf0.01")
    cancelled = events.where(F.col("page") == "Cancellation Confirmation")
    silent = cancelled.withColumn("userId", F.col("userId") + 1_000_000)
    scores, _ = models.churn_scores(events.unionByName(silent))
    assert scores.where(F.col("user_id") > 1_000_000).select("churn_score").distinct().count() == 1


def _with_untimed_listener(events):
    """``events`` and one more listener, made up for the test, whose events have no time."""
    untimed = events.where((F.col("page") == "NextSong") & F.col("userId").isNotNull()).limit(3)
    return events.unionByName(untimed.withColumn("userId", F.lit(1_000_000)).withColumn("ts", F.lit(None).cast("long")))


def test_listeners_without_event_times_are_scored(spark, data_root):
    scores, _ = models.churn_scores(_with_untimed_listener(tables.listen_events(spark, f"{data_root}/sf0.01")))
    assert [r.churned for r in scores.where("user_id = 1000000 AND churn_score BETWEEN 0 AND 1").collect()] == [False]


def test_every_listener_gets_one_segment(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    segments = jobs.user_segments(spark, data_dir)
    users = tables.listen_events(spark, data_dir).where(F.col("userId").isNotNull()).select("userId").distinct().count()
    assert segments.count() == users == segments.select("user_id").distinct().count()
    assert segments.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0


def test_listeners_without_event_times_get_a_segment(spark, data_root):
    segments = models.listener_segments(_with_untimed_listener(tables.listen_events(spark, f"{data_root}/sf0.01")))
    assert segments.where("user_id = 1000000 AND segment BETWEEN 0 AND 4").count() == 1


def test_segments_compute_listener_features_once(spark, data_root):
    read = models.listener_segments(tables.listen_events(spark, f"{data_root}/sf0.001")).inputFiles()
    assert read and all("listener-features-" in path for path in read)


def test_recommendations_are_ten_distinct_catalog_songs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    recs = jobs.als_song_recommendations(spark, data_dir)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("song_id").alias("d"),
                                           F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per_user.where((F.col("n") != 10) | (F.col("d") != 10) | (F.col("lo") != 1) | (F.col("hi") != 10)).count() == 0
    catalog = tables.song_catalog(spark, data_dir).select("song_id")
    assert recs.join(catalog, "song_id", "left_anti").count() == 0
