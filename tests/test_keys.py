"""Dense ids number every row once, whatever the partitioning."""

from pyspark.sql import functions as F
from listening_warehouse.operators import star
from listening_warehouse.operators.star import songplays
from listening_warehouse.sources import tables


def test_ids_do_not_depend_on_partitioning(spark, odd):
    facts = songplays(tables.listen_events(spark, odd), tables.song_catalog(spark, odd))
    once = star.with_songplay_ids(facts, start=5)
    again = star.with_songplay_ids(facts.repartition(7), start=5)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, again.collect()))
    n = once.count()
    assert tuple(once.agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id")).first()) == (5, n + 4, n)
