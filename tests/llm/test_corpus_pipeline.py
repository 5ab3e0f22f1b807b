"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import corpus_pipeline


def test_near_duplicates_go_row_by_row(spark):
    prose = " ".join(f"word{i}" for i in range(100))
    rows = [(5, "one text"), (None, "one text"), (None, "a clean text"), (None, prose), (None, prose + " more"),
            (7, "first of two"), (7, "one text"), (8, "again"), (8, "again"), (3, "late but small"), (9, "late but small"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    prose_kept = [r for r in got if r[1] and r[1].startswith(prose)]
    assert len(prose_kept) == 1
    assert sorted((r for r in got if r not in prose_kept), key=str) == sorted([
        (5, "one text"), (None, "a clean text"), (7, "first of two"), (8, "again"), (3, "late but small"), (None, None), (None, "")], key=str)
