"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_copies_with_scattered_edits_are_dropped(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [f"x{i}" if i in (20, 70, 120, 170) else w for i, w in enumerate(words)]
    other = [f"x{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(other))]
    assert {r.doc_id for r in corpus_pipeline.drop_similar(spark, documents(spark, rows), "").collect()} == {1, 3}


def test_repeated_and_missing_ids_lose_copies_only(spark):
    long = " ".join(f"w{i}" for i in range(100))
    near = long.replace("w50 ", "x ")
    for stage, copy in ((corpus_pipeline.drop_copies, long), (corpus_pipeline.drop_similar, near)):
        rows = [(1, long), (1, long), (2, copy), (2, "of its own"), (None, copy), (None, "nameless"), (None, "nameless"), (3, None)]
        got = stage(spark, documents(spark, rows), "").collect()
        want = [(1, long), (2, "of its own"), (3, None), (None, "nameless")]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
