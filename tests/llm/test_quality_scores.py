import zlib

import numpy as np

from logtide.llm.quality_scores import isotonic, quality_scores, score_quality
from logtide.sources.tables import read_table
from tests.llm.rows import ODD, documents, prose


def test_unseen_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = {r["doc_id"]: r for r in quality_scores(spark, folder).collect()}
    ids = [r["doc_id"] for r in read_table(spark, folder, "documents").select("doc_id").collect()]
    assert sorted(found) == sorted(ids)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and r["predicted"] == int(r["score"] >= 0.5)
               and 0 <= r["score"] <= 1 for i, r in found.items())
    held = [(r["quality"], found[r["doc_id"]]) for r in read_table(spark, folder, "labels").collect()
            if found[r["doc_id"]]["held_out"]]
    right = {label: np.mean([f["predicted"] == label for q, f in held if q == label]) for label in (0, 1)}
    assert right[0] > 0.9 and right[1] > 0.98, right


def test_scores_rise_with_the_share_of_good_texts(spark):
    """Made-up labels: prose is good, shouting is not."""
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper()) for i in range(300)]
    docs = documents(spark, [*rows, *((i, t) for i, t in ODD if i is not None)]).selectExpr("*", "doc_id < 200 as seen", "1 as score")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(5, None), (7, 9), (10 ** 6, 1)], "doc_id long, quality int")
    found = score_quality(docs, labels, "seen").collect()
    assert len(found) == docs.count()
    unseen = [(r["doc_id"], r["score"]) for r in found if 200 <= r["doc_id"] < 300]
    assert all((score >= 0.5) == i % 2 for i, score in unseen)


def test_missing_labels(spark):
    docs = documents(spark, ODD).selectExpr("*", "true as seen")
    labels = spark.createDataFrame([(901, 1), (904, 1)], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(docs, labels, "seen").collect()} == {1.0}
    assert {r["score"] for r in score_quality(docs, labels.limit(0), "seen").collect()} == {0.5}
    assert score_quality(docs.limit(0), labels, "seen").collect() == []


def test_isotonic_regression_pools_what_falls():
    points, values = isotonic(np.arange(5.0), np.array([0, 3, 1, 2, 4]), np.full(5, 4))
    assert points.tolist() == [0, 2, 4] and values.tolist() == [0, 0.5, 1]
