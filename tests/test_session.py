import glob
import time

from logtide.session import SHUFFLE_CLEANUP_CONF, materialize


def _shuffle_files(spark):
    folder = spark.sparkContext.getConf().get("spark.local.dir", "/tmp")
    return set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))


def test_a_written_table_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    counts = spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count()
    written = materialize(counts, "counts")
    deadline = time.monotonic() + 20
    while (left := _shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
    assert written.count() == counts.count() == 100
