import gc
import time

from candlewick.workspace import materialize


def _folders(spark):
    path = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in files.listStatus(path) if f.getPath().getName().startswith("rdd-")}


def test_written_copies_go_when_no_longer_used(spark):
    kept = materialize(spark.range(7))
    before = _folders(spark)
    dropped = [materialize(spark.range(i)) for i in range(1, 6)]
    made = _folders(spark) - before
    assert len(made) == 5 and sum(df.count() for df in dropped) == 15
    del dropped
    until = time.time() + 60
    while made & _folders(spark) and time.time() < until:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert len(made & _folders(spark)) <= 1  # the session may still hold on to its last query
    assert kept.count() == 7
