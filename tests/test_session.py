"""The shared work folder stays in place however many outputs a session writes."""

from tabreg.session import checkpoint_root, work_path


def test_work_paths_keep_their_depth(spark):
    paths = [work_path(spark, "table") for _ in range(300)]
    assert len(set(paths)) == 300
    assert len({path.count("/") for path in paths}) == 1
    assert all(path.startswith(checkpoint_root(spark)) for path in paths)
    spark.range(3).write.parquet(paths[-1])
    assert spark.read.parquet(paths[-1]).count() == 3
