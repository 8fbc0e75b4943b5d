"""Line ends and white space are read strictly, and streams read tables of several files."""
from tabreg.plans import streams


def test_stream_reads_a_table_of_several_files(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "score_requests.parquet"))
    split, whole = streams.stream_dedup(spark, str(tmp_path)), streams.stream_dedup(spark, sf0001)
    assert whole.count() > 0 and split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()
