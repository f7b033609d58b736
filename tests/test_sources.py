"""Connection settings and the plain-text frame reader. The credentials below are made up."""

import pyspark

from candlewick.sources.frames import read_text_frames
from candlewick.sources.topics import TopicConnection, kafka_package, read_topic_options


def test_kafka_options_for_one_subscription_with_escaped_credentials():
    conn = TopicConnection(bootstrap_servers="broker-1:9092,broker-2:9092", username='user"x', password='p\\w"d')
    opts = read_topic_options(conn, ["kline_data", "order_book_data"], start="earliest",
                              group_id="spark_order_book_consumer", max_offsets_per_trigger=1000, min_partitions=64)
    assert opts["subscribe"] == "kline_data,order_book_data"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.group.id"] == "spark_order_book_consumer"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "64"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user\\"x"' in opts["kafka.sasl.jaas.config"]
    assert 'password="p\\\\w\\"d"' in opts["kafka.sasl.jaas.config"]
    assert "p\\w" not in repr(conn)


def test_kafka_connector_matches_the_running_spark():
    assert kafka_package().endswith(":" + pyspark.__version__)
    assert "spark-sql-kafka-0-10_2.13" in kafka_package()


def test_text_frames_keep_lines_exactly(spark, tmp_path):
    path = tmp_path / "frames.txt"
    lines = ['{"data":{"u":1}}', "", "  padded  ", "not json"]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = read_text_frames(spark, str(path)).collect()
    assert [r.frame for r in out] == lines
    assert all(r.received_at is not None for r in out)


def test_keyed_messages_of_one_key_share_a_partition(spark, sf01):
    from pyspark.sql import functions as F

    from candlewick.streaming import jobs

    out = jobs.book_keyed_publish(spark, sf01)
    assert out.where(F.col("key_text") != F.upper("symbol")).count() == 0


def test_scans_are_spread_over_the_partitions_asked_for(spark, sf001):
    from candlewick.sources.tables import read_table, spread_rows

    rows = read_table(spark, sf001, "kline_frames")
    assert spread_rows(rows, 1).rdd.getNumPartitions() == rows.rdd.getNumPartitions()
    assert spread_rows(rows, 13).rdd.getNumPartitions() == 13
    spark.conf.set("spark.sql.files.minPartitionNum", "11")
    try:
        assert spread_rows(rows).rdd.getNumPartitions() == 11
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert spread_rows(rows).count() == rows.count()
