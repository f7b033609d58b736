import pytest
from pyspark.sql import functions as F

from candlewick.feeds import BOOK, KLINE
from candlewick.operators import messages as msg
from candlewick.operators import quality as qa
from candlewick.plans import analytics as A
from candlewick.plans import ingest as I
from candlewick.plans import ingest_sql as IS
from candlewick.plans import quality_sql as Q
from candlewick.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    (A.frame_duplicate_report, Q.FRAME_DUPLICATE_REPORT_SQL),
    (A.frame_channel_census, Q.FRAME_CHANNEL_CENSUS_SQL),
    (A.late_kline_frames, Q.LATE_KLINE_FRAMES_SQL),
    (A.top_symbols_approx, Q.TOP_SYMBOLS_EXACT_SQL),
    (A.wire_conformance_report, Q.WIRE_CONFORMANCE_REPORT_SQL),
    (A.candle_delivery_audit, Q.CANDLE_DELIVERY_AUDIT_SQL),
    (A.candle_table_repair, Q.CANDLE_TABLE_REPAIR_SQL),
    (A.repeated_messages, Q.REPEATED_MESSAGES_SQL),
    (I.kline_frame_scan, IS.KLINE_FRAME_SCAN_SQL),
    (I.book_frame_scan, IS.BOOK_FRAME_SCAN_SQL),
    (I.kline_encode, IS.KLINE_ENCODE_SQL),
    (I.book_encode, IS.BOOK_ENCODE_SQL),
    (I.kline_wire_roundtrip, IS.KLINE_WIRE_ROUNDTRIP_SQL),
    (I.book_wire_roundtrip, IS.BOOK_WIRE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_root"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("feed,sql", [(KLINE, IS.KLINE_MESSAGE_REJECTS_VALID_UTF8_SQL),
                                      (BOOK, IS.BOOK_MESSAGE_REJECTS_VALID_UTF8_SQL)], ids=["kline", "book"])
def test_message_rejects(spark, sf01, feed, sql):
    out = msg.message_rejects(read_table(spark, sf01, f"{feed.name}_messages"), feed)
    assert_same_rows(out.where(F.col("reason") != "invalid_utf8"), sf01, sql)
    bad = out.where(F.col("reason") == "invalid_utf8").collect()
    assert bad and all("�" in r.value_text for r in bad)


def test_a_repaired_table_needs_no_second_repair(spark, sf01, tmp_path):
    table = f"{tmp_path}/kline_1m_data"
    read_table(spark, sf01, "kline_1m_data").write.parquet(table)
    before = spark.read.parquet(table).count()
    repaired = A.candle_table_repair(spark, sf01, table).count()
    assert repaired > 0 and spark.read.parquet(table).count() == before + repaired
    assert A.candle_table_repair(spark, sf01, table).count() == 0


def test_no_frequent_value_is_lost_in_few_buckets(spark, sf01):
    messages = read_table(spark, sf01, "book_messages")
    few, many = qa.repeated_values(messages, buckets=50), qa.repeated_values(messages)
    assert few.exceptAll(many).count() == 0 and few.count() == many.count() > 0
