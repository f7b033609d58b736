import pytest
from pyspark.sql import functions as F

from candlewick.feeds import BOOK, KLINE
from candlewick.plans import ingest, ingest_sql
from tests.oracle import assert_same_rows

CASES = [
    (ingest.kline_normalize, ingest_sql.KLINE_NORMALIZE_SQL),
    (ingest.book_normalize, ingest_sql.BOOK_NORMALIZE_SQL),
    (ingest.kline_subscription_filter, ingest_sql.KLINE_SUBSCRIPTION_SQL),
    (ingest.book_subscription_filter, ingest_sql.BOOK_SUBSCRIPTION_SQL),
    (ingest.kline_frame_rejects, ingest_sql.KLINE_FRAME_REJECTS_SQL),
    (ingest.book_frame_rejects, ingest_sql.BOOK_FRAME_REJECTS_SQL),
    (ingest.kline_typed, ingest_sql.KLINE_TYPED_SQL),
    (ingest.book_typed, ingest_sql.BOOK_TYPED_SQL),
    (ingest.kline_decode, ingest_sql.KLINE_DECODE_SQL),
    (ingest.book_decode, ingest_sql.BOOK_DECODE_SQL),
    (ingest.kline_typed_decimal, ingest_sql.KLINE_TYPED_DECIMAL_SQL),
    (ingest.book_typed_decimal, ingest_sql.BOOK_TYPED_DECIMAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_rejects_and_valid_frames_cover_every_row(spark, sf01):
    for feed, norm, rej in [(KLINE, ingest.kline_normalize, ingest.kline_frame_rejects),
                            (BOOK, ingest.book_normalize, ingest.book_frame_rejects)]:
        total = ingest._frames(spark, sf01, feed).count()
        assert norm(spark, sf01).count() + rej(spark, sf01).count() == total


def test_roundtrip_returns_the_same_records(spark, sf01):
    for norm, rt in [(ingest.kline_normalize, ingest.kline_wire_roundtrip),
                     (ingest.book_normalize, ingest.book_wire_roundtrip)]:
        a, b = norm(spark, sf01), rt(spark, sf01)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_encode_keeps_every_field(spark, sf01):
    for feed, job, norm in [(KLINE, ingest.kline_encode, ingest.kline_normalize),
                            (BOOK, ingest.book_encode, ingest.book_normalize)]:
        out = job(spark, sf01)
        assert out.where(F.col("n_fields") != len(feed.fields)).count() == 0
        assert out.drop("n_fields").exceptAll(norm(spark, sf01)).count() == 0


def test_typing_with_and_without_topic_hop_agree(spark, sf01):
    frames = ingest._frames(spark, sf01, KLINE)
    a = ingest.frames_to_typed(frames, KLINE, through_topic=True)
    b = ingest.frames_to_typed(frames, KLINE, through_topic=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frame_is_parsed_once_without_shuffle(spark, sf01):
    from candlewick.operators import frames as fr
    from candlewick.sources.frames import read_frames

    plan = _plan(fr.subscribe(fr.normalize(read_frames(spark, sf01, "kline"), KLINE), KLINE))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_job_only_spreads_rows_before_parsing(spark, sf01):
    plan = _plan(ingest.kline_subscription_filter(spark, sf01))
    assert plan.count("parseJson") == 1
    assert "hashpartitioning" not in plan
    assert "Exchange" not in plan or "RoundRobinPartitioning" in plan
