import random
import tempfile

import pytest

from orderlens import jobs
from orderlens.operators.selection import kth_smallest
from orderlens.plans import feed
from orderlens.sources.tables import read_orders, read_status_events
from tests.oracle import assert_matches_sql, rows_of

CASES = [
    (jobs.order_fulfillment_times, feed.ORDER_FULFILLMENT_TIMES_SQL),
    (jobs.late_event_report, feed.LATE_EVENT_REPORT_SQL),
    (jobs.order_status_as_of, feed.ORDER_STATUS_AS_OF_SQL),
    (jobs.status_mismatch_report, feed.STATUS_MISMATCH_REPORT_SQL),
    (jobs.status_transition_counts, feed.STATUS_TRANSITION_COUNTS_SQL),
    (jobs.sla_breach_orders, feed.SLA_BREACH_ORDERS_SQL),
    (jobs.order_event_sessions, feed.ORDER_EVENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_upsert_matches_sql_and_stores_merged_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    target = tempfile.mkdtemp()
    assert_matches_sql(jobs.order_status_upsert(spark, data_dir, target), feed.ORDER_STATUS_UPSERT_SQL, data_dir)
    merged = spark.read.parquet(f"{target}/shop_orders")
    assert merged.count() == read_orders(spark, data_dir).count()
    winners = dict(rows_of(feed.feed_status(read_status_events(spark, data_dir)).select("order_id", "status")))
    for order_id, status in rows_of(merged.select("order_id", "order_status").distinct()):
        if order_id in winners:
            assert status == winners[order_id]
    unknown = spark.read.parquet(f"{target}/unknown_order_events")
    known_ids = {r[0] for r in read_orders(spark, data_dir).select("order_id").collect()}
    assert all(r.order_id not in known_ids for r in unknown.collect())


def test_kth_smallest_equals_sorting(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randrange(0, 10**12)) for _ in range(3000)]
    rows += [("cold", rng.choice([7, 7, 7, 2**40, 3])) for _ in range(41)]
    rows += [("one", 99)]
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    ks = {g: (len(vs) + 1) // 2 for g, vs in groups.items()}
    df = spark.createDataFrame([(g, v, ks[g]) for g, v in rows], "g string, v long, k long")
    got = dict(rows_of(kth_smallest(df, ["g"], "v", "k")))
    assert {g: int(v) for g, v in got.items()} == {g: sorted(vs)[ks[g] - 1] for g, vs in groups.items()}
