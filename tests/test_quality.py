import datetime as dt
from decimal import Decimal

import pytest

from orderlens import jobs, schema
from orderlens.functions.text import fold_name
from orderlens.plans import cleaning, identity, quality
from orderlens.sources.tables import read_customers, read_orders
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.row_counts, quality.ROW_COUNTS_SQL),
    (jobs.quality_profile, quality.QUALITY_PROFILE_SQL),
    (jobs.financial_consistency, quality.FINANCIAL_CONSISTENCY_SQL),
    (jobs.inconsistent_orders, quality.INCONSISTENT_ORDERS_SQL),
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (jobs.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    (jobs.check_domains, quality.CHECK_DOMAINS_SQL),
    (jobs.duplicate_orders_report, quality.DUPLICATE_ORDERS_REPORT_SQL),
    (jobs.deduplicate_orders, quality.DEDUPLICATE_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _orders(spark, rows):
    full = []
    for i, (status, subtotal, discount, shipping, tax, total) in enumerate(rows, 1):
        full.append((i, 1, dt.date(2024, 1, 1), "X", "p", 1, subtotal, discount, subtotal, shipping, tax, total,
                     "Card", status, "Standard", "Web", None, 3, 4))
    return spark.createDataFrame(full, schema.ORDER_SCHEMA)


def test_tolerance_is_strict_and_expected_amount_unrounded(spark):
    d = Decimal
    rows = [("Delivered", d("100"), d("10"), d("5"), d("9"), t) for t in ("104.00", "104.02", "104.03", "103.97")]
    rows = [r[:5] + (d(r[5]),) for r in rows]
    assert quality.financial_consistency(_orders(spark, rows)).first()[0] == 2
    listed = quality.inconsistent_orders(_orders(spark, rows)).collect()
    assert sorted(r.difference for r in listed) == [d("-0.0300"), d("0.0300")]
    assert {r.expected for r in listed} == {d("104.0000")}


def test_null_status_discount_and_cancelled_are_skipped(spark):
    d = Decimal
    rows = [
        ("Cancelled", d("100"), d("10"), d("5"), d("9"), d("1.00")),
        (None, d("100"), d("10"), d("5"), d("9"), d("1.00")),
        ("Delivered", d("100"), None, d("5"), d("9"), d("1.00")),
        ("CANCELLED", d("100"), d("10"), d("5"), d("9"), d("1.00")),
    ]
    assert quality.financial_consistency(_orders(spark, rows)).first()[0] == 1


def test_fold_name():
    # Made-up names for the test.
    assert fold_name("  Émile   Zoë ") == "emile zoe"
    assert fold_name("ＡＢＣ") == "abc"
    assert fold_name("Straße", casefold=True) == "strasse"
    assert fold_name(None) is None


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, first, last, city in rows:
        parent.setdefault(cid, cid)
        key = tuple(fold_name(v, casefold=True) if v is not None else None for v in (first, last, city))
        if all(key):
            by_key.setdefault(key, []).append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {cid: find(cid) for cid in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {cid: (root, sizes[root]) for cid, root in roots.items()}


def test_identity_clusters_equal_brute_force(spark, sf_odd):
    people = read_customers(spark, sf_odd)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(people).collect()}
    rows = [tuple(r) for r in people.select("customer_id", "first_name", "last_name", "city").collect()]
    assert got == _brute_force_clusters(rows)


def test_identity_chain_links_transitively(spark):
    # Made-up people: 1~2 share one spelling, 2~3 another, 4 stands alone, 5 has an empty city.
    rows = [(1, "Ana", "Lee", "Paris"), (2, "ana ", "LEE", "Paris"), (2, "Bo", "Kim", "Lyon"),
            (3, "Bo", "Kim", "Lyon"), (4, "Ana", "Lee", "Nice"), (5, "Ana", "Lee", ""), (6, "Ana", "Lee", "")]
    df = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, city string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_duplicate_candidates_laws(spark):
    # Made-up people for the test.
    rows = [(1, "Zoë", "Dupont", "Lyon"), (2, " ZOE ", "dupont", "lyon"), (2, "Zoe", "Dupont", "Lyon"),
            (3, "Max", "Roy", "Metz"), (3, "max", "roy", "metz"), (4, None, "Roy", "Metz")]
    df = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, city string")
    got = [tuple(r) for r in quality.customer_duplicate_candidates(df).collect()]
    assert got == [("zoe", "dupont", "lyon", [1, 2], 2)]


def test_clean_orders_properties(spark, sf_odd):
    raw = read_orders(spark, sf_odd)
    cleaned = cleaning.clean_orders(raw)
    assert cleaned.columns == schema.ORDER_COLUMNS
    assert cleaned.count() == cleaned.select("order_id").distinct().count()
    kept = {r[0] for r in raw.where("quantity IS NULL OR quantity > 0").select("order_id").distinct().collect()}
    assert {r[0] for r in cleaned.select("order_id").collect()} == kept
    statuses = {r[0] for r in cleaned.select("order_status").distinct().collect()}
    assert "CANCELLED" not in statuses and "Cancelled " not in statuses
    assert cleaned.where("customer_rating NOT BETWEEN 1 AND 5").count() == 0
    categories = {r[0] for r in cleaned.select("product_category").distinct().collect()}
    assert not any(c and ("&amp;" in c or c != c.strip()) for c in categories)
