"""Recommendations for shoppers made up here, some with tastes of their own."""

import random

from orderlens.plans.recommendations import held_back_hit_rates, product_recommendations

SCHEMA = "customer_id long, order_date string, product_category string, product_name string"


def shoppers(spark):
    """Readers buy books and gardeners tools; everyone buys bread."""
    rng, rows = random.Random(2), []
    for c in range(600):
        own = ("book", "tool")[c % 2]
        for day in range(1, 7):
            rows.append((c, f"2024-01-0{day}", own, f"{own} {rng.randrange(12)}"))
        rows += [(c, "2024-01-01", "food", f"bread {k}") for k in rng.sample(range(14), 4)]
    rows += [(9999, "2024-02-01", own, f"{own} {k}") for own in ("book", "tool") for k in range(12)]
    rows += [(9999, "2024-02-01", "food", f"bread {k}") for k in range(11)]
    rows += [(None, "2024-01-01", "food", "bread 1"), (1, "2024-01-01", None, "x"), (1, "2024-01-01", "food", None)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("customer_id", "date(order_date) AS order_date", "product_category", "product_name")


def test_every_customer_gets_new_products(spark):
    orders = shoppers(spark)
    found = {}
    for r in sorted(product_recommendations(orders, k=5).collect(), key=lambda r: (r["customer_id"], r["rank"])):
        found.setdefault(r["customer_id"], []).append((r["product_category"], r["product_name"], r["score"], r["rank"]))
    owned = {}
    for r in orders.where("customer_id is not null").collect():
        owned.setdefault(r["customer_id"], set()).add((r["product_category"], r["product_name"]))
    assert set(found) == set(owned)
    for customer, rows in found.items():
        assert [r[3] for r in rows] == list(range(1, (3 if customer == 9999 else 5) + 1))
        assert len({r[:2] for r in rows} - owned[customer]) == len(rows)
        assert [r[2] for r in rows] == sorted((r[2] for r in rows), reverse=True)
    assert product_recommendations(orders.where("customer_id < 0")).count() == 0


def test_tastes_are_learned(spark):
    quality = held_back_hit_rates(shoppers(spark), k=3).first()
    assert quality["customers"] == 600 and quality["hit_rate"] > 1.3 * quality["best_seller_hit_rate"]


def test_candidates_stay_with_their_customer(spark):
    """A customer has many times more candidates than purchases. None may be sent between tasks."""
    plan = product_recommendations(shoppers(spark), k=5)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning(customer_id#" in line and "product#" in line.split("hashpartitioning")[1]]
