import pytest

from orderlens import jobs
from orderlens.plans import sales
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.executive_kpis, sales.EXECUTIVE_KPIS_SQL),
    (jobs.monthly_revenue_trend, sales.MONTHLY_REVENUE_TREND_SQL),
    (jobs.product_performance, sales.PRODUCT_PERFORMANCE_SQL),
    (jobs.category_yoy_growth, sales.CATEGORY_YOY_GROWTH_SQL),
    (jobs.order_experience, sales.ORDER_EXPERIENCE_SQL),
    (jobs.discount_bands, sales.DISCOUNT_BANDS_SQL),
    (jobs.coupon_performance, sales.COUPON_PERFORMANCE_SQL),
    (jobs.seasonal_demand, sales.SEASONAL_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
