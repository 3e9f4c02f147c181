"""Approximate marts stay within their stated tolerances of the exact answers."""

from sirenflow.operators import marts
from sirenflow.plans.gold import lake_fact


def test_approximate_quantiles_are_group_values_near_their_rank(spark, lake_mid):
    fact = lake_fact(spark, lake_mid)
    groups = {}
    for r in fact.select("town", "call_month", "minutes_to_scene").collect():
        groups.setdefault((r.town, r.call_month), []).append(r.minutes_to_scene)
    approx = marts.response_by_town_approx(fact).collect()
    assert len(approx) == len(groups)
    for row in approx:
        values = sorted(groups[(row.town, row.call_month)])
        n = len(values)
        assert row.incidents == n
        for q, got in ((0.5, row.median_response_min), (0.9, row.p90_response_min)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row, q)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (row, q, ranks)


def test_approximate_unit_counts_within_five_percent(spark, lake_mid):
    from pyspark.sql import functions as F

    fact = lake_fact(spark, lake_mid)
    exact = {r.call_month: r.n for r in fact.groupBy("call_month").agg(F.count_distinct("ambulance_id").alias("n")).collect()}
    for row in marts.active_units_approx(fact).collect():
        assert abs(row.units_approx - exact[row.call_month]) <= 0.05 * exact[row.call_month]
