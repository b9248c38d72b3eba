"""Plan shape of the flagship summary: one listing scan of two columns, one
aggregation shuffle before the districts are joined, no Python stage."""

import pytest

from rentlens.operators import stats
from rentlens.sources import tables


@pytest.mark.parametrize("extra,threshold", [(0, "10m"), (2000, "10m"), (0, "-1"), (2000, "-1")])
def test_district_summary_plan(spark, sf001, extra, threshold):
    districts = tables.districts(spark, sf001)
    more = spark.range(extra).selectExpr("'card' profile", "int(id + 100) pos", "'s' slug", "'x' || id area", "1 n_pages")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        df = stats.district_summary(tables.listings_raw(spark, sf001), districts.unionByName(more))
        plan = df._jdf.queryExecution().executedPlan().toString()
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReadSchema: struct<area:string,price:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "Coalesce" not in plan
    assert plan.index("Join") < plan.index("HashAggregate")
    assert len(rows) == 7 + extra and rows[0].min_price is not None and rows[-1].pos == max(r.pos for r in rows)
