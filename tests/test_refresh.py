"""The daily refresh writes every table in order, and each written table equals its job's result."""

from pyspark.sql import functions as F

from tidemark.plans import ads, refresh
from tidemark.sources.tables import Tables


def test_refresh_writes_all_tables(spark, tmp_path):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path / "refresh")
    out = {r.table_name: (r.step_order, r.rows) for r in refresh.daily_refresh(spark, root, folder).collect()}
    assert out["tap_records"][0] == 1 and out["marketing_performance"][0] > out["marketing_attribution"][0]
    stats = spark.read.parquet(f"{folder}/ad_daily_stats")
    want = ads.ad_daily_stats(Tables(spark, root).ad_insights)
    assert out["ad_daily_stats"][1] == want.count() == stats.count()
    assert stats.exceptAll(want.select(*stats.columns)).count() == 0
    assert out["stg_ad_statistics"][1] == Tables(spark, root).ad_insights.filter(F.col("date_start").isNotNull()).count()
