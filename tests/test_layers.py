from feedline.plans.common import bronze_rows, silver_rows


def _fanout(spark, tables_dir):
    # Extra rows from duplicate customer and product keys (each duplicate multiplies its facts).
    from feedline.operators.enrich import enrich
    from feedline.sources.tables import read_dimensions
    return enrich(silver_rows(spark, tables_dir), read_dimensions(spark, tables_dir)).count() - \
        silver_rows(spark, tables_dir).count()


def test_silver_by_date_is_ranked_and_sorted_after_a_single_shuffle(spark, sf001):
    from feedline.plans.common import silver_by_date
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        silver = silver_by_date(bronze_rows(spark, sf001))
        plan = silver._jdf.queryExecution().executedPlan().toString()
        dates = silver.select("date_reported").rdd.glom().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    for part in dates:
        days = [(r[0] is not None, r[0]) for r in part]
        assert days == sorted(days)
    whole = silver_rows(spark, sf001)
    assert silver.exceptAll(whole).isEmpty() and silver.count() == whole.count()
