"""Plan shape: no Python in the batch report plans, filters and columns pushed to the scan."""

from ledgerline.plans import customers, sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_products_uses_top_k_not_full_sort(spark, data_dir):
    text = plan(sales.run_top_products(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_top_per_group_limits_before_shuffle(spark, data_dir):
    df = sales.run_top_products_per_category(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in plan(df)
