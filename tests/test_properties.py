"""Properties: results do not depend on partitioning; a table has no difference with itself."""

from ledgerline.plans import customers, reconcile, sales
from ledgerline.tables import read_table


def test_sales_sections_do_not_depend_on_partitioning(spark, data_dir):
    df = read_table(spark, f"{data_dir}/odd", "retail_sales")
    one = sales.sales_lines(df.coalesce(1))
    many = sales.sales_lines(df.repartition(13))
    for fn in (sales.daily_sales, sales.category_sales, sales.top_products, sales.kpi_summary,
               sales.line_total_quartiles, sales.top_products_per_category):
        assert fn(one).collect() == fn(many).collect(), fn.__name__


def test_segment_sections_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    master = customers.customers(read_table(spark, root, "customer_master"))
    orders = read_table(spark, root, "customer_orders")
    a = customers.segment_sales_left(customers.order_lines(orders.coalesce(1)), master)
    b = customers.segment_sales_left(customers.order_lines(orders.repartition(11)), master.repartition(5))
    assert a.collect() == b.collect()


def test_a_table_has_no_difference_with_itself(spark, data_dir):
    df = read_table(spark, f"{data_dir}/odd", "retail_sales")
    result = reconcile.reconcile(df, df.repartition(7))
    assert result["differences"].count() == 0
    s = result["summary"].first()
    assert s.is_equivalent and s.json_record_count == s.parquet_record_count == df.count()
    assert reconcile.keyed_daily_diff(df, df).count() == 0
