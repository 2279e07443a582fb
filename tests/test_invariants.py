"""Invariants over the real tables: grouped counts add up, ids are dense, keys resolve."""

from pyspark.sql import functions as F

from salewise.plans import event_path, loading, warehouse_path


def test_grouped_counts_sum_to_the_total(spark, data_dir):
    root = f"{data_dir}/odd"
    total = event_path.total_sales_summary(spark, root).first()["number_of_sales"]
    for job, col in [(event_path.sales_by_category, "number_of_sales"), (event_path.sales_by_state, "number_of_sales"),
                     (event_path.sales_by_city, "number_of_sales"),
                     (event_path.customer_insights, "number_of_purchases"),
                     (event_path.credit_card_usage, "number_of_transactions")]:
        assert job(spark, root).agg(F.sum(col)).first()[0] == total


def test_new_ids_are_dense_and_keys_resolve(spark, data_dir):
    root = f"{data_dir}/odd"
    load = loading._load(spark, root)
    wh = load.wh
    for new, old, id_col in [(load.categories, wh.categories, "category_id"), (load.products, wh.products, "product_id"),
                             (load.customers, wh.customers, "customer_id"), (load.facts, wh.sales, "sale_id")]:
        base = old.agg(F.max(id_col)).first()[0] or 0
        ids = sorted(r[0] for r in new.select(id_col).collect())
        assert ids == list(range(base + 1, base + 1 + len(ids)))
        firsts = [r[0] for r in new.orderBy(id_col).select("_first_offset" if id_col != "sale_id" else "offset").collect()]
        assert firsts == sorted(firsts)
    updated = loading.updated_warehouse(wh, load.members())
    facts = load.facts
    assert facts.join(updated.products, "product_id", "left_anti").count() == 0
    assert facts.join(updated.customers, "customer_id", "left_anti").count() == 0
    cats = updated.categories.select(F.col("category_id").cast("string").alias("category_id"))
    assert load.products.join(cats, "category_id", "left_anti").count() == 0


def test_warehouse_totals_count_every_fact(spark, data_dir):
    root = f"{data_dir}/odd"
    wh = warehouse_path.stored_warehouse(spark, root)
    assert warehouse_path.wh_totals(spark, root).first()["total_sales"] == wh.sales.count()
    joined = warehouse_path.sales_customers_join(spark, root).count()
    assert warehouse_path.wh_card_usage(spark, root).agg(F.sum("total_sales")).first()[0] == joined
