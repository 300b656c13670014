"""Jobs that store sales for others to read: partners' files, the star schema and the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.frames import union_all
from marketlake.operators import mart, reports, star
from marketlake.operators.item_files import read_item_lines
from marketlake.plans import mart as plans
from marketlake.session import lake_root, new_run_dir
from marketlake.sources import fs
from marketlake.sources.lake import external_scan, materialize_table, read_version, silver_write
from marketlake.tables import ORDER_ITEMS, read_table

STAR_SCHEMA_BUILD_SQL = """
SELECT i.order_id, p.product_id, s.seller_id, c.customer_unique_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       i.order_item_qty AS item_quantity, i.order_item_qty * CAST(i.price AS DOUBLE) + CAST(i.freight_value AS DOUBLE) AS gmv
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id
     LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON i.product_id = p.product_id
     LEFT JOIN (SELECT DISTINCT seller_id FROM sellers) s ON i.seller_id = s.seller_id"""

#: Panels of each dashboard, and whether they have a GMV column.
PANELS = {
    "revenue": {"gmv_total": True, "gmv_by_period": True, "top_categories": True, "top_sellers": True,
                "payment_methods": False, "average_reviews": False},
    "seller": {"seller_over_time": True, "seller_top_categories": True, "seller_rated_products": False},
}
DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dashboard}' AS dashboard, '{panel}' AS panel, CAST(count(*) AS BIGINT) AS rows, "
    f"{'sum(gmv)' if has_gmv else 'CAST(NULL AS DOUBLE)'} AS gmv FROM ({getattr(plans, panel.upper() + '_SQL')})"
    for dashboard, panels in PANELS.items() for panel, has_gmv in panels.items())


def item_file_intake(spark: SparkSession, root: str) -> DataFrame:
    """Load partners' item lines into a typed table, and set faulty lines aside as delivered with their reason."""
    lines, lake = read_item_lines(read_table(spark, root, "item_file_lines")), lake_root(spark, "item_file_intake")
    # Both tables take their rows from one stored parse: a filter on the fault would be moved into the scan
    # and there parse a line again for each column that it checks. Only faulty lines keep their text.
    parsed = new_run_dir(spark, "parsed_item_lines")
    lines = lines.withColumn("line", F.when(F.col("fault").isNotNull(), F.col("line")))
    lines = read_version(spark, silver_write(lines, parsed, "lines"))
    materialize_table(spark, lines.where("fault is null").drop("line", "fault"), f"{lake}/silver", "silver", "partner_items")
    materialize_table(spark, lines.where("fault is not null").select("line_id", "file_name", "line", "fault"), f"{lake}/silver", "silver",
                      "partner_items_faulty")
    fs.remove_own(spark, parsed)
    good, faulty = external_scan(spark, "silver", "partner_items"), external_scan(spark, "silver", "partner_items_faulty")
    return (good.withColumn("fault", F.lit(None).cast("string")).unionByName(faulty.drop("line"), allowMissingColumns=True)
            .select("line_id", "file_name", "fault", *ORDER_ITEMS.columns))


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Store four dimensions and the sales facts, and read the facts with their members."""
    lake = f"{lake_root(spark, 'star_schema')}/gold"
    orders, customers = read_table(spark, root, "shop_orders"), read_table(spark, root, "customers")
    days = orders.select(F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))
    sources = {"product_id": ("dim_products", "product_key", read_table(spark, root, "products")),
               "seller_id": ("dim_sellers", "seller_key", read_table(spark, root, "sellers")),
               "customer_unique_id": ("dim_persons", "person_key", customers), "purchase_date": ("dim_days", "day_key", days)}
    dimensions = {}
    for column, (table, key, rows) in sources.items():
        materialize_table(spark, star.dimension(rows, column, key), lake, "gold", table)
        dimensions[column] = external_scan(spark, "gold", table)
    materialize_table(spark, star.sales_facts(read_table(spark, root, "order_items"), orders, customers, dimensions), lake, "gold", "fact_sales")
    facts = external_scan(spark, "gold", "fact_sales")
    for _, key, _ in sources.values():
        facts = facts.join(next(d for d in dimensions.values() if key in d.columns), key)
    return facts.select("order_id", *sources, "item_quantity", "gmv")


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the wide orders table and fill every dashboard panel from it; returns rows and GMV per panel."""
    wide = plans.orders_obt(spark, root)
    # The fan-out by reviews and payments is undone once for all panels.
    grain, scores = mart.item_grain_from_obt(wide).checkpoint(), mart.order_review_score_from_obt(wide).checkpoint()
    panels = {
        "gmv_total": reports.gmv_total(grain), "gmv_by_period": reports.gmv_by_period(grain), "top_categories": reports.top_categories(grain),
        "top_sellers": reports.top_sellers(grain), "payment_methods": reports.payment_methods_from_obt(wide),
        "average_reviews": reports.average_reviews(grain, scores), "seller_over_time": reports.seller_over_time(grain, scores),
        "seller_top_categories": reports.seller_top_categories(grain), "seller_rated_products": reports.seller_rated_products(grain, scores),
    }
    lake, totals = f"{lake_root(spark, 'dashboards')}/gold", []
    for dashboard, names in PANELS.items():
        for name, has_gmv in names.items():
            materialize_table(spark, panels[name], lake, "gold", name)
            gmv = F.sum("gmv") if has_gmv else F.lit(None).cast("double")
            totals.append(external_scan(spark, "gold", name).agg(F.count("*").alias("rows"), gmv.alias("gmv"))
                          .select(F.lit(dashboard).alias("dashboard"), F.lit(name).alias("panel"), "rows", "gmv"))
    return union_all(totals)
