"""Table specifications of the marketplace's source database and helpers to read them.

A :class:`TableSpec` carries a table's name, schema, primary key, foreign keys and the
columns a lake layer partitions it by. Operators take specs as arguments, so loading,
change capture and checks work on any table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, F4, D8, DT, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(),
                           T.DoubleType(), T.DateType(), T.TimestampType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple = ()
    foreign_keys: tuple = ()
    partition_by: tuple = ()
    free_text: bool = False          # holds multi-line text: CSV must be read with multiLine
    meta: dict = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ORDER_COLUMNS = [
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", DT), ("order_approved_at", DT),
    ("order_delivered_carrier_date", DT), ("order_delivered_customer_date", DT),
    ("order_estimated_delivery_date", DT),
]

GEOLOCATION = TableSpec("geolocation", _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D8), ("geolocation_lng", D8),
    ("geolocation_city", S), ("geolocation_state", S)))
CATEGORY_TRANSLATION = TableSpec("category_translation", _schema(
    ("product_category_name", S), ("product_category_name_english", S)),
    primary_key=("product_category_name",))
PRODUCTS = TableSpec("products", _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_length", F4),
    ("product_description_length", F4), ("product_photos_qty", F4), ("product_weight_g", F4),
    ("product_length_cm", F4), ("product_height_cm", F4), ("product_width_cm", F4)),
    primary_key=("product_id",),
    foreign_keys=(ForeignKey("product_category_name", "category_translation", "product_category_name"),))
SELLERS = TableSpec("sellers", _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    primary_key=("seller_id",))
CUSTOMERS = TableSpec("customers", _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S)),
    primary_key=("customer_id",))
ORDERS = TableSpec("shop_orders", _schema(*ORDER_COLUMNS), primary_key=("order_id",),
                   foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
                   partition_by=("purchase_month",))
ORDER_REVIEWS = TableSpec("order_reviews", _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", DT), ("review_answer_timestamp", DT)),
    primary_key=("review_id",),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),), free_text=True)
ORDER_ITEMS = TableSpec("order_items", _schema(
    ("order_id", S), ("order_item_qty", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", DT), ("price", F4), ("freight_value", F4)),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),
                  ForeignKey("product_id", "products", "product_id"),
                  ForeignKey("seller_id", "sellers", "seller_id")))
ORDER_PAYMENTS = TableSpec("order_payments", _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", F4)),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),))
ORDER_CHANGES = TableSpec("order_changes", _schema(
    ("op", S), ("extracted_at", TS), ("change_seq", L), *ORDER_COLUMNS),
    primary_key=("change_seq",))

# Parents before children: the order in which a load can check every foreign key.
SOURCE_TABLES = (GEOLOCATION, CATEGORY_TRANSLATION, PRODUCTS, SELLERS, CUSTOMERS, ORDERS,
                 ORDER_REVIEWS, ORDER_ITEMS, ORDER_PAYMENTS)
SPECS = {spec.name: spec for spec in SOURCE_TABLES + (ORDER_CHANGES,)}

# The silver layer keeps every source table except the translation table.
SILVER_TABLES = ("customers", "sellers", "products", "shop_orders", "order_items",
                 "order_payments", "order_reviews", "geolocation")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table (``<root>/<name>.parquet``) as the spec's types.

    Capture times are stored as zone-less UTC wall-clock values; they are turned into
    instants here, so the rest of the code works with ``timestamp`` whatever the
    session time zone is.
    """
    df = spark.read.parquet(table_path(root, name))
    if name == "order_changes":
        df = df.withColumn("extracted_at", utc_instant("extracted_at", df.schema["extracted_at"].dataType))
    return df


def utc_instant(col_name: str, data_type: T.DataType):
    """A zone-less UTC wall-clock column as a ``timestamp`` instant; instants pass through."""
    from pyspark.sql import functions as F
    if isinstance(data_type, T.TimestampNTZType):
        # Time since the epoch needs no local clock, which repeats an hour when summer time ends.
        return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{col_name}`))")
    return F.col(col_name).cast("timestamp")


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
