"""Jobs over nested order documents, the product catalog and customers.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the Parquet
tables, and returns a DataFrame. The ``*_SQL`` constants state the same
result in DuckDB SQL over views named like the tables; the test suite runs
both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.common import fixed2_text, norm_lower, norm_upper, round_half_up
from tessera.operators import aggregates as agg
from tessera.operators import relational as rel
from tessera.operators.quantiles import summarize
from tessera.operators.windows import running_count
from tessera.session import job, work_path
from tessera.sources.catalog import publish
from tessera.sources.tables import read_table, write_parquet


def order_lines(orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per order item: ``order_id, line, product_id, product, quantity, price``
    plus the order columns named in ``keep``.

    Orders with null or empty ``items`` give no rows.
    """
    keep = list(keep or [])
    return (orders.select("order_id", *keep, F.posexplode("items").alias("pos", "it"))
                  .select("order_id", *keep, (F.col("pos") + 1).cast("int").alias("line"),
                          F.col("it.product_id").alias("product_id"), F.col("it.product").alias("product"),
                          F.col("it.quantity").alias("quantity"), F.col("it.price").alias("price")))


# ------------------------------------------------------------------ revenue

@job
def order_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per product category, ranked.

    Line revenue uses the price in the order. Items whose product is not in
    the catalog are dropped by the inner join. The catalog side is joined
    on its key; adaptive execution broadcasts it only when its measured size
    is under the broadcast threshold and splits a hot product's partition
    when one product dominates the items. The ranked result is written as a
    Parquet table and read back.
    """
    orders = read_table(spark, base_dir, "order_docs").select("order_id", "items")
    catalog = read_table(spark, base_dir, "product_catalog").select("product_id", "category")
    lines = order_lines(orders)
    joined = lines.join(catalog, "product_id", "inner")
    by_cat = (joined.groupBy(norm_lower("category").alias("category"))
                    .agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
                         F.sum("quantity").cast("bigint").alias("units"),
                         F.count_distinct("order_id").alias("orders")))
    w = Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    ranked = by_cat.withColumn("rank", F.row_number().over(w).cast("int"))
    path = write_parquet(ranked.coalesce(1), work_path(spark, "order_revenue_by_category"))
    return spark.read.parquet(path)


ORDER_REVENUE_BY_CATEGORY_SQL = """
WITH lines AS (
  SELECT order_id, it.product_id AS product_id, it.quantity AS quantity, it.price AS price
  FROM (SELECT order_id, unnest(items) AS it FROM order_docs)
), by_cat AS (
  SELECT lower(trim(p.category)) AS category, sum(l.quantity * l.price) AS revenue,
         CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT l.order_id) AS orders
  FROM lines l JOIN product_catalog p ON l.product_id = p.product_id
  GROUP BY 1
)
SELECT category, revenue, units, orders,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank
FROM by_cat
"""


@job
def order_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per 50-wide bucket of order total, gaps as zero."""
    orders = read_table(spark, base_dir, "order_docs").select("total")
    out = agg.histogram(orders, "total", 50.0,
                        [F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")],
                        {"orders": 0, "revenue": 0.0})
    return out.select("bucket", "orders", "revenue")


ORDER_VALUE_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CAST(floor(total / 50) AS BIGINT) AS idx, count(*) AS orders, sum(total) AS revenue
  FROM order_docs WHERE total IS NOT NULL GROUP BY 1
), g AS (
  SELECT unnest(range((SELECT min(idx) FROM b), (SELECT max(idx) FROM b) + 1)) AS idx
)
SELECT CAST(g.idx * 50 AS DOUBLE) AS bucket, coalesce(b.orders, 0) AS orders,
       coalesce(b.revenue, 0.0) AS revenue
FROM g LEFT JOIN b USING (idx)
"""


PRICE_RANGES = [("cheap", 0.0, 20.0), ("mid", 20.0, 100.0), ("premium", 100.0, None), ("under_50", 0.0, 50.0)]


@job
def price_range_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and mean rating per named half-open price range."""
    cat = read_table(spark, base_dir, "product_catalog").select("price", "rating")
    out = agg.range_buckets(cat, "price", PRICE_RANGES, {"avg_rating": F.avg("rating")})
    return out.select("range", "products", "avg_rating")


PRICE_RANGE_BUCKETS_SQL = """
WITH r(range, lo, hi) AS (
  VALUES ('cheap', 0.0, 20.0), ('mid', 20.0, 100.0), ('premium', 100.0, NULL), ('under_50', 0.0, 50.0)
)
SELECT r.range, count(p.product_id) AS products, avg(p.rating) AS avg_rating
FROM r LEFT JOIN product_catalog p
  ON p.price >= r.lo AND (r.hi IS NULL OR p.price < r.hi)
GROUP BY r.range
"""


@job
def catalog_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of category, tag and spec key values over in-stock priced products."""
    cat = (read_table(spark, base_dir, "product_catalog")
           .filter(F.col("price").isNotNull() & (F.col("stock") > 0)))
    return agg.facets(cat, {
        "category": F.array(norm_lower("category")),
        "tag": F.col("tags"),
        "spec_key": F.map_keys("specs"),
    })


CATALOG_FACETS_SQL = """
WITH f AS (SELECT * FROM product_catalog WHERE price IS NOT NULL AND stock > 0)
SELECT 'category' AS facet, lower(trim(category)) AS value, count(*) AS products FROM f GROUP BY 2
UNION ALL
SELECT 'tag', t, count(*) FROM (SELECT DISTINCT product_id, unnest(tags) AS t FROM f) GROUP BY 2
UNION ALL
SELECT 'spec_key', k, count(*) FROM (SELECT DISTINCT product_id, unnest(map_keys(specs)) AS k FROM f) GROUP BY 2
"""


@job
def largest_orders_page(spark: SparkSession, base_dir: str, skip: int = 20, limit: int = 20) -> DataFrame:
    """Orders at positions 21 to 40 by total descending, order id ascending."""
    orders = read_table(spark, base_dir, "order_docs").select("order_id", "total", "order_date")
    out = rel.page(orders, [F.desc_nulls_last("total"), F.asc("order_id")], skip, limit)
    return out.select(F.col("position").cast("int"), "order_id", "total", "order_date")


LARGEST_ORDERS_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, order_id) AS INTEGER) AS position,
         order_id, total, order_date
  FROM order_docs)
WHERE position BETWEEN 21 AND 40
"""


# ------------------------------------------------------- nested documents

@job
def order_items_unwind(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order item with 1-based line; item-less orders keep one row."""
    o = read_table(spark, base_dir, "order_docs")
    return (o.select("order_id", "customer_id", "customer", "status", "order_date", "shipping_address",
                     F.posexplode_outer("items").alias("pos", "it"))
             .select("order_id", (F.col("pos") + 1).cast("int").alias("line"), "customer_id",
                     F.col("customer.name").alias("customer_name"),
                     F.col("customer.email").alias("customer_email"), "status", "order_date",
                     F.col("shipping_address.country").alias("ship_country"),
                     F.col("it.product_id").alias("product_id"), F.col("it.product").alias("product"),
                     F.col("it.quantity").alias("quantity"), F.col("it.price").alias("price")))


ORDER_ITEMS_UNWIND_SQL = """
WITH lines AS (
  SELECT order_id, unnest(range(1, len(items) + 1)) AS line, unnest(items) AS it
  FROM order_docs
)
SELECT o.order_id, CAST(l.line AS INTEGER) AS line, o.customer_id,
       o.customer.name AS customer_name, o.customer.email AS customer_email, o.status, o.order_date,
       o.shipping_address.country AS ship_country, l.it.product_id AS product_id,
       l.it.product AS product, l.it.quantity AS quantity, l.it.price AS price
FROM order_docs o LEFT JOIN lines l USING (order_id)
"""


@job
def order_nested_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders shipped to DE/FR/NL, tagged gift or express, with one item of
    quantity >= 2 and price >= 50 (both on the same item)."""
    o = read_table(spark, base_dir, "order_docs")
    item_ok = F.filter("items", lambda i: (i["quantity"] >= 2) & (i["price"] >= 50))
    return (o.filter(norm_upper(F.col("shipping_address.country")).isin("DE", "FR", "NL")
                     & (F.array_contains("tags", "gift") | F.array_contains("tags", "express"))
                     & F.exists("items", lambda i: (i["quantity"] >= 2) & (i["price"] >= 50)))
             .select("order_id", F.size(item_ok).cast("int").alias("matching_items"),
                     F.size("items").cast("int").alias("item_count")))


ORDER_NESTED_FILTER_SQL = """
SELECT order_id,
       CAST(len(list_filter(items, lambda i: i.quantity >= 2 AND i.price >= 50)) AS INTEGER) AS matching_items,
       CAST(len(items) AS INTEGER) AS item_count
FROM order_docs
WHERE upper(trim(shipping_address.country)) IN ('DE', 'FR', 'NL')
  AND (list_contains(tags, 'gift') OR list_contains(tags, 'express'))
  AND len(list_filter(items, lambda i: i.quantity >= 2 AND i.price >= 50)) >= 1
"""


@job
def order_tags_edit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk collection edits: drop 'promo' tags, append 'reviewed' to delivered
    orders, sorted distinct product ids, and a country map entry."""
    o = read_table(spark, base_dir, "order_docs")
    kept = F.array_remove("tags", "promo")
    add_review = (norm_lower("status") == "delivered") & ~F.array_contains(kept, "reviewed")
    country = F.col("shipping_address.country")
    return o.select(
        "order_id",
        F.when(add_review, F.array_append(kept, F.lit("reviewed"))).otherwise(kept).alias("tags_out"),
        F.coalesce(F.sort_array(F.array_distinct(F.transform("items", lambda i: i["product_id"]))),
                   F.array().cast("array<bigint>")).alias("skus"),
        F.when(country.isNotNull(), F.create_map(F.lit("country"), country))
         .otherwise(F.create_map().cast("map<string,string>")).alias("meta"))


ORDER_TAGS_EDIT_SQL = """
SELECT order_id,
  CASE WHEN lower(trim(status)) = 'delivered'
        AND NOT list_contains(list_filter(tags, lambda t: t IS DISTINCT FROM 'promo'), 'reviewed')
       THEN list_append(list_filter(tags, lambda t: t IS DISTINCT FROM 'promo'), 'reviewed')
       ELSE list_filter(tags, lambda t: t IS DISTINCT FROM 'promo') END AS tags_out,
  coalesce(list_sort(list_distinct(list_transform(items, lambda i: i.product_id))), []::BIGINT[]) AS skus,
  CASE WHEN shipping_address.country IS NOT NULL
       THEN MAP {'country': shipping_address.country}
       ELSE MAP([]::VARCHAR[], []::VARCHAR[]) END AS meta
FROM order_docs
"""


@job
def order_total_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-order check of the stored total against its items, recording the
    failure reason per row instead of stopping the job."""
    o = read_table(spark, base_dir, "order_docs").select("order_id", "items", "total")
    line_sum = F.aggregate("items", F.lit(0.0),
                           lambda acc, i: acc + F.coalesce(i["quantity"] * i["price"], F.lit(0.0)))
    expected = round_half_up(F.coalesce(line_sum, F.lit(0.0)), 2)
    no_items = F.col("items").isNull() | (F.size("items") == 0)
    error = (F.when(no_items, F.lit("no_items"))
              .when(F.abs(F.col("total") - F.col("expected")) > 0.01, F.lit("total_mismatch")))
    return (o.withColumn("expected", expected)
             .select("order_id", "expected", error.alias("error")))


ORDER_TOTAL_CHECK_SQL = """
WITH e AS (
  SELECT order_id, items, total,
         CAST(round(CAST(coalesce(list_sum(list_transform(items, lambda i: i.quantity * i.price)), 0.0)
                         AS DECIMAL(38,10)), 2) AS DOUBLE) AS expected
  FROM order_docs
)
SELECT order_id, expected,
       CASE WHEN items IS NULL OR len(items) = 0 THEN 'no_items'
            WHEN abs(total - expected) > 0.01 THEN 'total_mismatch' END AS error
FROM e
"""


SUBJECT_TEMPLATE = "Order {order_id} is {status}"
BODY_TEMPLATE = "<html><body>Hello {name}, your order of {items} items totals {total}.</body></html>"


def render_template(template: str, values: dict) -> "F.Column":
    """Fill ``{field}`` placeholders with column values; null renders as ''."""
    import re
    parts = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(values[m.group(1)].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def is_html_template(template: str) -> bool:
    low = template.lower()
    return "<html" in low or "<body" in low


@job
def order_notification_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-confirmation subject and body per order with an e-mail address."""
    o = read_table(spark, base_dir, "order_docs").filter(F.col("customer.email").isNotNull())
    values = {
        "order_id": F.col("order_id"),
        "status": norm_lower("status"),
        "name": F.col("customer.name"),
        "items": F.coalesce(F.size("items"), F.lit(0)),
        "total": fixed2_text(F.col("total")),
    }
    return o.select("order_id", F.col("customer.email").alias("to"),
                    render_template(SUBJECT_TEMPLATE, values).alias("subject"),
                    render_template(BODY_TEMPLATE, values).alias("body"),
                    F.lit(is_html_template(BODY_TEMPLATE)).alias("is_html"))


ORDER_NOTIFICATION_RENDER_SQL = """
SELECT order_id, customer.email AS "to",
  'Order ' || coalesce(order_id, '') || ' is ' || coalesce(lower(trim(status)), '') AS subject,
  '<html><body>Hello ' || coalesce(customer.name, '') || ', your order of '
    || CAST(coalesce(len(items), 0) AS VARCHAR) || ' items totals '
    || coalesce(CAST(CAST(round(CAST(total AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), '')
    || '.</body></html>' AS body,
  true AS is_html
FROM order_docs WHERE customer.email IS NOT NULL
"""


@job
def delivered_orders_view(spark: SparkSession, base_dir: str, buckets: int = 16) -> DataFrame:
    """Delivered orders as a copy laid out for lookups by customer id.

    Written in ``buckets`` hash buckets of ``customer_id`` (one folder per
    bucket), each sorted by ``customer_id`` so Parquet min/max statistics
    skip most row groups of a lookup.
    """
    o = read_table(spark, base_dir, "order_docs")
    view = (o.filter((norm_lower("status") == "delivered") & F.col("customer_id").isNotNull())
             .select("customer_id", "order_id", "order_date", "total",
                     F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count")))
    path = materialize_view(view, work_path(spark, "delivered_orders_view"), "customer_id", buckets)
    return spark.read.schema(view.schema).parquet(path).select(*view.columns)


def materialize_view(df: DataFrame, path: str, key: str, buckets: int) -> str:
    """Write ``df`` hash-bucketed and sorted by ``key`` under ``path``."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    laid = (df.withColumn("key_bucket", bucket).repartition(buckets, "key_bucket")
              .sortWithinPartitions(key))
    return write_parquet(laid, path, partition_by=["key_bucket"])


DELIVERED_ORDERS_VIEW_SQL = """
SELECT customer_id, order_id, order_date, total, CAST(coalesce(len(items), 0) AS INTEGER) AS item_count
FROM order_docs WHERE lower(trim(status)) = 'delivered' AND customer_id IS NOT NULL
"""


@job
def purchased_set_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """(customer, product) set after adding delivered and removing returned purchases."""
    o = read_table(spark, base_dir, "order_docs").select("customer_id", "status", "items")
    pairs = (o.select("customer_id", norm_lower("status").alias("st"),
                      F.explode("items.product_id").alias("product_id"))
              .filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()))
    added = pairs.filter(F.col("st") == "delivered").select("customer_id", "product_id")
    removed = pairs.filter(F.col("st") == "returned").select("customer_id", "product_id")
    empty = added.limit(0)
    return rel.update_sets(empty, added, removed, ["customer_id", "product_id"])


PURCHASED_SET_UPDATE_SQL = """
WITH p AS (
  SELECT customer_id, lower(trim(status)) AS st, unnest(items).product_id AS product_id FROM order_docs
)
SELECT DISTINCT customer_id, product_id FROM p
WHERE st = 'delivered' AND customer_id IS NOT NULL AND product_id IS NOT NULL
EXCEPT
SELECT customer_id, product_id FROM p
WHERE st = 'returned' AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""


# ------------------------------------------------------------ accounts

@job
def account_order_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account with the sorted array of its orders (empty when none)."""
    acc = read_table(spark, base_dir, "user_accounts").select("user_id")
    orders = read_table(spark, base_dir, "order_docs").select("customer_id", "order_id", "order_date", "total", "status")
    out = rel.lookup(acc, orders, "user_id", "customer_id",
                     ["order_id", "order_date", "total", "status"], "orders", ["order_date", "order_id"])
    return out.select("user_id", F.size("orders").cast("int").alias("order_count"), "orders")


ACCOUNT_ORDER_LOOKUP_SQL = """
SELECT u.user_id, CAST(coalesce(len(a.orders), 0) AS INTEGER) AS order_count,
       coalesce(a.orders, []) AS orders
FROM user_accounts u LEFT JOIN (
  SELECT customer_id,
         list({'order_id': order_id, 'order_date': order_date, 'total': total, 'status': status}
              ORDER BY order_date, order_id) AS orders
  FROM order_docs WHERE customer_id IS NOT NULL GROUP BY customer_id
) a ON u.user_id = a.customer_id
"""


@job
def accounts_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with no order, and orders whose customer has no account."""
    acc = read_table(spark, base_dir, "user_accounts").select("user_id")
    orders = read_table(spark, base_dir, "order_docs").select("order_id", "customer_id")
    no_orders = (rel.semi_anti_join(acc, orders, acc["user_id"] == orders["customer_id"], keep=False)
                 .select(F.lit("account_without_order").alias("kind"), F.col("user_id").cast("string").alias("id")))
    orphans = (rel.semi_anti_join(orders.filter(F.col("customer_id").isNotNull()), acc,
                                  orders["customer_id"] == acc["user_id"], keep=False)
               .select(F.lit("order_without_account").alias("kind"), F.col("order_id").alias("id")))
    return no_orders.unionByName(orphans)


ACCOUNTS_WITHOUT_ORDERS_SQL = """
SELECT 'account_without_order' AS kind, CAST(user_id AS VARCHAR) AS id FROM user_accounts u
WHERE NOT EXISTS (SELECT 1 FROM order_docs o WHERE o.customer_id = u.user_id)
UNION ALL
SELECT 'order_without_account', order_id FROM order_docs o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = o.customer_id)
"""


@job
def daily_order_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, item quantity and revenue per day, shipping country and payment
    method, stored as a summary table partitioned by month."""
    o = read_table(spark, base_dir, "order_docs").select("order_date", "shipping_address", "payment_method", "items", "total")
    qty = F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, i: acc + F.coalesce(i["quantity"], F.lit(0)))
    summary = (o.groupBy(F.to_date("order_date").alias("sale_date"),
                         norm_upper(F.col("shipping_address.country")).alias("country"), "payment_method")
                .agg(F.count(F.lit(1)).alias("order_count"),
                     F.coalesce(F.sum(F.coalesce(qty, F.lit(0))), F.lit(0)).cast("bigint").alias("total_quantity"),
                     F.sum("total").alias("total_revenue")))
    stored = summary.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
    path = write_parquet(stored.repartition("sale_month"), work_path(spark, "daily_order_rollup"),
                         partition_by=["sale_month"])
    return spark.read.parquet(path).select("sale_date", "country", "payment_method", "order_count",
                                           "total_quantity", "total_revenue")


DAILY_ORDER_ROLLUP_SQL = """
SELECT CAST(order_date AS DATE) AS sale_date, upper(trim(shipping_address.country)) AS country,
       payment_method, count(*) AS order_count,
       CAST(sum(coalesce(list_sum(list_transform(items, lambda i: i.quantity)), 0)) AS BIGINT) AS total_quantity,
       sum(total) AS total_revenue
FROM order_docs GROUP BY 1, 2, 3
"""


@job
def catalog_price_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk update: garden prices up ten percent (half-up to cents), negative stock to 0."""
    cat = read_table(spark, base_dir, "product_catalog").select("product_id", "category", "price", "stock")
    new_price = F.when(norm_lower("category") == "garden", round_half_up(F.col("price") * 1.1, 2)).otherwise(F.col("price"))
    new_stock = F.when(F.col("stock") < 0, F.lit(0)).otherwise(F.col("stock"))
    out = cat.withColumns({"new_price": new_price, "new_stock": new_stock})
    updated = ~(F.col("new_price").eqNullSafe(F.col("price")) & F.col("new_stock").eqNullSafe(F.col("stock")))
    return out.select("product_id", F.col("new_price").alias("price"),
                      F.col("new_stock").cast("int").alias("stock"), updated.alias("updated"))


CATALOG_PRICE_UPDATE_SQL = """
WITH u AS (
  SELECT product_id, price AS old_price, stock AS old_stock,
         CASE WHEN lower(trim(category)) = 'garden'
              THEN CAST(round(CAST(price * 1.1 AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE price END AS price,
         CAST(CASE WHEN stock < 0 THEN 0 ELSE stock END AS INTEGER) AS stock
  FROM product_catalog
)
SELECT product_id, price, stock,
       (price IS DISTINCT FROM old_price) OR (stock IS DISTINCT FROM old_stock) AS updated
FROM u
"""


def product_snapshot_diff_of(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products added, removed or changed between two catalog snapshots."""
    return rel.diff_tables(old, new, ["product_id"],
                           ["sku", "name", "description", "category", "price", "stock"])


@job
def order_constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking reference, not-null and uniqueness rules across orders,
    products and accounts, one row per distinct violation."""
    o = read_table(spark, base_dir, "order_docs").select("order_id", "customer_id", "items")
    products = read_table(spark, base_dir, "product_catalog").select("product_id")
    acc = read_table(spark, base_dir, "user_accounts").select("user_id", "email")
    items = o.select("order_id", F.explode("items.product_id").alias("product_id"))
    missing = (items.join(products, "product_id", "left_anti")
               .select(F.lit("missing_product").alias("rule"), F.col("order_id").alias("id"),
                       F.col("product_id").cast("string").alias("detail")))
    null_c = (o.filter(F.col("customer_id").isNull())
              .select(F.lit("null_customer").alias("rule"), F.col("order_id").alias("id"),
                      F.lit(None).cast("string").alias("detail")))
    unknown = (o.filter(F.col("customer_id").isNotNull())
               .join(acc, o["customer_id"] == acc["user_id"], "left_anti")
               .select(F.lit("unknown_customer").alias("rule"), F.col("order_id").alias("id"),
                       F.col("customer_id").cast("string").alias("detail")))
    mail = acc.select("user_id", norm_lower("email").alias("email")).filter(F.col("email").isNotNull())
    shared = mail.groupBy("email").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("email")
    dup = (mail.join(shared, "email")
           .select(F.lit("duplicate_email").alias("rule"), F.col("user_id").cast("string").alias("id"),
                   F.col("email").alias("detail")))
    return missing.unionByName(null_c).unionByName(unknown).unionByName(dup).distinct()


ORDER_CONSTRAINT_REPORT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'missing_product' AS rule, order_id AS id, CAST(pid AS VARCHAR) AS detail
  FROM (SELECT order_id, unnest(items).product_id AS pid FROM order_docs) i
  WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = i.pid)
  UNION ALL
  SELECT 'null_customer', order_id, NULL FROM order_docs WHERE customer_id IS NULL
  UNION ALL
  SELECT 'unknown_customer', order_id, CAST(customer_id AS VARCHAR) FROM order_docs o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = o.customer_id)
  UNION ALL
  SELECT 'duplicate_email', CAST(user_id AS VARCHAR), e FROM (
    SELECT user_id, lower(trim(email)) AS e, count(*) OVER (PARTITION BY lower(trim(email))) AS n
    FROM user_accounts WHERE email IS NOT NULL) WHERE n > 1
)
"""


@job
def stock_level_gauge(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stock gauge per product: from 0, decremented by each ordered quantity in
    (order_date, order_id, line) order, and set to the catalog stock at
    ``created_at``, whatever it held before. Items of unknown products are ignored.

    The running sum is computed per (product, hour) and offset by the totals
    of the product's earlier hours, so a best-selling product is spread over
    many tasks instead of one.
    """
    cat = read_table(spark, base_dir, "product_catalog").select("product_id", "stock", "created_at")
    lines = order_lines(read_table(spark, base_dir, "order_docs").select("order_id", "order_date", "items"),
                        keep=["order_date"])
    is_set = F.coalesce(F.col("order_date") >= F.col("created_at"), F.lit(False))
    known = lines.join(cat, "product_id", "inner").withColumn("is_set", is_set)
    run = running_count(known.select("product_id", "order_id", "line", "order_date", "stock", "quantity", "is_set"),
                        F.struct("product_id", "is_set"), ["order_date", "order_id", "line"], F.date_trunc("hour", "order_date"),
                        name="used", weight=F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)))
    return run.select("product_id", "order_id", "line", "order_date",
                      (F.when(F.col("is_set"), F.col("stock").cast("bigint")).otherwise(0) - F.col("used")).alias("level"))


STOCK_LEVEL_GAUGE_SQL = """
WITH l AS (
  SELECT o.order_id, o.order_date, unnest(range(1, len(o.items) + 1)) AS line, unnest(o.items) AS it
  FROM order_docs o
)
SELECT l.it.product_id AS product_id, l.order_id, CAST(l.line AS INTEGER) AS line, l.order_date,
       CASE WHEN l.order_date >= p.created_at THEN CAST(p.stock AS BIGINT) ELSE 0 END - sum(coalesce(l.it.quantity, 0)) OVER (
         PARTITION BY l.it.product_id, coalesce(l.order_date >= p.created_at, false) ORDER BY l.order_date, l.order_id, l.line
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM l JOIN product_catalog p ON l.it.product_id = p.product_id
"""


@job
def revenue_leaderboard(spark: SparkSession, base_dir: str, start: int = 0, stop: int = 9) -> DataFrame:
    """Accounts at positions 0 to 9 by revenue within each country."""
    acc = (read_table(spark, base_dir, "user_accounts").select("user_id", "country", "revenue")
           .filter(F.col("revenue").isNotNull()).withColumn("country", norm_upper("country")))
    out = rel.rank_within(acc, ["country"], [F.desc("revenue"), F.asc("user_id")], start, stop,
                          rank_col="position", base=0)
    return out.select("country", "position", "user_id", "revenue")


REVENUE_LEADERBOARD_SQL = """
SELECT * FROM (
  SELECT upper(trim(country)) AS country,
         CAST(row_number() OVER (PARTITION BY upper(trim(country)) ORDER BY revenue DESC, user_id) - 1 AS INTEGER) AS position,
         user_id, revenue
  FROM user_accounts WHERE revenue IS NOT NULL)
WHERE position BETWEEN 0 AND 9
"""


@job
def nearby_customers(spark: SparkSession, base_dir: str, center=(40.0, -74.0), meters: float = 500_000.0) -> DataFrame:
    """Customers within ``meters`` of ``center`` with their great-circle distance.

    Places are derived from the customer key (the table has no coordinates).
    """
    c = read_table(spark, base_dir, "customer").select("c_custkey")
    placed = c.select("c_custkey",
                      ((F.col("c_custkey") * 37) % 1600 / 10.0 - 80).alias("lat"),
                      ((F.col("c_custkey") * 91) % 3600 / 10.0 - 180).alias("lon"))
    return rel.within_radius(placed, "lat", "lon", center, meters).select("c_custkey", "lat", "lon", "distance_m")


NEARBY_CUSTOMERS_SQL = """
WITH p AS (
  SELECT c_custkey, (c_custkey * 37) % 1600 / 10.0 - 80 AS lat, (c_custkey * 91) % 3600 / 10.0 - 180 AS lon
  FROM customer
), d AS (
  SELECT c_custkey, lat, lon,
         2 * 6371000.0 * asin(sqrt(pow(sin(radians(40.0 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(40.0)) * pow(sin(radians(-74.0 - lon) / 2), 2))) AS distance_m
  FROM p
)
SELECT * FROM d WHERE distance_m <= 500000
"""


@job
def account_feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max scaled age and z-scored revenue for every account.

    The four whole-table statistics come from one aggregation and are
    applied as literals; a zero range or deviation gives 0.0.
    """
    acc = read_table(spark, base_dir, "user_accounts").select("user_id", "age", F.col("revenue").cast("double").alias("rev"))
    s = acc.agg(F.min("age").alias("lo"), F.max("age").alias("hi"),
                F.avg("rev").alias("mu"), F.stddev_samp("rev").alias("sd")).first()

    def scaled(x, offset, scale):
        if offset is None:
            return F.lit(None).cast("double")
        if not scale:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x.cast("double") - F.lit(float(offset))) / F.lit(float(scale))

    age_range = None if s["lo"] is None else s["hi"] - s["lo"]
    return acc.select("user_id", scaled(F.col("age"), s["lo"], age_range).alias("age_minmax"),
                      scaled(F.col("rev"), s["mu"], s["sd"]).alias("revenue_z"))


ACCOUNT_FEATURE_SCALING_SQL = """
WITH s AS (
  SELECT min(age) AS lo, max(age) AS hi, avg(CAST(revenue AS DOUBLE)) AS mu,
         stddev_samp(CAST(revenue AS DOUBLE)) AS sd
  FROM user_accounts
)
SELECT user_id,
  CASE WHEN age IS NULL THEN NULL WHEN hi = lo THEN 0.0
       ELSE (age - lo) / CAST(hi - lo AS DOUBLE) END AS age_minmax,
  CASE WHEN revenue IS NULL THEN NULL WHEN sd = 0 OR sd IS NULL THEN 0.0
       ELSE (CAST(revenue AS DOUBLE) - mu) / sd END AS revenue_z
FROM user_accounts, s
"""


@job
def sales_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered line with its customer account, catalog product and revenue, written as a table.

    Lines without an account or a product stay, with nulls in the columns taken from it.
    """
    orders = (read_table(spark, base_dir, "order_docs")
              .withColumn("ship_country", F.col("shipping_address.country")))
    lines = orders.select("order_id", "order_date", "customer_id", "ship_country", F.posexplode("items").alias("pos", "item"))
    accounts = read_table(spark, base_dir, "user_accounts").select(
        F.col("user_id").alias("customer_id"), norm_upper("country").alias("account_country"))
    products = read_table(spark, base_dir, "product_catalog").select(
        "product_id", norm_lower("category").alias("category"), F.col("price").alias("list_price"))
    facts = (rel.enrich(lines.filter("item IS NOT NULL").withColumn("product_id", F.col("item.product_id")),
                        [(accounts, "customer_id"), (products, "product_id")], how="left")
             .select("order_id", (F.col("pos") + 1).alias("line"), "order_date", "customer_id", "account_country",
                     "ship_country", "product_id", "category", "list_price", "item.quantity", "item.price",
                     (F.col("item.price") * F.col("item.quantity")).alias("revenue")))
    path = write_parquet(facts, work_path(spark, "sales_facts"))
    return spark.read.schema(facts.schema).parquet(path)


SALES_FACT_TABLE_SQL = """
WITH l AS (SELECT *, unnest(items) AS i, generate_subscripts(items, 1) AS line FROM order_docs)
SELECT order_id, CAST(line AS INT) AS line, order_date, customer_id, upper(trim(a.country)) AS account_country,
       l.shipping_address.country AS ship_country, l.i.product_id AS product_id, lower(trim(p.category)) AS category,
       p.price AS list_price, l.i.quantity AS quantity, l.i.price AS price, l.i.price * l.i.quantity AS revenue
FROM l LEFT JOIN user_accounts a ON a.user_id = l.customer_id
       LEFT JOIN product_catalog p ON p.product_id = l.i.product_id
WHERE l.i IS NOT NULL
"""


@job
def delivered_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row on the totals of all delivered orders, with their exact median."""
    orders = read_table(spark, base_dir, "order_docs").where(norm_lower("status") == "delivered")
    found = summarize(orders, "total", F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"))
    return found.select("orders", "customers", F.col("sum").alias("revenue"), "mean", "median", "stddev",
                        F.col("min").alias("min_total"), F.col("max").alias("max_total"))


DELIVERED_ORDER_SUMMARY_SQL = """
SELECT count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(total) AS revenue, avg(total) AS mean,
       median(total) AS median, stddev_samp(total) AS stddev, min(total) AS min_total, max(total) AS max_total
FROM order_docs WHERE lower(trim(status)) = 'delivered'
"""


def publish_catalog(spark: SparkSession, offers: list[DataFrame], report: str, name: str = "published_products") -> DataFrame:
    """Offer versions of the product catalog in turn, numbered from 1, and return what readers of ``name`` then see.

    ``report``, a new folder, tells for each version why it was refused, or
    null if it was shown. At least one version must be sound.
    """
    outcome = []
    for version, offer in enumerate(offers, 1):
        refused = publish(offer, name, version, work_path(spark, f"catalog-version-{version}"), "product_id")
        outcome.append((version, refused))
    spark.createDataFrame(outcome, "version int, refused string").write.parquet(report)
    return spark.table(name).select("product_id", "sku", "name", "category", "price", "stock", "version")


def basket_rules(baskets: DataFrame) -> DataFrame:
    """How often each two products share a basket, against how often they would by chance.

    ``baskets`` has one row per basket with the sorted distinct ``products``.
    Pairs form inside each row, and only their counts are shuffled. The counts
    of single products grow with the catalog, so they are never broadcast.
    """
    total = baskets.agg(F.count("*").cast("double")).scalar()
    alone = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = (baskets.select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
                           .hint("merge"), f"product_{side}")
    both = F.col("baskets")
    return pairs.withColumn("total", total).select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", (both / F.col("total")).alias("support"),
        (both / F.col("baskets_a")).alias("confidence_ab"), (both / F.col("baskets_b")).alias("confidence_ba"),
        (both * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


@job
def product_basket_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together in an order, with support, confidence and lift."""
    ids = F.filter("items.product_id", lambda p: p.isNotNull())
    baskets = read_table(spark, base_dir, "order_docs").select(F.sort_array(F.array_distinct(ids)).alias("products"))
    return basket_rules(baskets.filter(F.size("products") > 0))


PRODUCT_BASKET_RULES_SQL = """
WITH i AS (SELECT DISTINCT order_id, item.product_id AS p FROM (SELECT order_id, unnest(items) AS item FROM order_docs)
           WHERE item.product_id IS NOT NULL),
t AS (SELECT count(DISTINCT order_id) AS n FROM i),
s AS (SELECT p, count(*) AS n FROM i GROUP BY 1),
c AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, baskets, sa.n AS baskets_a, sb.n AS baskets_b, baskets / t.n AS support,
       baskets / sa.n AS confidence_ab, baskets / sb.n AS confidence_ba, baskets * t.n / (sa.n * sb.n) AS lift
FROM c JOIN s sa ON sa.p = product_a JOIN s sb ON sb.p = product_b, t
"""


# The named jobs of this module, each a function of (spark, base_dir).
QUERIES = (
    "order_revenue_by_category",
    "order_value_histogram",
    "price_range_buckets",
    "catalog_facets",
    "largest_orders_page",
    "order_items_unwind",
    "order_nested_filter",
    "order_tags_edit",
    "order_total_check",
    "order_notification_render",
    "delivered_orders_view",
    "purchased_set_update",
    "account_order_lookup",
    "accounts_without_orders",
    "daily_order_rollup",
    "catalog_price_update",
    "order_constraint_report",
    "stock_level_gauge",
    "revenue_leaderboard",
    "nearby_customers",
    "account_feature_scaling",
    "sales_fact_table",
    "delivered_order_summary",
    "product_basket_rules",
)
