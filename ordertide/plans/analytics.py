"""Reports over the staged and model tables.

Each report is a function of DataFrames plus a job that builds its inputs
from raw extracts.  Month-over-month comparisons join each month to the
previous calendar month instead of using ``lag`` over an unpartitioned
window, and shares divide by a per-month total that is aggregated and
joined back, so no step gathers a whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.numeric import ratio_half_up, to_cents
from ordertide.operators.keys import join_null_safe
from ordertide.operators.ranking import rank_within
from ordertide.plans.layers import Layers
from ordertide.sources.store import TableStore

SUM_MONEY = "decimal(38,2)"
SHARE = "decimal(10,4)"
EARTH_RADIUS_KM = 6371.0


def previous_month(month: Column) -> Column:
    """'YYYY-MM' of the calendar month before a 'YYYY-MM' month."""
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def _share(part: Column, whole: Column, places: int = 4) -> Column:
    """part / whole of two money values, half-up; NULL if either is NULL or
    whole is 0."""
    return ratio_half_up(to_cents(part), to_cents(whole), places).cast(SHARE)


def _growth(cur: Column, prev: Column) -> Column:
    return ratio_half_up(to_cents(cur - prev) * 100, to_cents(prev), 2).cast(SUM_MONEY)


# -- reconciliation -----------------------------------------------------------


def revenue_reconciliation_of(
    fact: DataFrame,
    orders_mart: DataFrame,
    customer_mart: DataFrame,
    product_mart: DataFrame,
    seller_mart: DataFrame,
    items_enriched: DataFrame,
    staged_orders: DataFrame,
) -> DataFrame:
    """Total sales value per published table, and the value of items whose
    order is missing (which explains the gap between the item-level marts
    and the order-level ones)."""
    totals = [
        ("fact_order_items", fact, "item_total"),
        ("mart_orders", orders_mart, "total_revenue"),
        ("mart_customer", customer_mart, "lifetime_value"),
        ("mart_product", product_mart, "total_revenue"),
        ("mart_seller", seller_mart, "total_gmv"),
    ]
    frames = [
        df.agg(F.sum(col).cast(SUM_MONEY).alias("total_value")).select(F.lit(name).alias("table_name"), "total_value")
        for name, df, col in totals
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    orphan = (
        items_enriched.join(staged_orders.select("order_id").distinct(), "order_id", "left_anti")
        .agg(F.sum("item_total").cast(SUM_MONEY).alias("orphan_value"))
        .first()["orphan_value"]
    )
    return out.withColumn("orphan_value", F.lit(orphan).cast(SUM_MONEY))


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir, TableStore.fresh(spark, "reconcile"), persist=True)
    t = layers.table
    return revenue_reconciliation_of(
        t("fact_order_items"),
        t("mart_orders"),
        t("mart_customer"),
        t("mart_product"),
        t("mart_seller"),
        t("int_order_items_enriched"),
        t("stg_orders"),
    )


# -- monthly trends -----------------------------------------------------------


def monthly_revenue_trend_of(orders_mart: DataFrame) -> DataFrame:
    """Orders, revenue, average order value and growth per purchase month."""
    monthly = orders_mart.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("total_revenue").cast(SUM_MONEY).alias("revenue"),
    )
    prev = monthly.select(F.col("order_month").alias("_prev_month"), F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, previous_month(F.col("order_month")) == F.col("_prev_month"), "left")
    return joined.select(
        "order_month",
        "orders",
        "revenue",
        ratio_half_up(to_cents(F.col("revenue")), F.col("orders") * 100, 2).cast(SUM_MONEY).alias("avg_order_value"),
        "prev_revenue",
        _growth(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )


def monthly_revenue_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return monthly_revenue_trend_of(Layers(spark, raw_dir).table("mart_orders"))


def category_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_month", "product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum("item_total").cast(SUM_MONEY).alias("revenue"),
    )


def category_month_share_of(fact: DataFrame) -> DataFrame:
    """Sales value per category and month with its share of the month."""
    cats = category_revenue(fact)
    month_total = cats.groupBy("order_month").agg(F.sum("revenue").alias("_month_total"))
    return join_null_safe(cats, month_total, ["order_month"]).select(
        "order_month",
        "product_category_name",
        "items",
        "revenue",
        _share(F.col("revenue"), F.col("_month_total")).alias("month_share"),
    )


def category_month_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_month_share_of(Layers(spark, raw_dir).table("fact_order_items"))


def top_categories_per_month_of(fact: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` categories by revenue of every month, ties included."""
    cats = category_revenue(fact).filter(F.col("order_month").isNotNull() & F.col("revenue").isNotNull())
    ranked = rank_within(cats, ["order_month"], "revenue", "category_rank")
    return ranked.filter(F.col("category_rank") <= top).select(
        "order_month", "product_category_name", "revenue", "category_rank"
    )


def top_categories_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_categories_per_month_of(Layers(spark, raw_dir).table("fact_order_items"))


def payment_type_mix_of(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments and their value per type and purchase month, with each
    type's share of the month's value."""
    order_month = orders.groupBy("order_id").agg(
        F.date_format(F.min("order_purchase_timestamp"), "yyyy-MM").alias("order_month")
    )
    rows = payments.join(order_month, "order_id", "left")
    mix = rows.groupBy("order_month", "payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("payment_value").cast(SUM_MONEY).alias("payment_value"),
    )
    month_total = mix.groupBy("order_month").agg(F.sum("payment_value").alias("_month_total"))
    return join_null_safe(mix, month_total, ["order_month"]).select(
        "order_month",
        "payment_type",
        "payments",
        "payment_value",
        _share(F.col("payment_value"), F.col("_month_total")).alias("value_share"),
    )


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return payment_type_mix_of(layers.table("stg_order_payments"), layers.table("stg_orders"))


def order_status_funnel_of(orders: DataFrame) -> DataFrame:
    """Distinct orders per status and purchase month, with the status's
    share of the month's distinct orders."""
    rows = orders.select(
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_month"), "order_status", "order_id"
    )
    per_status = rows.groupBy("order_month", "order_status").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders")
    )
    per_month = rows.groupBy("order_month").agg(F.count_distinct("order_id").alias("_month_orders"))
    return join_null_safe(per_status, per_month, ["order_month"]).select(
        "order_month",
        "order_status",
        "orders",
        ratio_half_up(F.col("orders"), F.col("_month_orders"), 4).cast(SHARE).alias("month_share"),
    )


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_status_funnel_of(Layers(spark, raw_dir).table("stg_orders"))


# -- sellers ------------------------------------------------------------------


def seller_state_late_rate_of(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived late, per seller state.  Each
    (state, order) pair is reduced to two flags first, so the per-state
    counts need no distinct aggregation."""
    rows = items_enriched.select("order_id", "seller_state").join(
        orders_enriched.select("order_id", "delivery_status"), "order_id", "inner"
    )
    per_order = rows.groupBy("seller_state", "order_id").agg(
        F.max(F.col("delivery_status").isin("on_time", "late")).alias("_delivered"),
        F.max(F.col("delivery_status") == "late").alias("_late"),
    )
    per_state = per_order.groupBy("seller_state").agg(
        F.count("order_id").cast("bigint").alias("orders"),
        F.count(F.when(F.col("order_id").isNotNull() & F.col("_delivered"), 1)).cast("bigint").alias("delivered_orders"),
        F.count(F.when(F.col("order_id").isNotNull() & F.col("_late"), 1)).cast("bigint").alias("late_orders"),
    )
    return per_state.withColumn(
        "late_rate", ratio_half_up(F.col("late_orders"), F.col("delivered_orders"), 4).cast(SHARE)
    )


def seller_state_late_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return seller_state_late_rate_of(layers.table("int_order_items_enriched"), layers.table("int_orders_enriched"))


def top_sellers_by_gmv_of(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` sellers by sales value, ties included, with their share
    of all sales value."""
    sellers = (
        fact.groupBy("seller_id")
        .agg(
            F.sum("item_total").cast(SUM_MONEY).alias("gmv"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
        )
        .filter(F.col("gmv").isNotNull())
    )
    # Written once: the total and the ranks both read it.
    sellers = sellers.checkpoint(eager=True)
    total = sellers.agg(F.sum("gmv").cast(SUM_MONEY).alias("_total")).first()["_total"]
    # Every value above one of the largest is among them, so their places are ranks.
    largest = [r["gmv"] for r in sellers.select("gmv").orderBy(F.desc("gmv")).limit(top).collect()]
    ranks = [(F.lit(v).cast(SUM_MONEY), largest.index(v) + 1) for v in dict.fromkeys(largest)]
    rank = F.coalesce(*(F.when(F.col("gmv") == v, F.lit(r)) for v, r in ranks), F.lit(None)).cast("bigint")
    ranked = sellers.withColumn("seller_rank", rank).filter(F.col("seller_rank").isNotNull())
    total_cents = to_cents(F.lit(total).cast(SUM_MONEY))
    return ranked.select(
        "seller_id",
        "gmv",
        "orders",
        "seller_rank",
        ratio_half_up(to_cents(F.col("gmv")) * 100, total_cents, 2).cast(SUM_MONEY).alias("share_pct"),
    )


def top_sellers_by_gmv(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_sellers_by_gmv_of(Layers(spark, raw_dir).table("fact_order_items"))


def seller_monthly_growth_of(seller_mart: DataFrame) -> DataFrame:
    """Each seller's monthly sales value against the previous calendar
    month."""
    monthly = (
        seller_mart.filter(F.col("order_month").isNotNull())
        .groupBy("seller_id", "order_month")
        .agg(F.sum("total_gmv").cast(SUM_MONEY).alias("gmv"))
    )
    prev = monthly.select(
        F.col("seller_id").alias("_prev_seller"),
        F.col("order_month").alias("_prev_month"),
        F.col("gmv").alias("prev_gmv"),
    )
    cond = F.col("seller_id").eqNullSafe(F.col("_prev_seller")) & (
        previous_month(F.col("order_month")) == F.col("_prev_month")
    )
    return monthly.join(prev, cond, "left").select(
        "seller_id", "order_month", "gmv", "prev_gmv", _growth(F.col("gmv"), F.col("prev_gmv")).alias("growth_pct")
    )


def seller_monthly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seller_monthly_growth_of(Layers(spark, raw_dir).table("mart_seller"))


# -- customers ----------------------------------------------------------------


def order_revenue(items: DataFrame) -> DataFrame:
    """Per order id: price plus freight over items with both present."""
    return items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("_revenue"))


def person_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(person, order id, earliest and latest purchase time of the order's
    rows) for every order of every customer id the person holds."""
    ids = customers.select("customer_unique_id", "customer_id").distinct()
    o = orders.select("customer_id", "order_id", "order_purchase_timestamp")
    return (
        ids.join(o, "customer_id", "inner")
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("order_purchase_timestamp").alias("order_time"), F.max("order_purchase_timestamp").alias("latest_time"))
    )


def unique_customer_value_of(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customer ids rolled up to persons: ids, orders, revenue, first and
    last purchase, and whether the person bought twice."""
    ids = customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customer_ids")
    )
    po = person_orders(customers, orders)
    rev = po.filter(F.col("order_id").isNotNull()).join(order_revenue(items), "order_id", "left")
    per_person = rev.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum(F.coalesce(F.col("_revenue"), F.lit(0))).alias("revenue"),
    )
    times = po.groupBy("customer_unique_id").agg(
        F.min("order_time").alias("first_purchase"), F.max("latest_time").alias("last_purchase")
    )
    out = join_null_safe(ids, per_person, ["customer_unique_id"], "left")
    out = join_null_safe(out, times, ["customer_unique_id"], "left")
    orders_n = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return out.select(
        "customer_unique_id",
        "customer_ids",
        orders_n.alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        "first_purchase",
        "last_purchase",
        (orders_n >= 2).alias("repeat_buyer"),
    )


def unique_customer_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return unique_customer_value_of(
        layers.table("stg_customers"), layers.table("stg_orders"), layers.table("stg_order_items")
    )


def repeat_purchase_cohorts_of(customers: DataFrame, orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Persons per month of first purchase, and how many bought again
    within ``window_days``.  The second purchase is found with two
    aggregations and a join, not a window, so a person with very many
    orders is still spread over tasks."""
    dated = person_orders(customers, orders).filter(F.col("order_id").isNotNull() & F.col("order_time").isNotNull())
    first = dated.groupBy("customer_unique_id").agg(F.min("order_time").alias("_first"))
    around = join_null_safe(dated, first, ["customer_unique_id"])
    per_person = around.groupBy("customer_unique_id", "_first").agg(
        F.count_if(F.col("order_time") == F.col("_first")).alias("_at_first"),
        F.min(F.when(F.col("order_time") > F.col("_first"), F.col("order_time"))).alias("_after"),
    )
    second = F.when(F.col("_at_first") >= 2, F.col("_first")).otherwise(F.col("_after"))
    repeat = second.isNotNull() & (second <= F.col("_first") + F.expr(f"INTERVAL {window_days * 24} HOURS"))
    return (
        per_person.groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("persons"),
            F.count_if(repeat).cast("bigint").alias("repeat_persons"),
        )
        .withColumn("repeat_rate", ratio_half_up(F.col("repeat_persons"), F.col("persons"), 4).cast(SHARE))
    )


def repeat_purchase_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return repeat_purchase_cohorts_of(layers.table("stg_customers"), layers.table("stg_orders"))


def customer_state_revenue_of(orders_mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, persons and revenue per customer state; each order takes the
    smallest state among its customer id's rows."""
    state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    located = orders_mart.select("order_id", "customer_id", "total_revenue").join(state, "customer_id", "left")
    per_state = located.groupBy("customer_state").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("total_revenue").cast(SUM_MONEY).alias("revenue"),
    )
    persons = (
        located.select("customer_state", "customer_id")
        .distinct()
        .join(customers.select("customer_id", "customer_unique_id").distinct(), "customer_id", "inner")
        .groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").cast("bigint").alias("persons"))
    )
    out = join_null_safe(per_state, persons, ["customer_state"], "left")
    return out.select(
        "customer_state",
        "orders",
        F.coalesce(F.col("persons"), F.lit(0)).cast("bigint").alias("persons"),
        "revenue",
        ratio_half_up(to_cents(F.col("revenue")), F.col("orders") * 100, 2).cast(SUM_MONEY).alias("avg_order_value"),
    )


def customer_state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return customer_state_revenue_of(layers.table("mart_orders"), layers.table("stg_customers"))


# -- delivery -----------------------------------------------------------------


def zip_points(geolocation: DataFrame) -> DataFrame:
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def delivery_distance_of(
    items_enriched: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Customer-to-seller distance for every (order, seller) pair of an
    existing order, from zip-prefix centroids."""
    order_customer = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    pairs = items_enriched.select("order_id", "seller_id").distinct().join(order_customer, "order_id", "inner")
    cust_zip = customers.groupBy("customer_id").agg(F.min("customer_zip_code_prefix").alias("_czip"))
    sell_zip = sellers.groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("_szip"))
    points = zip_points(geolocation)
    cp = points.select(F.col("zip").alias("_czip"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    sp = points.select(F.col("zip").alias("_szip"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    located = (
        pairs.join(cust_zip, "customer_id", "left")
        .join(sell_zip, "seller_id", "left")
        .join(cp, "_czip", "left")
        .join(sp, "_szip", "left")
    )
    return located.select(
        "order_id",
        "seller_id",
        "customer_id",
        great_circle_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng")).alias("distance_km"),
    )


def delivery_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    t = layers.table
    return delivery_distance_of(
        t("int_order_items_enriched"), t("stg_orders"), t("stg_customers"), t("stg_sellers"), t("stg_geolocation")
    )


def review_score_by_delivery_of(delivery_mart: DataFrame) -> DataFrame:
    """Review scores and the share of negative ones per delivery status."""
    score = F.col("avg_review_score")
    return delivery_mart.groupBy("delivery_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(score).cast("bigint").alias("reviewed"),
        F.avg(score).alias("avg_score"),
        ratio_half_up(F.count_if(score < 3), F.count(score), 4).cast(SHARE).alias("negative_share"),
    )


def review_score_by_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_score_by_delivery_of(Layers(spark, raw_dir).table("mart_delivery_reviews"))


def delivery_values(orders_enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Per delivered order: its smallest delivery-day count and the state of
    its smallest customer id (smallest state among that id's rows)."""
    delivered = F.col("delivery_status").isin("on_time", "late") & F.col("actual_delivery_days").isNotNull()
    per_order = orders_enriched.groupBy("order_id").agg(
        F.min(F.when(delivered, F.col("actual_delivery_days"))).alias("days"),
        F.min("customer_id").alias("customer_id"),
    )
    state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    return (
        per_order.filter(F.col("days").isNotNull() & F.col("order_id").isNotNull())
        .join(state, "customer_id", "left")
        .select("order_id", "customer_state", "days")
    )


def delivery_days_percentiles_of(orders_enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery days per
    customer state.  ``percentile_disc`` keeps a count per distinct value,
    merged across tasks, so memory is bounded by distinct day counts."""
    v = delivery_values(orders_enriched, customers)
    return v.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("bigint").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("bigint").alias("p90"),
        F.min("days").cast("bigint").alias("min_days"),
        F.max("days").cast("bigint").alias("max_days"),
    )


def delivery_days_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return delivery_days_percentiles_of(layers.table("int_orders_enriched"), layers.table("stg_customers"))


# -- shipping -----------------------------------------------------------------


def seller_handoff_sla_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: item rows, rows whose order reached
    the carrier, and the share of those handed over after the item's
    shipping limit.  An order's carrier date and month are its earliest
    non-NULL ones, so repeated order rows do not multiply items."""
    per_order = orders.groupBy("order_id").agg(
        F.min("order_delivered_carrier_date").alias("_carrier"),
        F.date_format(F.min("order_purchase_timestamp"), "yyyy-MM").alias("order_month"),
    )
    rows = items.select("order_id", "seller_id", "shipping_limit_date").join(per_order, "order_id", "inner")
    handed = F.col("_carrier").isNotNull()
    late = handed & F.col("shipping_limit_date").isNotNull() & (F.col("_carrier") > F.col("shipping_limit_date"))
    return (
        rows.groupBy("seller_id", "order_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.count_if(handed).cast("bigint").alias("handed_over"),
            F.count_if(late).cast("bigint").alias("late_handoffs"),
        )
        .withColumn("late_handoff_rate", ratio_half_up(F.col("late_handoffs"), F.col("handed_over"), 4).cast(SHARE))
    )


def seller_handoff_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return seller_handoff_sla_of(layers.table("stg_order_items"), layers.table("stg_orders"))


def freight_share_by_state_of(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight as a share of price plus freight per customer state and
    month, over fact rows with both parts present; each customer id takes
    its smallest state."""
    state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    rows = fact.filter(F.col("item_total").isNotNull()).join(state, "customer_id", "left")
    agg = rows.groupBy("customer_state", "order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.sum("freight_value").cast(SUM_MONEY).alias("freight"),
        F.sum("item_total").cast(SUM_MONEY).alias("item_value"),
    )
    return agg.withColumn("freight_share", _share(F.col("freight"), F.col("item_value")))


def freight_share_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = Layers(spark, raw_dir)
    return freight_share_by_state_of(layers.table("fact_order_items"), layers.table("stg_customers"))
