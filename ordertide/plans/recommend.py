"""Products to recommend to each person, learned from what people bought."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators.asof import with_previous
from ordertide.plans.insights import stored
from ordertide.plans.retention import dated_orders
from ordertide.plans.staging import stage_with_repeats
from ordertide.schemas import DEFAULT_MANIFEST
from ordertide.sources.extracts import read_extract
from ordertide.sources.store import TableStore

#: A category tells what is bought next only as far as it has been seen to:
#: the overall popularity of products weighs as much as this many orders.
PRIOR_ORDERS = 1000


class Purchases(NamedTuple):
    """``orders`` has one row per person and order: ``placed`` (time and order
    id), ``held_back`` and ``category``, the smallest of its products' or empty
    text.  ``products`` has one row per person, order and product."""

    orders: DataFrame
    products: DataFrame


def purchases_of(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> Purchases:
    """What each person bought.  The latest order of a person with several is
    held back, to measure recommendations by it."""
    dated = stored(dated_orders(customers, orders).select("customer_unique_id", "order_id", F.struct("order_time", "order_id").alias("placed")), "person_orders")
    latest = dated.groupBy("customer_unique_id").agg(F.max("placed").alias("_latest"), F.count("*").alias("_orders"))
    marked = dated.join(latest, "customer_unique_id").withColumn("held_back", (F.col("_orders") > 1) & (F.col("placed") == F.col("_latest")))
    sold = stored(items.select("order_id", "product_id").dropna().distinct(), "order_products")
    named = products.groupBy("product_id").agg(F.min(F.trim("product_category_name")).alias("category"))
    category = sold.join(named, "product_id").groupBy("order_id").agg(F.min("category").alias("category"))
    rows = marked.join(category, "order_id", "left").select("customer_unique_id", "order_id", "placed", "held_back", F.coalesce("category", F.lit("")).alias("category"))
    rows = stored(rows, "marked_orders")
    return Purchases(rows, stored(rows.select("customer_unique_id", "order_id", "held_back").join(sold, "order_id"), "person_products"))


def ranked_by_category(bought: Purchases, depth: int) -> DataFrame:
    """The ``depth`` products most likely to be in the order that follows one of
    each ``category``, with their ``score`` and ``rank``: the share of such
    orders that hold the product, drawn towards its share of all orders."""
    learned = bought.orders.filter("NOT held_back")
    held = bought.products.filter("NOT held_back")
    n = learned.count()
    popular = held.groupBy("product_id").agg((F.count("*") / F.lit(max(n, 1))).alias("_share"))
    before = with_previous(learned.select("customer_unique_id", "placed", "category"), "customer_unique_id", "placed", "category")
    after = before.filter("previous_value IS NOT NULL").select("customer_unique_id", F.col("placed.order_id").alias("order_id"), F.col("previous_value").alias("category"))
    follow = after.groupBy("category").agg(F.count("*").alias("_orders"))
    next_products = after.join(held, ["customer_unique_id", "order_id"]).groupBy("category", "product_id").agg(F.count("*").alias("_after"))
    # Products never seen after a category keep the order of their popularity
    # there, so the first ``depth`` of all are enough for every category.
    categories = [r.category for r in learned.select("category").distinct().collect()]
    most = popular.orderBy(F.desc("_share"), "product_id").limit(depth)
    anywhere = most.select(F.explode(F.array(*map(F.lit, categories)).cast("array<string>")).alias("category"), "product_id", F.lit(0).cast("bigint").alias("_after"))
    seen = anywhere.unionByName(next_products).groupBy("category", "product_id").agg(F.sum("_after").alias("_after"))
    score = (F.col("_after") + PRIOR_ORDERS * F.col("_share")) / (F.coalesce("_orders", F.lit(0)) + PRIOR_ORDERS)
    scored = seen.join(popular, "product_id").join(follow, "category", "left").select("category", "product_id", score.alias("score"))
    best = Window.partitionBy("category").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= depth)


def product_recommendations_of(bought: Purchases, top: int = 10) -> DataFrame:
    """The ``top`` products for each person, best first, by the category of
    their latest order that is not held back; none that they have already."""
    own = bought.products.filter("NOT held_back").groupBy("customer_unique_id").agg(F.collect_set("product_id").alias("_own"))
    last = bought.orders.filter("NOT held_back").groupBy("customer_unique_id").agg(F.max_by("category", "placed").alias("category"))
    # Someone with k products finds enough others among the first top + k.
    persons = last.join(own, "customer_unique_id", "left").withColumn("_own", F.coalesce("_own", F.array().cast("array<string>")))
    persons = stored(persons.withColumn("_reach", top + F.size("_own")), "recommended_to")
    depth = persons.agg(F.max("_reach")).first()[0] or top
    # With one row per category, persons stay one row each until their products are chosen.
    lists = ranked_by_category(bought, depth).groupBy("category").agg(F.array_sort(F.collect_list(F.struct("rank", "product_id", "score"))).alias("_list"))
    offered = persons.join(stored(lists, "category_lists"), "category")
    others = F.filter(F.slice("_list", 1, F.col("_reach")), lambda p: ~F.array_contains(F.col("_own"), p["product_id"]))
    chosen = offered.select("customer_unique_id", F.posexplode(F.slice(others, 1, top)).alias("_i", "_p"))
    return chosen.select("customer_unique_id", (F.col("_i") + 1).cast("bigint").alias("position"), "_p.product_id", "_p.score")


def recommendation_hits(recommended: DataFrame, bought: Purchases) -> DataFrame:
    """One row: how many orders were held back, how many of them hold a product
    recommended to their person, and the share of these (NULL without any)."""
    hits = bought.products.filter("held_back").join(recommended, ["customer_unique_id", "product_id"], "left_semi").select("customer_unique_id").distinct().withColumn("_hit", F.lit(True))
    held = bought.orders.filter("held_back").select("customer_unique_id").join(hits, "customer_unique_id", "left")
    counts = held.agg(F.count("*").alias("held_back_orders"), F.count("_hit").alias("hits"))
    return counts.withColumn("share", F.try_divide("hits", "held_back_orders"))


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recommendations for every person with an order.  The share of held-back
    orders that they hit is written beside them, as ``recommendation_hits``."""
    # What a person bought is a set, so repeated rows need not be removed.
    t = lambda name: stage_with_repeats(read_extract(spark, raw_dir, DEFAULT_MANIFEST[name]), name)
    bought = purchases_of(*(t(n) for n in ("stg_customers", "stg_orders", "stg_order_items", "stg_products")))
    store = TableStore.fresh(spark, "recommendations")
    store.replace(product_recommendations_of(bought), "product_recommendations")
    recommended = store.read("product_recommendations")
    store.replace(recommendation_hits(recommended, bought), "recommendation_hits")
    return recommended
