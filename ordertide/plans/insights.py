"""Reports on buyers, baskets, places and complaints, and checks of how the
staged tables fit together.

Each report is a function of DataFrames plus a job that builds its inputs
from raw extracts.  Tables that a report reads several times are written once.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.numeric import ratio_half_up
from ordertide.incremental.loads import DEFAULT_STRATEGIES, clean_for_load
from ordertide.operators.keys import dedupe_by_key
from ordertide.operators.ranking import global_rank, median_within
from ordertide.plans.analytics import SUM_MONEY, unique_customer_value_of
from ordertide.plans.layers import Layers
from ordertide.schemas import DEFAULT_MANIFEST
from ordertide.sources.extracts import read_extract
from ordertide.sources.store import TableStore

#: Child table, its column, parent table, the parent's column.
LINKS = (
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_payments", "order_id", "stg_orders", "order_id"),
    ("stg_order_reviews", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_customers", "customer_zip_code_prefix", "stg_geolocation", "geolocation_zip_code_prefix"),
    ("stg_sellers", "seller_zip_code_prefix", "stg_geolocation", "geolocation_zip_code_prefix"),
)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh store and read back."""
    store = TableStore.fresh(df.sparkSession, name)
    store.replace(df, name)
    return store.read(name)


# -- orders and payments ------------------------------------------------------


def _per_order(rows: DataFrame, amount: Column, name: str) -> DataFrame:
    """Sum of ``amount`` per order, NULL if one is NULL, and whether one is."""
    per_order = rows.filter("order_id <> ''").groupBy("order_id")
    sums = per_order.agg(F.sum(amount).alias("_sum"), F.count_if(amount.isNull()).alias("_unknown"))
    return sums.select(
        "order_id",
        F.when(F.col("_unknown") == 0, F.col("_sum")).cast(SUM_MONEY).alias(name),
        (F.col("_unknown") > 0).alias(f"_{name}_unknown"),
    )


def order_payment_gaps_of(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost, what was paid for it, and the verdict on
    the difference; five cents are tolerated, since payments are split to the
    cent."""
    due = _per_order(items, F.col("price") + F.col("freight_value"), "due")
    paid = _per_order(payments, F.col("payment_value"), "paid")
    gap = (F.col("paid") - F.col("due")).cast(SUM_MONEY)
    status = (
        F.when(F.col("_due_unknown") | F.col("_paid_unknown"), "unknown")
        .when(F.col("_paid_unknown").isNull(), "unpaid")
        .when(F.col("_due_unknown").isNull(), "no_items")
        .when(F.abs(gap) <= F.lit("0.05").cast("decimal(4,2)"), "settled")
        .when(gap < 0, "underpaid")
        .otherwise("overpaid")
    )
    return due.join(paid, "order_id", "full").select("order_id", "due", "paid", gap.alias("gap"), status.alias("status"))


def first_versions(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """The rows that loading ``table`` by key keeps: the first of each key."""
    raw = read_extract(spark, raw_dir, DEFAULT_MANIFEST[table], position=True)
    return dedupe_by_key(clean_for_load(raw, table), DEFAULT_STRATEGIES[table].columns)


def order_payment_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_payment_gaps_of(*(first_versions(spark, raw_dir, t) for t in ("stg_order_items", "stg_order_payments")))


# -- baskets ------------------------------------------------------------------


def products_bought_together_of(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with confidence and lift.  How
    often, how dear or in how many rows an order lists a product is no matter."""
    baskets = stored(items.select("order_id", "product_id").dropna().distinct(), "baskets")
    n = baskets.agg(F.count_distinct("order_id")).first()[0]
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("_orders"))
    a, b = (baskets.withColumnRenamed("product_id", f"product_{x}") for x in "ab")
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(sizes.toDF(f"product_{x}", f"orders_{x}"), f"product_{x}")
    together = F.col("orders_together")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (together / F.col("orders_a")).alias("confidence_ab"),
        (together / F.col("orders_b")).alias("confidence_ba"),
        (together * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return products_bought_together_of(Layers(spark, raw_dir).table("stg_order_items"))


# -- customers ----------------------------------------------------------------


def customer_rfm_scores_of(persons: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each
    person bought: the share of persons who do worse, so equals score alike."""
    known = persons.filter("customer_unique_id IS NOT NULL AND last_purchase IS NOT NULL")
    known = stored(known.select("customer_unique_id", "last_purchase", F.col("orders").alias("frequency"), F.col("revenue").alias("monetary")), "persons")
    n, latest = known.agg(F.count("*"), F.max("last_purchase")).first()
    days = F.datediff(F.lit(latest).cast("date"), F.col("last_purchase").cast("date")).cast("bigint")
    out = known.select("customer_unique_id", days.alias("recency_days"), "frequency", "monetary")
    for value, score, more_is_worse in (
        ("recency_days", "recency_score", True),
        ("frequency", "frequency_score", False),
        ("monetary", "monetary_score", False),
    ):
        out = global_rank(out, value, score, descending=more_is_worse)
        out = out.withColumn(score, 1 + F.floor(5 * (F.col(score) - 1) / F.lit(max(n, 1))))
    scores = [F.col(c).cast("bigint").alias(c) for c in ("recency_score", "frequency_score", "monetary_score")]
    return out.select("customer_unique_id", "recency_days", "frequency", "monetary", *scores)


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = Layers(spark, raw_dir)
    return customer_rfm_scores_of(unique_customer_value_of(*(tables.table(t) for t in ("stg_customers", "stg_orders", "stg_order_items"))))


# -- links between tables -----------------------------------------------------


def key_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row on how ``column`` points to ``parent_column``: rows and keys
    that point to nothing, and keys that nothing points to."""
    counts = child.groupBy(F.col(column).alias("_key")).agg(F.count("*").alias("_n"))
    keys = parent.select(F.col(parent_column).alias("_key")).dropna().distinct().withColumn("_known", F.lit(True))
    orphan = F.col("_key").isNotNull() & F.col("_known").isNull()
    rows = lambda c: F.coalesce(F.sum(F.when(c, F.col("_n"))), F.lit(0)).cast("bigint")
    found = counts.join(keys, "_key", "full").agg(
        rows(F.lit(True)).alias("child_rows"),
        rows(F.col("_key").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.count_if(F.col("_n").isNull()).alias("childless_keys"),
    )
    share = F.when(F.col("child_rows") > 0, ratio_half_up(F.col("orphan_rows") * 100, F.col("child_rows"), 2))
    return found.withColumn("orphan_pct", share.cast("decimal(5,2)"))


def staged_key_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """:func:`key_orphans` of every link between the staged tables."""
    tables = Layers(spark, raw_dir, TableStore.fresh(spark, "links"), persist=True)
    found = []
    for child, column, parent, parent_column in LINKS:
        names = [F.lit(v).alias(n) for n, v in (("child_table", child), ("child_column", column), ("parent_table", parent))]
        found.append(key_orphans(tables.table(child), column, tables.table(parent), parent_column).select(*names, "*"))
    return reduce(DataFrame.unionByName, found)


# -- places -------------------------------------------------------------------


def city_name(name: Column) -> Column:
    """``spelling``: the name in lower case with single blanks; ``folded``: the
    same without accents."""

    @F.pandas_udf("spelling string, folded string")
    def fold(names: pd.Series) -> pd.DataFrame:
        plain = names.map(lambda x: " ".join(x.lower().split()))
        bare = plain.map(lambda x: "".join(c for c in unicodedata.normalize("NFD", x) if unicodedata.category(c) != "Mn"))
        return pd.DataFrame({"spelling": plain.map(lambda x: unicodedata.normalize("NFC", x)), "folded": bare.map(lambda x: " ".join(x.split()))})

    return fold(name)


def _most_frequent(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each of ``keys`` the ``value`` with the largest sum of ``n``, the
    smallest of them at a tie."""
    sums = counts.groupBy(*keys, value).agg(F.sum("n").alias("n"))
    return sums.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), F.col(value)))[value].alias(value), F.count("*").alias("_values"))


def zip_prefix_places_of(geolocation: DataFrame) -> DataFrame:
    """One city, state and central point for each zip prefix: the most
    frequent names, and medians, which stray coordinates don't move."""
    rows = geolocation.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix").filter("zip_code_prefix IS NOT NULL")
    key = ["zip_code_prefix"]
    places = rows.groupBy(*key).agg(F.count("*").alias("points"))
    # Names are folded once for each prefix and spelling, not for each row.
    names = rows.filter("geolocation_city IS NOT NULL").groupBy(*key, "geolocation_city").agg(F.count("*").alias("n"))
    names = stored(names.select(*key, "n", city_name(F.col("geolocation_city")).alias("_name")).select(*key, "n", "_name.*").filter("folded <> ''"), "cities")
    folded = _most_frequent(names, key, "folded").withColumnRenamed("_values", "cities")
    spelled = _most_frequent(names.join(folded, [*key, "folded"]), key, "spelling").select(*key, F.col("spelling").alias("city"))
    state = F.upper(F.trim("geolocation_state"))
    states = rows.select(*key, state.alias("state"), F.lit(1).alias("n")).filter("state <> ''")
    out = places.join(folded, key, "left").join(spelled, key, "left").join(_most_frequent(states, key, "state").drop("_values"), key, "left")
    for column, name in (("geolocation_lat", "lat"), ("geolocation_lng", "lng")):
        out = out.join(median_within(rows, "zip_code_prefix", column, name), key, "left")
    return out.select(*key, "city", "state", "lat", "lng", "points", F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"))


def zip_prefix_places(spark: SparkSession, raw_dir: str) -> DataFrame:
    return zip_prefix_places_of(stored(Layers(spark, raw_dir).table("stg_geolocation"), "geolocation"))


# -- complaints ---------------------------------------------------------------


def _composed(text: Column) -> Column:
    """Lower case, with accents composed; NULL as empty text."""

    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: unicodedata.normalize("NFC", x.lower()))

    return compose(F.coalesce(text, F.lit("")))


def complaint_terms_of(reviews: DataFrame) -> DataFrame:
    """For each word in titles and messages, how many reviews hold it, how
    many of those have a score below 3, and how that compares with all."""
    scored = reviews.filter("review_score IS NOT NULL").distinct()
    words = lambda c: F.regexp_extract_all(_composed(F.col(c)), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    terms = F.array_distinct(F.concat(words("review_comment_title"), words("review_comment_message")))
    held = stored(scored.select((F.col("review_score") < 3).alias("negative"), terms.alias("terms")).filter(F.size("terms") > 0), "terms")
    overall = held.agg(F.avg(F.col("negative").cast("int"))).first()[0]
    per_term = held.select("negative", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("reviews"), F.count_if("negative").alias("negative_reviews"))
    share = F.col("negative_reviews") / F.col("reviews")
    return per_term.withColumns({"negative_share": share, "lift": share / F.lit(overall or None).cast("double")})


def complaint_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    return complaint_terms_of(Layers(spark, raw_dir).table("stg_order_reviews"))
