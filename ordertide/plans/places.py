"""Reports on where buyers and sellers are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans.analytics import EARTH_RADIUS_KM, great_circle_km
from ordertide.plans.insights import city_name, stored, zip_prefix_places_of
from ordertide.plans.layers import Layers

# -- sellers nearby -----------------------------------------------------------


def _cell(lat: Column, lng: Column, km: float) -> list[Column]:
    """The cube of space that holds a point of the globe.  Points within
    ``km`` of each other are in the same cube or in touching ones, near the
    poles and the date line too."""
    edge = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
    y, x = F.radians(lat), F.radians(lng)
    return [F.floor(c / edge) for c in (F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))]


def places_within(a: DataFrame, b: DataFrame, km: float) -> DataFrame:
    """Pairs of a row of ``a`` and one of ``b`` at most ``km`` apart, with
    ``distance_km``; both have ``lat`` and ``lng``, and no other column in
    common.  ``b`` is copied into the 27 cubes around it, so each pair meets
    once, in the cube of ``a``."""
    cube = ["_x", "_y", "_z"]
    a = a.filter("lat IS NOT NULL AND lng IS NOT NULL")
    a = a.withColumns(dict(zip(cube, _cell(F.col("lat"), F.col("lng"), km))))
    b = b.filter("lat IS NOT NULL AND lng IS NOT NULL").withColumnsRenamed({"lat": "_lat", "lng": "_lng"})
    b = b.withColumns(dict(zip(cube, _cell(F.col("_lat"), F.col("_lng"), km))))
    for c in cube:
        b = b.withColumn(c, F.explode(F.array(*(F.col(c) + step for step in (-1, 0, 1)))))
    pairs = a.join(b, cube).withColumn("distance_km", great_circle_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")))
    return pairs.filter(F.col("distance_km") <= km).drop(*cube, "_lat", "_lng")


def nearby_sellers_of(sellers: DataFrame, places: DataFrame, km: float = 50.0) -> DataFrame:
    """Sellers within ``km`` of each zip prefix; ``places`` gives prefixes
    their points.  Prefixes are compared first, and sellers join the pairs."""
    points = places.select("zip_code_prefix", "lat", "lng")
    at = sellers.filter("seller_id IS NOT NULL").groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("seller_prefix"))
    at = stored(at.filter("seller_prefix IS NOT NULL"), "seller_prefixes")
    taken = points.withColumnRenamed("zip_code_prefix", "seller_prefix").join(at.select("seller_prefix").distinct(), "seller_prefix")
    near = stored(places_within(points, taken, km).select("zip_code_prefix", "seller_prefix", "distance_km"), "near_prefixes")
    return at.join(near, "seller_prefix").select("zip_code_prefix", "seller_id", "distance_km")


def nearby_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = Layers(spark, raw_dir).table
    places = stored(zip_prefix_places_of(stored(t("stg_geolocation"), "geolocation")), "places")
    return nearby_sellers_of(t("stg_sellers"), places)


# -- spellings of cities ------------------------------------------------------

#: Changes of single characters that still count as a misspelling.
MOST_CHANGES = 2


def folded_places(rows: DataFrame, city: str, state: str) -> DataFrame:
    """``rows`` with ``state`` and ``city`` in one form, without those that
    lack either; names are folded once for each spelling."""
    names = rows.select(F.col(city).alias("_spelling")).dropna().distinct()
    names = names.select("_spelling", city_name(F.col("_spelling"))["folded"].alias("_folded"))
    kept = rows.join(names, F.col(city) == F.col("_spelling")).withColumn("_state", F.upper(F.trim(state)))
    others = [c for c in rows.columns if c not in (city, state, "city", "state")]
    return kept.filter("_folded <> '' AND _state <> ''").select(F.col("_state").alias("state"), F.col("_folded").alias("city"), *others)


def _pieces(name: Column, length: Column, shifts: range) -> Column:
    """The parts into which a known name of ``length`` is cut, as ``name`` has
    them when moved by each of ``shifts``."""
    parts = MOST_CHANGES + 1
    cut = lambda i: F.floor(length * i / parts).cast("int")
    return F.array(*(F.struct(length.alias("length"), F.lit(i).alias("part"), F.substring(name, cut(i) + 1 + s, cut(i + 1) - cut(i)).alias("text")) for i in range(parts) for s in shifts))


def city_spellings_of(customers: DataFrame, known: DataFrame) -> DataFrame:
    """Customer cities that no place of their state is called, with the name
    they probably should have.  Both tables are as from :func:`folded_places`.

    A name at most two changes away has one of its three parts unchanged, up
    to two characters from its place, so only names that share such a part are
    compared.  Fewest changes win, then the name of most places, then order.
    """
    names = stored(known.groupBy("state", "city").agg(F.count("*").alias("places")), "known_cities")
    found = customers.groupBy("state", "city").agg(F.count_distinct("customer_id").alias("customers"))
    odd = stored(found.join(names, ["state", "city"], "left_anti"), "odd_cities")
    reach = range(-MOST_CHANGES, MOST_CHANGES + 1)
    length = F.char_length("city")
    keyed = odd.select("state", "city", F.explode(F.concat(*(F.filter(_pieces(F.col("city"), length + d, reach), lambda p: p["length"] > 0) for d in reach))).alias("_piece")).distinct()
    parts = names.select("state", F.col("city").alias("known"), "places", F.explode(_pieces(F.col("city"), length, range(1))).alias("_piece"))
    changes = F.levenshtein("city", "known", MOST_CHANGES)
    near = keyed.join(parts, ["state", "_piece"]).select("state", "city", "known", "places", changes.alias("changes")).filter("changes >= 0")
    best = near.groupBy("state", "city").agg(F.min(F.struct("changes", -F.col("places"), "known"))["known"].alias("suggested_city"))
    return odd.join(best, ["state", "city"], "left").select("state", "city", "customers", "suggested_city")
