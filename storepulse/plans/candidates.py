"""Candidate-list jobs: per (store, category) item lists, store shelves and pools, packing and
publishing of merged documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.calendar import is_weekend, meal_period
from storepulse.functions.ranking import event_is, non_empty, top_k
from storepulse.operators import candidates as C
from storepulse.plans.common import (DEFAULT_DAY, actions, active_stores, catalog_day, catalog_items,
                                     clicks)
from storepulse.session import work_dir
from storepulse.sources import sinks
from storepulse.sources.tables import as_date, read_table, scan_days


def _priced_catalog(spark, root, day) -> DataFrame:
    cat = catalog_day(spark, root, day).where(F.col("price").isNotNull())
    return C.dedupe_catalog(cat, "min")


def _base_tiers(spark, root, day, k, lookback=60):
    cat = _priced_catalog(spark, root, day)
    cheap = C.cheapest_items(cat, ("cat2", "cat3"), k)
    popular = C.popular_items(scan_days(actions(spark, root), day, lookback), cat, k=k)
    return cat, cheap, popular


def store_category_base_candidates(spark: SparkSession, root: str, day=DEFAULT_DAY, k: int = 2,
                                   target: str | None = None) -> DataFrame:
    """The k items each store shows per category: the cheapest catalog items blended with
    items popular over 60 days (click and cart weigh 1, an order 10).

    With ``target``, the result also replaces partition (dt = day, channel = base) of that
    candidate table.
    """
    _, cheap, popular = _base_tiers(spark, root, day, k)
    out = C.blend_candidates(cheap, popular, k=k)
    if target:
        sinks.write_partition(out, target, {"dt": as_date(day), "channel": "base"})
    return out


def store_category_promo_candidates(spark: SparkSession, root: str, day=DEFAULT_DAY, k: int = 2,
                                    target: str | None = None) -> DataFrame:
    """Like the base list, but promotion-shelf clicks of the last 7 days outrank both base
    tiers. With ``target``, replaces partition (dt = day, channel = promo)."""
    cat, cheap, popular = _base_tiers(spark, root, day, k)
    promo_counts = C.promo_clicks(scan_days(actions(spark, root), day, 7), cat)
    out = C.blend_candidates(cheap, popular, C.promo_list(promo_counts, k), k=k)
    if target:
        sinks.write_partition(out, target, {"dt": as_date(day), "channel": "promo"})
    return out


def candidate_table_overwrite(spark: SparkSession, root: str, target: str | None = None, day=DEFAULT_DAY,
                              channel: str = "base") -> DataFrame:
    """Write one channel's day of base candidates into the shared candidate table (creating
    it when absent), replacing only partition (day, channel); returns the whole table.

    Without ``target`` the table is a new folder under the session's shared work folder."""
    if target is None:
        target = work_dir(spark, "candidate_table")
    out = store_category_base_candidates(spark, root, day)
    sinks.write_partition(out, target, {"dt": as_date(day), "channel": channel})
    return sinks.read_partitioned(spark, target).select(
        F.col("dt").cast("date").alias("dt"), F.col("channel").cast("string").alias("channel"),
        "store", "category", "item", "rank", "score")


def store_promo_shelf_items(spark: SparkSession, root: str, day=DEFAULT_DAY, per_category: int = 2) -> DataFrame:
    """Per store, the most clicked promotion-shelf items of the last 7 days (top 20 by
    competition rank), capped per category and scored against the category's best item."""
    cat = catalog_items(spark, root, day)
    counts = C.promo_clicks(scan_days(actions(spark, root), day, 7), cat)
    return C.diversified_items(counts, 20, per_category)


def area_top_item_shares(spark: SparkSession, root: str, day=DEFAULT_DAY, min_count: int = 2,
                         k: int = 5) -> DataFrame:
    """Per (store, cat2) of stores exposed in the last 11 days: the five most clicked items
    with at least two clicks and their shares of the kept clicks."""
    active = active_stores(spark, root, day, 10)
    acts = clicks(actions(spark, root).where(F.col("dt") <= F.lit(as_date(day)))).where(F.col("item").isNotNull())
    # counted before the joins, so a popular item is one row a store there
    counts = acts.groupBy("store", "item").agg(F.count(F.lit(1)).alias("clicks")).join(active, "store", "left_semi")
    return C.top_item_shares(counts.join(catalog_items(spark, root, day).select("item", "cat2"), "item"), min_count, k)


def context_top_categories(spark: SparkSession, root: str, day=DEFAULT_DAY, k: int = 4) -> DataFrame:
    """Top categories per store area type, weekend flag and meal period from click history."""
    stores = read_table(spark, root, "store_profile").select("store", "area_type")
    acts = clicks(actions(spark, root).where(F.col("dt") <= F.lit(as_date(day)))).where(F.col("item").isNotNull())
    cl = (acts.join(stores, "store").select("area_type", "ts", "item").distinct()
          .join(catalog_items(spark, root, day).select("item", "cat2"), "item")
          .select("area_type", "ts", "cat2", is_weekend("ts").alias("weekend"), meal_period("ts").alias("meal")))
    return C.context_categories(cl, k)


def area_context_candidates(spark: SparkSession, root: str, day=DEFAULT_DAY,
                            target: str | None = None) -> DataFrame:
    """For every active store and every context of its area type, the store's top items of
    the context's top categories, concatenated in category order (empty when none match)."""
    stores = (read_table(spark, root, "store_profile").select("store", "area_type")
              .join(active_stores(spark, root, day, 10), "store", "left_semi"))
    shares = area_top_item_shares(spark, root, day)
    cats = context_top_categories(spark, root, day)
    out = C.context_candidates(stores, shares, cats)
    if target:
        sinks.write_partition(out, target, {"dt": as_date(day), "channel": "area"})
    return out


def featured_shelf_export(spark: SparkSession, root: str, day=DEFAULT_DAY, prefix: str = "shelf_",
                          min_rows: int = 1000) -> DataFrame:
    """Per store with featured items, a shelf of up to 20 available items (one per product,
    featured first) as key-value records; nothing when there are at most ``min_rows``."""
    available = catalog_day(spark, root, day).where(F.col("on_sale"))
    shelves = C.featured_shelf(available.select("store", "product", "item", "featured"))
    return sinks.kv_export(shelves, "store", "items", prefix, min_rows=min_rows).select("key", "value")


def sibling_category_export(spark: SparkSession, root: str, day=DEFAULT_DAY, prefix: str = "sib_") -> DataFrame:
    """For each level-3 category, its siblings under the same level-2 parent, weight 1.0,
    keyed by prefix + category."""
    sib = C.sibling_categories(catalog_day(spark, root, day).select("cat2", "cat3"))
    return sib.select(F.concat(F.lit(prefix), F.col("cat3").cast("string")).alias("key"),
                      "cat3", "sibling", "weight")


def product_event_resolution(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """The day's product-level events mapped to the product's most expensive variant."""
    ev = actions(spark, root).where(F.col("dt") == F.lit(as_date(day)))
    out = C.resolve_products(ev, catalog_day(spark, root, day))
    return out.select("request", "user", "store", "product", "ts", "event_type", "item")


def store_round_robin_pool(spark: SparkSession, root: str, day=DEFAULT_DAY, n: int = 10,
                           lookback: int = 30) -> DataFrame:
    """Per store, an n-item pool taking each category's best item, then each second best,
    and so on, by event counts of the last 30 days."""
    cat_day = catalog_day(spark, root, day)
    ev = scan_days(actions(spark, root), day, lookback)
    reps = C.representative_items(cat_day)
    # counted before the join, so a busy product is a few rows there
    counts = ev.groupBy("product", "item").agg(F.count(F.lit(1)).alias("n"))
    resolved = (counts.join(reps, "product", "left")
                .select(F.coalesce("item", "rep_item").alias("item"), "n").where(F.col("item").isNotNull()))
    scores = resolved.groupBy("item").agg(F.sum("n").alias("score"))
    items = catalog_items(spark, root, day).select("item", "store", "cat2")
    return C.round_robin_pool(items.join(scores, "item"), n)


def candidate_list_packing(spark: SparkSession, root: str, day=DEFAULT_DAY, digits: int = 4) -> DataFrame:
    """Base candidates packed per store_category key as a map and as 'item:score' strings."""
    base = store_category_base_candidates(spark, root, day)
    return C.pack_candidates(base, ["store", "category"], digits)


def _channel_lists(spark, root, day):
    base = store_category_base_candidates(spark, root, day).withColumn("channel", F.lit("base"))
    promo = store_category_promo_candidates(spark, root, day).withColumn("channel", F.lit("promo"))
    both = base.unionByName(promo)
    return both.select(F.concat_ws("_", F.col("store").cast("string"), F.col("category").cast("string"))
                       .alias("key"), "channel", "item", "score")


def merged_candidate_documents(spark: SparkSession, root: str, day=DEFAULT_DAY, k: int = 2,
                               publish_root: str | None = None,
                               name: str = "category_candidates") -> DataFrame:
    """One JSON document per store_category key merging the base and promo channels; with
    ``publish_root`` the documents are published as the day's text snapshot."""
    docs = C.merge_channels(_channel_lists(spark, root, day), k)
    if publish_root:
        sinks.publish_snapshot(docs.select("document"), publish_root, name, day)
    return docs


def also_clicked_items(spark: SparkSession, root: str, day=DEFAULT_DAY, k: int = 20, lookback: int = 30) -> DataFrame:
    """For every item, the k items of its store that most of the same users clicked, scored by shared
    users over the geometric mean of both items' users. Each pair is counted once and then mirrored."""
    clicked = (clicks(scan_days(actions(spark, root), day, lookback)).where(non_empty("user") & F.col("item").isNotNull())
               .select("user", "store", "item").distinct())
    known = clicked.groupBy("store", "item").agg(F.count(F.lit(1)).alias("n"))
    pairs = (clicked.withColumnRenamed("item", "a").join(clicked.withColumnRenamed("item", "b"), ["user", "store"])
             .where("a < b").groupBy("store", "a", "b").agg(F.count(F.lit(1)).alias("users")))
    scored = (pairs.join(known.select("store", F.col("item").alias("a"), F.col("n").alias("na")), ["store", "a"])
              .join(known.select("store", F.col("item").alias("b"), F.col("n").alias("nb")), ["store", "b"])
              .withColumn("score", F.round(F.col("users") / F.sqrt(F.col("na") * F.col("nb")), 6)))
    ways = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other_item")),
                             F.struct(F.col("b").alias("item"), F.col("a").alias("other_item"))))
    both = scored.select("store", "users", "score", ways.alias("way")).select("store", "way.*", "users", "score")
    return top_k(both, ["store", "item"], [F.desc("score"), F.col("other_item")], k).select(
        "store", "item", "rank", "other_item", "users", "score")
