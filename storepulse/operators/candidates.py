"""Candidate generation: grouped top-k lists per (store, category), blending and packing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.ranking import event_is, top_k

PROMO_BOOST = 1_000_000_000.0


def dedupe_catalog(catalog: DataFrame, price: str = "min", keys: Sequence[str] = ("item",),
                   attrs: Sequence[str] = ("store", "product", "cat1", "cat2", "cat3")) -> DataFrame:
    """One row per item of a one-day catalog: a repeated item counts once, at its lowest (or
    highest) price, and copies that disagree on an attribute take its smallest non-null value."""
    agg = F.min("price") if price == "min" else F.max("price")
    return catalog.groupBy(*keys).agg(*[F.min(a).alias(a) for a in attrs], agg.alias("price"))


def cheapest_items(catalog: DataFrame, levels: Sequence[str] = ("cat2", "cat3"), k: int = 2) -> DataFrame:
    """Each item listed under each category level; the k cheapest per (store, category)."""
    exploded = catalog.select(
        "store", "item", "price",
        F.explode(F.array(*[F.col(c) for c in levels])).alias("category"),
    ).where(F.col("category").isNotNull())
    ranked = top_k(exploded, ["store", "category"], [F.col("price").asc(), F.col("item").asc()], k)
    return ranked.select("store", "category", "item", F.lit(1.0).alias("weight"))


def popular_items(actions: DataFrame, catalog: DataFrame, weights: dict | None = None,
                  k: int = 2, min_sum: float = 1.0) -> DataFrame:
    """Weighted event sums per (action store, catalog cat2, item); sums above ``min_sum``,
    then the k largest per (store, cat2).

    Events are summed per (store, item) before the catalog join, so the join sees one row per
    pair instead of one per event; cat2 is a function of the item, so the result is the same.
    """
    weights = weights or {"click": 1.0, "cart": 1.0, "order": 10.0}
    et = F.lower(F.trim(F.col("event_type")))
    w = F.lit(0.0)
    expr = None
    for name, value in weights.items():
        expr = (F.when(et == name, F.lit(float(value))) if expr is None
                else expr.when(et == name, F.lit(float(value))))
    w = expr.otherwise(F.lit(0.0))
    sums = (actions.where(F.col("item").isNotNull())
            .groupBy("store", "item").agg(F.sum(w).alias("weight")))
    joined = sums.join(catalog.select("item", "cat2"), "item").where(F.col("weight") > min_sum)
    ranked = top_k(joined, ["store", "cat2"], [F.col("weight").desc(), F.col("item").asc()], k)
    return ranked.select("store", F.col("cat2").alias("category"), "item", "weight")


def promo_clicks(actions: DataFrame, catalog: DataFrame, shelf_key: str = "shelf",
                 shelf_prefix: str = "promo_") -> DataFrame:
    """Click counts from promotion shelves per (action store, catalog cat2, item)."""
    clicks = actions.where(
        event_is("event_type", "click") & F.col("item").isNotNull()
        & F.col("attributes").getItem(shelf_key).startswith(shelf_prefix)
    )
    counts = clicks.groupBy("store", "item").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.join(catalog.select("item", "cat2"), "item")


def promo_list(counts: DataFrame, k: int = 2, boost: float = PROMO_BOOST) -> DataFrame:
    """Top k promo items per (store, cat2) with weights that outrank any base weight."""
    ranked = top_k(counts, ["store", "cat2"], [F.col("clicks").desc(), F.col("item").asc()], k)
    return ranked.select("store", F.col("cat2").alias("category"), "item",
                         (F.col("clicks").cast("double") * F.lit(boost)).alias("weight"))


def blend_candidates(*tiers: DataFrame, k: int = 2, scores: Sequence[float] = (1.0, 0.1)) -> DataFrame:
    """Union candidate lists; an item keeps its largest weight; keep k by weight, then item.
    The output score is fixed by position."""
    if len(scores) < k:
        raise ValueError("one score per kept position is required")
    union = tiers[0].select("store", "category", "item", "weight")
    for t in tiers[1:]:
        union = union.unionByName(t.select("store", "category", "item", "weight"))
    best = union.groupBy("store", "category", "item").agg(F.max("weight").alias("weight"))
    ranked = top_k(best, ["store", "category"], [F.col("weight").desc(), F.col("item").asc()], k)
    score_arr = F.array(*[F.lit(float(s)) for s in scores])
    return ranked.select("store", "category", "item", F.col("rank").cast("int").alias("rank"),
                         F.element_at(score_arr, F.col("rank")).alias("score"))


def diversified_items(counts: DataFrame, store_rank: int = 20, per_category: int = 1) -> DataFrame:
    """Items ranked per store (competition rank, ties at the cut stay), capped per category,
    scored against the category's best count (2 decimals, half up)."""
    cap = max(per_category, 1)
    by_store = counts.withColumn(
        "srank", F.rank().over(Window.partitionBy("store").orderBy(F.col("clicks").desc())))
    kept = by_store.where(F.col("srank") <= store_rank)
    capped = top_k(kept, ["store", "cat2"], [F.col("clicks").desc(), F.col("item").asc()], cap, "crank")
    best = F.max("clicks").over(Window.partitionBy("store", "cat2"))
    return capped.select(
        "store", "cat2", "item", "clicks",
        F.round(F.col("clicks").cast("decimal(20,0)") / best.cast("decimal(20,0)"), 2)
        .cast("double").alias("score"),
    )


def top_item_shares(counts: DataFrame, min_count: int = 2, k: int = 5) -> DataFrame:
    """Per (store, cat2): the k most clicked items with at least ``min_count`` clicks and each
    one's share of the kept clicks. ``counts``: one row (store, cat2, item, clicks) per item."""
    kept = top_k(counts.where(F.col("clicks") >= min_count), ["store", "cat2"],
                 [F.col("clicks").desc(), F.col("item").asc()], k)
    total = F.sum("clicks").over(Window.partitionBy("store", "cat2"))
    return kept.select("store", "cat2", "item", "clicks", F.col("rank").cast("int").alias("rank"),
                       (F.col("clicks") / total).alias("share"))


def context_categories(clicks: DataFrame, k: int = 4) -> DataFrame:
    """Top k categories per (area type, weekend, meal), counting distinct
    (area type, ts, category) triples."""
    distinct = clicks.select("area_type", "weekend", "meal", "ts", "cat2").distinct()
    counts = distinct.groupBy("area_type", "weekend", "meal", "cat2").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k(counts, ["area_type", "weekend", "meal"], [F.col("hits").desc(), F.col("cat2").asc()], k)
    return ranked.select("area_type", "weekend", "meal", "cat2", "hits", F.col("rank").cast("int").alias("rank"))


def context_candidates(stores: DataFrame, shares: DataFrame, categories: DataFrame) -> DataFrame:
    """For every store and every context of its area type, the store's kept items of the
    context's categories, in category rank then item rank order; empty when nothing matches.

    Stores meet contexts through an equi-join on area type, so each store pairs only with the
    few contexts of its own type.
    """
    contexts = categories.select("area_type", "weekend", "meal").distinct()
    base = stores.select("store", "area_type").join(contexts, "area_type")
    items = (shares.select("store", "cat2", "item", F.col("rank").alias("irank"), "share")
             .join(stores.select("store", "area_type"), "store")
             .join(categories.select("area_type", "weekend", "meal", "cat2", F.col("rank").alias("crank")),
                   ["area_type", "cat2"]))
    lists = items.groupBy("store", "weekend", "meal").agg(
        F.array_sort(F.collect_list(F.struct("crank", "irank", "item", "share"))).alias("sorted"))
    lists = lists.select("store", "weekend", "meal",
                         F.transform("sorted", lambda s: F.struct(s["item"].alias("item"),
                                                                    s["share"].alias("share"))).alias("items"))
    empty = F.array().cast("array<struct<item:bigint,share:double>>")
    return (base.join(lists, ["store", "weekend", "meal"], "left")
            .select("store", "weekend", "meal", F.coalesce("items", empty).alias("items")))


def sibling_categories(pairs: DataFrame, parent: str = "cat2", child: str = "cat3") -> DataFrame:
    """For each child category, the other children of its parent, weight 1.0."""
    p = pairs.select(parent, child).where(F.col(parent).isNotNull() & F.col(child).isNotNull()).distinct()
    a = p.select(F.col(parent).alias("p"), F.col(child).alias(child))
    b = p.select(F.col(parent).alias("p"), F.col(child).alias("sibling"))
    return (a.join(b, "p").where(F.col(child) != F.col("sibling"))
            .select(child, "sibling", F.lit(1.0).alias("weight")))


def featured_shelf(available: DataFrame, n_featured: int = 10, n: int = 20) -> DataFrame:
    """Per store with featured items: one representative per product (a featured variant,
    then the lowest item), up to ``n_featured`` featured first, filled to ``n`` by item."""
    items = available.groupBy("store", "product", "item").agg(F.max(F.col("featured").cast("int")).alias("f"))
    reps = items.groupBy("store", "product").agg(
        F.min(F.struct((1 - F.col("f")).alias("nf"), F.col("item").alias("item"))).alias("r"))
    reps = reps.select("store", F.col("r.item").alias("item"), (F.col("r.nf") == 0).alias("featured"))
    w_store = Window.partitionBy("store")
    reps = reps.withColumn("n_feat", F.sum(F.col("featured").cast("int")).over(w_store)).where(F.col("n_feat") > 0)
    ranked = reps.withColumn(
        "grank", F.row_number().over(Window.partitionBy("store", "featured").orderBy("item")))
    feat_kept = F.least(F.col("n_feat"), F.lit(n_featured))
    kept = ranked.where(
        (F.col("featured") & (F.col("grank") <= n_featured))
        | (~F.col("featured") & (F.col("grank") <= F.lit(n) - feat_kept)))
    shelf = kept.groupBy("store").agg(
        F.array_sort(F.collect_list(F.struct((~F.col("featured")).alias("nf"), F.col("item").alias("item"))))
        .alias("s"))
    return shelf.select("store", F.array_join(F.transform("s", lambda x: x["item"].cast("string")), ",")
                        .alias("items"))


def representative_items(catalog: DataFrame) -> DataFrame:
    """Per product, the most expensive priced variant (ties to the lower item)."""
    priced = catalog.where(F.col("price").isNotNull()).groupBy("product", "item").agg(F.max("price").alias("price"))
    best = priced.groupBy("product").agg(
        F.max(F.struct(F.col("price").alias("price"), (-F.col("item")).alias("neg_item"))).alias("b"))
    return best.select("product", (-F.col("b.neg_item")).alias("rep_item"))


def resolve_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product-level events (null item) mapped to the product's representative item."""
    reps = representative_items(catalog)
    return (events.where(F.col("item").isNull()).drop("item").join(reps, "product")
            .withColumnRenamed("rep_item", "item"))


def round_robin_pool(scores: DataFrame, n: int) -> DataFrame:
    """Per store: rank 1 of every category, then rank 2, ... (categories within a rank by
    higher score, then lower cat2); the first n positions."""
    in_cat = scores.withColumn(
        "crank", F.row_number().over(Window.partitionBy("store", "cat2")
                                     .orderBy(F.col("score").desc(), F.col("item").asc())))
    ranked = top_k(in_cat, "store", [F.col("crank").asc(), F.col("score").desc(), F.col("cat2").asc()], n,
                   "position")
    return ranked.select("store", "item", "cat2", "score", F.col("position").cast("int").alias("position"))


def pack_candidates(scored: DataFrame, key_cols: Sequence[str], digits: int = 4, sep: str = "_") -> DataFrame:
    """Long-form (keys, item, score, rank) rows to one row per key with a map and an ordered
    list of 'item:score' strings (fixed decimals, half up)."""
    key = F.concat_ws(sep, *[F.col(c).cast("string") for c in key_cols])
    # round() rounds half up; formatting the rounded double then prints exactly those digits
    text = F.concat(F.col("item").cast("string"), F.lit(":"),
                    F.format_string(f"%.{digits}f", F.round(F.col("score").cast("double"), digits)))
    grouped = scored.select(key.alias("key"), "rank", "item", "score", text.alias("txt")).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item", "score", "txt"))).alias("s"))
    return grouped.select(
        "key",
        F.map_from_entries(F.transform("s", lambda x: F.struct(x["item"], x["score"]))).alias("as_map"),
        F.transform("s", lambda x: x["txt"]).alias("as_list"),
    )


def first_distinct(lists: DataFrame, k: int) -> DataFrame:
    """The first k distinct items of every key's list, each at its first place. ``lists``: (key, item, score, ord) with
    another ``ord`` for every row of a key. Lists that are already dealt to tasks by key stay where they are."""
    first = top_k(lists, ["key", "item"], ["ord"], 1).drop("rank")
    return top_k(first, "key", ["ord"], k).drop("rank")


def merge_channels(lists: DataFrame, k: int) -> DataFrame:
    """(key, channel, item, score[, ord]) rows to one JSON document per key:
    ``{key, methods: [{methodName, relatedSkus: [{skuId, relatedScore}]}]}``; methods by
    channel name, items by the list order (``ord``, default score descending then item)."""
    if "ord" not in lists.columns:
        lists = lists.withColumn("ord", F.lit(0))
    kept = top_k(lists, ["key", "channel"], [F.col("ord").asc(), F.col("score").desc(), F.col("item").asc()], k)
    per_channel = kept.groupBy("key", "channel").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("item").alias("skuId"),
                                             F.col("score").alias("relatedScore")))).alias("s"))
    per_channel = per_channel.select(
        "key", "channel",
        F.struct(F.col("channel").alias("methodName"),
                 F.transform("s", lambda x: F.struct(x["skuId"].alias("skuId"),
                                                     x["relatedScore"].alias("relatedScore")))
                 .alias("relatedSkus")).alias("m"))
    docs = per_channel.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("channel", "m"))).alias("ms"))
    return docs.select("key", F.to_json(F.struct(F.col("key"), F.transform("ms", lambda x: x["m"])
                                                 .alias("methods"))).alias("document"))


#: The documents of :func:`merge_channels`.
MERGED_DOCUMENT = "key string, methods array<struct<methodName:string,relatedSkus:array<struct<skuId:long,relatedScore:double>>>>"


def document_changes(old: DataFrame, new: DataFrame, schema: str = MERGED_DOCUMENT) -> DataFrame:
    """What turns the dictionary ``old`` into ``new``, both (key, document) with one row per key: rows (key, change,
    document) with change ``add``, ``replace`` or, with a null document, ``remove``.

    Documents are JSON of the given schema and compared by value, so the order of fields and the spelling of
    numbers don't matter; documents that can't be parsed are compared as text."""
    parsed = lambda side: F.from_json(F.col(side), schema)
    both = (old.select("key", F.col("document").alias("_old"), F.lit(True).alias("_was"))
            .join(new.select("key", "document", F.lit(True).alias("_is")), "key", "full"))
    readable = F.try_parse_json("_old").isNotNull() & F.try_parse_json("document").isNotNull()
    same = F.when(readable, parsed("_old") == parsed("document")).otherwise(F.col("_old").eqNullSafe(F.col("document")))
    change = F.when(F.col("_was").isNull(), "add").when(F.col("_is").isNull(), "remove").when(~same, "replace")
    return both.select("key", change.alias("change"), "document").where("change is not null")


def rerank_packed(df: DataFrame, col: str, sep: str | None = None, field_sep: str = ",", k: int = 5,
                  hi: int = 3, lo: int = 4) -> DataFrame:
    """Sort each row's delimited records by ``10000*field[hi] - field[lo]`` (0-based fields)
    descending and keep k; records whose fields do not parse sort last. The column is a list of
    records, or with ``sep`` one text of them."""
    recs = F.split(F.col(col), sep) if sep else F.col(col)

    def score(r):
        parts = F.split(r, field_sep)
        a = F.try_element_at(parts, F.lit(hi + 1)).try_cast("double")
        b = F.try_element_at(parts, F.lit(lo + 1)).try_cast("double")
        return F.lit(10000.0) * a - b

    keyed = F.transform(recs, lambda r: F.struct(F.coalesce(-score(r), F.lit(float("inf"))).alias("s"),
                                                 r.alias("r")))
    return df.withColumn(col + "_top", F.transform(F.slice(F.array_sort(keyed), 1, k), lambda x: x["r"]))
