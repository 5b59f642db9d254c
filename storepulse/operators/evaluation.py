"""Offline evaluation of ranked recommendations and retrieval channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.text import json_object


def ranking_metrics(ranked: DataFrame, truth: DataFrame, ks: Sequence[int] = (5, 10, 15, 20),
                    users: str = "inner", ideal: str = "retrieved") -> DataFrame:
    """Hit rate, precision, recall and NDCG at each K.

    ranked: (user, pos, item) with pos 1-based; truth: distinct (user, item).
    Hit rate and NDCG are per-user means; precision = total distinct hits / total distinct
    items returned; recall = total hits / total relevant. NDCG uses binary gains, a base-2
    discount and, as ideal, the retrieved hits moved to the top (0 without hits) or, with
    ``ideal='relevant'``, all relevant items, at most K, at the top.
    ``users='inner'`` scores users on both sides; ``'truth'`` scores every user with truth,
    an absent list counting as no hits.
    """
    rel = truth.select("user", "item").distinct().withColumn("rel", F.lit(1))
    n_rel = rel.groupBy("user").agg(F.count(F.lit(1)).alias("relevant"))
    ks_col = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
    cut = (ranked.select("user", "pos", "item", ks_col).where(F.col("pos") <= F.col("k"))
           .join(rel, ["user", "item"], "left"))
    gain = F.coalesce(F.col("rel"), F.lit(0))
    per_user = cut.groupBy("k", "user").agg(
        F.max(gain).alias("hit"),
        F.countDistinct("item").alias("returned"),
        F.countDistinct(F.when(gain == 1, F.col("item"))).alias("hits"),
        F.sum(gain / F.log2(F.col("pos") + 1)).alias("dcg"),
        F.sum(gain).alias("n_hit_pos"),
    )
    if users == "inner":
        per_user = per_user.join(n_rel, "user")
    else:
        ks_df = n_rel.select("user", "relevant", ks_col)
        per_user = ks_df.join(per_user, ["k", "user"], "left").fillna(
            0, subset=["hit", "returned", "hits", "dcg", "n_hit_pos"])
    on_top = F.least("relevant", "k") if ideal == "relevant" else F.col("n_hit_pos")
    best = F.aggregate(F.sequence(F.lit(1), F.greatest(on_top, F.lit(1)).cast("int")),
                       F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / F.log2(i + 1))
    ndcg = F.when(F.col("n_hit_pos") > 0, F.col("dcg") / best).otherwise(F.lit(0.0))
    return per_user.groupBy("k").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("hit").cast("double")).alias("hit_rate"),
        (F.sum("hits") / F.sum("returned")).alias("precision"),
        (F.sum("hits") / F.sum("relevant")).alias("recall"),
        F.avg(ndcg).alias("ndcg"),
    ).select(F.col("k").cast("int").alias("k"), "users", "hit_rate", "precision", "recall", "ndcg")


def coverage_entropy(neighbours: DataFrame, scope: str = "store", item: str = "item") -> DataFrame:
    """Natural-log entropy of recommended-item frequencies per scope, averaged over scopes."""
    counts = neighbours.groupBy(scope, item).agg(F.count(F.lit(1)).alias("c"))
    p = F.col("c") / F.sum("c").over(Window.partitionBy(scope))
    per_scope = counts.select(scope, (-p * F.log(p)).alias("h")).groupBy(scope).agg(F.sum("h").alias("h"))
    return per_scope.agg(F.avg("h").alias("entropy"))


def macro_precision_recall(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Per-user set precision and recall, averaged over users present on both sides."""
    p = predicted.select("user", "item").distinct()
    t = truth.select("user", "item").distinct()
    pn = p.groupBy("user").agg(F.count(F.lit(1)).alias("np"))
    tn = t.groupBy("user").agg(F.count(F.lit(1)).alias("nt"))
    inter = p.join(t, ["user", "item"]).groupBy("user").agg(F.count(F.lit(1)).alias("ni"))
    per = pn.join(tn, "user").join(inter, "user", "left").fillna(0, subset=["ni"])
    return per.agg(F.count(F.lit(1)).alias("users"),
                   F.avg(F.col("ni") / F.col("np")).alias("precision"),
                   F.avg(F.col("ni") / F.col("nt")).alias("recall"))


def experiment_arm(experiments: str, arms: Sequence[tuple[str, Sequence[str]]]):
    """The first arm whose experiment ids all occur in the comma-separated list (trimmed),
    else 'other'."""
    ids = F.transform(F.split(F.coalesce(F.col(experiments), F.lit("")), ","), lambda x: F.trim(x))
    expr = None
    for name, required in arms:
        cond = F.lit(True)
        for r in required:
            cond = cond & F.array_contains(ids, F.lit(str(r)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit("other") if expr is None else expr.otherwise(F.lit("other"))


RESULTS_SCHEMA = "map<string,array<array<string>>>"


def retrieval_lists(log: DataFrame, arms, results: str = "results") -> DataFrame:
    """One row per (request, store) list of a retrieval log: (request, arm, store, entries).

    ``results`` is a JSON object from store id to [[item, "ch1,ch2"], ...]; text that is not
    a valid JSON object yields no lists.
    """
    parsed = log.select("request", experiment_arm("experiments", arms).alias("arm"),
                        json_object(results, RESULTS_SCHEMA).alias("_m"))
    ex = parsed.where(F.col("_m").isNotNull()).select("request", "arm", F.explode("_m").alias("_store", "entries"))
    return ex.select("request", "arm", F.col("_store").try_cast("bigint").alias("store"),
                     F.coalesce("entries", F.array().cast("array<array<string>>")).alias("entries"))


def unpack_retrieval(lists: DataFrame) -> DataFrame:
    """Lists to one row per (request, store, position) with item and channel names (trimmed,
    empties dropped, sorted, de-duplicated)."""
    ex = lists.select("request", "arm", "store", F.posexplode("entries").alias("position", "_e"))
    chans = F.split(F.coalesce(F.try_element_at("_e", F.lit(2)), F.lit("")), ",")
    chans = F.array_sort(F.array_distinct(F.filter(F.transform(chans, lambda c: F.trim(c)), lambda c: c != F.lit(""))))
    return ex.select("request", "arm", "store", F.col("position").cast("int").alias("position"),
                     F.try_element_at("_e", F.lit(1)).try_cast("bigint").alias("item"), chans.alias("channels"))


def channel_coverage(exposures: DataFrame, retrieved: DataFrame, curated: DataFrame,
                     arms: DataFrame) -> DataFrame:
    """Per arm, exposed items and requests by the channel labels that retrieved them.

    exposures: distinct (request, store, item); retrieved: (request, item, channels);
    curated: (store, item) pairs that count as the 'custom' channel; arms: (request, arm).
    An item's label is the sorted union of its channels in that request's lists, plus
    'custom' when curated, or 'nomatch'. A request's label joins its distinct item labels
    with '|'. Shares are of the arm's total at each level.
    """
    chans = (retrieved.select("request", "item", F.explode("channels").alias("ch"))
             .groupBy("request", "item").agg(F.collect_set("ch").alias("chs")))
    cur = curated.select("store", "item").distinct().withColumn("_custom", F.lit(True))
    e = (exposures.join(arms, "request").join(chans, ["request", "item"], "left")
         .join(cur, ["store", "item"], "left"))
    names = F.array_sort(F.array_distinct(F.concat(
        F.coalesce("chs", F.array().cast("array<string>")),
        F.when(F.col("_custom"), F.array(F.lit("custom"))).otherwise(F.array().cast("array<string>")))))
    e = e.withColumn("label", F.when(F.size(names) == 0, F.lit("nomatch")).otherwise(F.array_join(names, ",")))
    items = e.groupBy("arm", "label").agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit("item"))
    reqs = (e.groupBy("arm", "request").agg(F.array_join(F.array_sort(F.collect_set("label")), "|").alias("label"))
            .groupBy("arm", "label").agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit("request")))
    both = items.unionByName(reqs)
    share = F.col("n") / F.sum("n").over(Window.partitionBy("level", "arm"))
    return both.select("level", "arm", "label", "n", share.alias("share"))


def channel_ctr(request_traffic: DataFrame, supplied: DataFrame) -> DataFrame:
    """Credits each request's views and clicks once to every channel that supplied it.

    request_traffic: (request, views, clicks); supplied: distinct (request, channel).
    """
    j = supplied.join(request_traffic, "request")
    out = j.groupBy("channel").agg(F.count(F.lit(1)).alias("requests"),
                                   F.sum("views").cast("bigint").alias("views"),
                                   F.sum("clicks").cast("bigint").alias("clicks"))
    return out.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"),
                                               F.when(F.col("views") > 0, F.col("views").cast("double"))))


def head_channel_share(lists: DataFrame, n: int = 4) -> DataFrame:
    """Per (arm, channel): how often the channel supplied one of the first ``n`` slots of a
    list, and that count over n x the arm's number of lists (short lists still count n; an
    empty list returns nothing and is not counted)."""
    per_arm = (lists.where(F.size("entries") > 0).select("arm", "request", "store").distinct()
               .groupBy("arm").agg(F.count(F.lit(1)).alias("_lists")))
    heads = (unpack_retrieval(lists).where(F.col("position") < n)
             .select("arm", F.explode("channels").alias("channel")))
    counts = heads.groupBy("arm", "channel").agg(F.count(F.lit(1)).alias("slots"))
    return counts.join(per_arm, "arm").select(
        "arm", "channel", "slots", (F.col("slots") / (F.lit(n) * F.col("_lists"))).alias("share"))
