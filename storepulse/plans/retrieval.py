"""Embedding jobs: store-scoped retrieval, recommendations, their offline evaluation, and
embedding preparation for serving."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions import vectors as FV
from storepulse.functions.ranking import event_is, non_empty
from storepulse.operators import candidates as C
from storepulse.operators import evaluation as E
from storepulse.operators import features as OF
from storepulse.operators import vectors as OV
from storepulse.operators.audiences import lookalikes
from storepulse.plans.common import DEFAULT_DAY, actions, catalog_day, catalog_items, clicks
from storepulse.session import materialise
from storepulse.sources import sinks
from storepulse.sources.tables import as_date, read_table, scan_days

DIM = 32


def user_vectors(spark: SparkSession, root: str, version: str = "v1", until=None) -> DataFrame:
    """Each user's newest vector of a version (ties: later day, then larger vector), kept only
    when usable (present and DIM long). With ``until``, later days are not looked at."""
    uv = read_table(spark, root, "user_vectors").where(F.col("version") == version)
    if until is not None:
        uv = uv.where(F.col("dt") <= F.lit(as_date(until)))
    latest = OV.latest_per_key(uv.select("user", "ts", "dt", "vector"), "user", ["ts", "dt"])
    return latest.where(FV.usable("vector", DIM)).select("user", "vector")


def item_vectors(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    iv = read_table(spark, root, "item_vectors").where(F.col("version") == version)
    return iv.where(FV.usable("vector", DIM)).select("store", "item", "vector")


def user_store_queries(spark: SparkSession, root: str, day, lookback: int = 30) -> DataFrame:
    """Distinct (user, store) pairs of identified clicks in the lookback window."""
    return (clicks(scan_days(actions(spark, root), day, lookback)).where(non_empty("user"))
            .select("user", "store").distinct())


def store_scoped_knn(spark: SparkSession, root: str, day=DEFAULT_DAY, version: str = "v1",
                     k: int = 50) -> DataFrame:
    """For each user and each store they clicked in the last 30 days, the k store items with
    the largest inner product to the user's vector."""
    q = user_store_queries(spark, root, day).join(user_vectors(spark, root, version), "user")
    return OV.scoped_knn(q, item_vectors(spark, root, version), k)


def store_scoped_ann(spark: SparkSession, root: str, day=DEFAULT_DAY, version: str = "v1", k: int = 50,
                     cell_size: int = 1024, recall: float = 0.95) -> DataFrame:
    """Approximate :func:`store_scoped_knn` for very large stores: an inverted-file search over cells
    of about ``cell_size`` items that probes as many as a measured ``recall`` needs."""
    q = user_store_queries(spark, root, day).join(user_vectors(spark, root, version), "user")
    return OV.scoped_ann(q, item_vectors(spark, root, version), k, cell_size, recall)


def neighbours_of_days(spark: SparkSession, root: str, days, version: str = "v1", k: int = 50) -> DataFrame:
    """:func:`store_scoped_knn` of several days in one search, as a stored table with the list of every (user, store) of any of them."""
    pairs = reduce(DataFrame.unionByName, [user_store_queries(spark, root, d) for d in days]).distinct()
    found = OV.scoped_knn(pairs.join(user_vectors(spark, root, version), "user"), item_vectors(spark, root, version), k)
    return materialise(OV.store_lists(found), "neighbours")


def user_store_recommendations(spark: SparkSession, root: str, day=DEFAULT_DAY, version: str = "v1", k: int = 50,
                               n_stores: int = 3, target: str | None = None, neighbours: DataFrame | None = None) -> DataFrame:
    """Per user, the best stores by the mean score of their retrieved items, each with its
    retrieved items. With ``target``, writes partition (dt = day, version). ``neighbours`` of
    :func:`neighbours_of_days` save the search where several days are done at a time."""
    if neighbours is None:
        neighbours = OV.store_lists(store_scoped_knn(spark, root, day, version, k))
    else:
        neighbours = neighbours.join(user_store_queries(spark, root, day), ["user", "store"], "left_semi")
    out = OV.recommend(neighbours, n_stores)
    if target:
        sinks.write_partition(out, target, {"dt": as_date(day), "version": version})
    return out


def _next_day_truth(spark, root, day):
    nxt = as_date(day) + _dt.timedelta(days=1)
    return (clicks(actions(spark, root)).where((F.col("dt") == F.lit(nxt)) & non_empty("user")
                                               & F.col("item").isNotNull())
            .select("user", "item").distinct())


def recommendation_ranking_metrics(spark: SparkSession, root: str, day="2026-11-29", version: str = "v1",
                                   ks=(5, 10, 15, 20)) -> DataFrame:
    """Hit rate, precision, recall and NDCG at each K of the day's recommendations against
    the next day's clicks."""
    recs = user_store_recommendations(spark, root, day, version)
    ranked = recs.select("user", "item", F.row_number().over(
        Window.partitionBy("user").orderBy("store_rank", "rank")).alias("pos"))
    return E.ranking_metrics(ranked, _next_day_truth(spark, root, day), ks)


def recommendation_set_precision_recall(spark: SparkSession, root: str, day="2026-11-29",
                                        version: str = "v1") -> DataFrame:
    """Mean per-user set precision and recall of recommended items against next-day clicks."""
    recs = user_store_recommendations(spark, root, day, version).select("user", "item")
    return E.macro_precision_recall(recs, _next_day_truth(spark, root, day))


def embedding_retrieval_evaluation(spark: SparkSession, root: str, day=DEFAULT_DAY, version: str = "v1",
                                   k: int = 20, ks=(5, 10, 15, 20)) -> DataFrame:
    """Retrieval quality against the day's clicks: ranking metrics at each K plus the mean
    per-store entropy of retrieved items."""
    items = item_vectors(spark, root, version)
    truth = (clicks(actions(spark, root)).where((F.col("dt") == F.lit(as_date(day))) & non_empty("user"))
             .select("user", "store", "item").distinct()
             .join(items.select("item"), "item", "left_semi"))
    q = truth.select("user", "store").distinct().join(user_vectors(spark, root, version), "user")
    nn = OV.scoped_knn(q, items, k)
    ranked = nn.select("user", "item", F.row_number().over(
        Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc(), F.col("store").asc()))
        .alias("pos"))
    metrics = E.ranking_metrics(ranked, truth.select("user", "item"), ks, users="truth")
    ent = E.coverage_entropy(nn)
    return metrics.withColumn("entropy", ent.scalar())


def embedding_version_comparison(spark: SparkSession, root: str, day="2026-11-29", versions=("v1", "v2", "v3"),
                                 ks=(5, 10, 15, 20)) -> DataFrame:
    """Ranking metrics of every embedding version on the same clicks of the day after ``day``, to decide
    which version should serve.

    Only users and (store, item) pairs with a usable vector in all versions are compared, so no
    version gains from covering more. Each (user, store) with such a click is one list."""
    users = {v: user_vectors(spark, root, v, until=day) for v in versions}
    items = {v: item_vectors(spark, root, v).dropDuplicates(["store", "item"]) for v in versions}
    in_all = lambda tables, keys: (reduce(DataFrame.unionByName, [t.select(*keys) for t in tables.values()])
                                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(versions)).drop("n"))
    compared = in_all(items, ["store", "item"])
    next_day = F.lit(as_date(day) + _dt.timedelta(days=1))
    truth = (clicks(actions(spark, root)).where((F.col("dt") == next_day) & non_empty("user"))
             .select("user", "store", "item").distinct()
             .join(in_all(users, ["user"]), "user", "left_semi").join(compared, ["store", "item"], "left_semi"))
    asked = truth.select("user", "store").distinct()
    pair = F.struct("user", "store").alias("user")
    # one search for all versions, each in scopes of its own
    n = len(versions)
    scoped = lambda tables: reduce(DataFrame.unionByName, [
        t.withColumn("store", F.col("store") * n + i) for i, t in enumerate(tables)])
    lists = materialise(OV.scoped_knn(scoped(asked.join(users[v], "user") for v in versions),
                                      scoped(items[v].join(compared, ["store", "item"], "left_semi") for v in versions), max(ks)), "versions")
    out = []
    for i, v in enumerate(versions):
        found = lists.where(F.pmod("store", F.lit(n)) == i).withColumn("store", F.floor((F.col("store") - i) / n))
        metrics = E.ranking_metrics(found.select(pair, F.col("rank").alias("pos"), "item"), truth.select(pair, "item"),
                                    ks, users="truth", ideal="relevant")
        out.append(metrics.select(F.lit(v).alias("version"), "k", F.col("users").alias("pairs"), "hit_rate", "precision",
                                  "recall", "ndcg"))
    return reduce(DataFrame.unionByName, out)


def click_pair_similarity(spark: SparkSession, root: str, version: str = "v1",
                          rejected: bool = False) -> DataFrame:
    """Dot, norms, cosine and L2 distance between each clicking user's vector and the clicked
    item's vector; with ``rejected=True`` returns the pairs set aside for unequal lengths."""
    pairs = (clicks(actions(spark, root)).where(non_empty("user") & F.col("item").isNotNull())
             .select("user", "item").distinct())
    uv = read_table(spark, root, "user_vectors").where(F.col("version") == version)
    users = OV.latest_per_key(uv.select("user", "ts", "dt", "vector"), "user", ["ts", "dt"])
    items = read_table(spark, root, "item_vectors").where(F.col("version") == version).select("item", "vector")
    scored, bad = OV.score_pairs(pairs, users, items, "user", "item")
    if rejected:
        return bad
    return scored.select("user", "item", "dot", F.col("norm_left").alias("norm_user"),
                         F.col("norm_right").alias("norm_item"), "cosine", "l2")


def store_item_centroids(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """Per store: member count and element-wise sum and mean of its item vectors."""
    return OV.group_centroids(item_vectors(spark, root, version), "store", dim=DIM)


def user_item_score_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Per-user click counts normalised by softmax, max scaling and log scaling."""
    counts = (clicks(actions(spark, root)).where(non_empty("user") & F.col("item").isNotNull())
              .groupBy("user", "item").agg(F.count(F.lit(1)).alias("clicks")))
    methods = ("softmax", "max_scale", "log_max")
    for m in methods:
        counts = OV.normalize_scores(counts, "user", "clicks", m).withColumnRenamed("score", m)
    scores = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("score")) for m in methods]))
    return counts.select("user", "item", "clicks", scores.alias("by")).select("user", "item", "by.method", "clicks", "by.score")


def latest_user_embedding(spark: SparkSession, root: str, begin="2026-11-01 00:00:00",
                          end="2026-11-30 23:59:59") -> DataFrame:
    """Newest vector per (user, version) among rows strictly inside (begin, end)."""
    uv = read_table(spark, root, "user_vectors")
    b = F.lit(_dt.datetime.fromisoformat(str(begin))).cast("timestamp_ntz")
    e = F.lit(_dt.datetime.fromisoformat(str(end))).cast("timestamp_ntz")
    rows = uv.where((F.col("ts") > b) & (F.col("ts") < e) & F.col("vector").isNotNull())
    return OV.latest_per_key(rows.select("user", "version", "ts", "vector"), ["user", "version"], ["ts"])\
        .select("user", "version", "ts", "vector")


def item_vector_documents(spark: SparkSession, root: str, day=DEFAULT_DAY, index: str = "item_embedding",
                          utime: int = 0, versions=("v1", "v2", "v3")) -> DataFrame:
    """One upsert document per catalog item with its per-version vectors ([] when missing or
    unusable) and its store, for a vector search index. An item listed under several stores
    takes the smallest."""
    items = catalog_items(spark, root, day).select("item", "store")
    iv = read_table(spark, root, "item_vectors").select("item", "version", "vector")
    empty = F.array().cast("array<float>")
    per_item = iv.groupBy("item").agg(*[
        F.max(F.when((F.col("version") == v) & FV.usable("vector", DIM), F.col("vector"))).alias(v)
        for v in versions])
    j = items.join(per_item, "item")
    data = F.to_json(F.struct(
        *[F.coalesce(F.col(v), empty).alias("emb" + v.upper()) for v in versions],
        F.col("store").alias("poiId"), F.col("item").alias("skuId")))
    return j.select(F.col("item").cast("string").alias("pKey"), F.lit(index).alias("table"),
                    F.lit(int(utime)).cast("long").alias("utime"), F.lit(1).alias("opType"), data.alias("data"))


def embedding_ingest(spark: SparkSession, root: str, day="2026-11-28", version: str = "v1",
                     target: str | None = None, rejected: bool = False) -> DataFrame:
    """One day's user and item embeddings of one version as (entity, key, value) rows.

    Null or wrong-length vectors are rejected (``rejected=True`` returns their count per
    entity); a user with several rows keeps the newest. With ``target`` the rows are written
    to partitions (dt, version, entity), replacing only those.
    """
    d = as_date(day)
    uv = read_table(spark, root, "user_vectors").where((F.col("dt") == F.lit(d)) & (F.col("version") == version))
    iv = read_table(spark, root, "item_vectors").where(F.col("version") == version)
    ok_u, ok_i = FV.usable("vector", DIM), FV.usable("vector", DIM)
    if rejected:
        bu = uv.where(~ok_u | F.col("vector").isNull()).agg(F.count(F.lit(1)).alias("rejected"))
        bi = iv.where(~ok_i | F.col("vector").isNull()).agg(F.count(F.lit(1)).alias("rejected"))
        return bu.select(F.lit("user").alias("entity"), "rejected").unionByName(
            bi.select(F.lit("item").alias("entity"), "rejected"))
    users = OV.latest_per_key(uv.where(ok_u).select("user", "ts", "vector"), "user", ["ts"])
    out = users.select(F.lit("user").alias("entity"), F.col("user").alias("key"), F.col("vector").alias("value"))
    out = out.unionByName(iv.where(ok_i).select(F.lit("item").alias("entity"), F.col("item").cast("string")
                                                .alias("key"), F.col("vector").alias("value")))
    out = out.select("entity", "key", "value", F.lit(d).alias("dt"), F.lit(version).alias("version"))
    if target:
        sinks.write_partitioned(out, target, ["dt", "version", "entity"])
    return out


def user_candidate_documents(spark: SparkSession, root: str, day=DEFAULT_DAY, k: int = 20, version: str = "v1",
                             publish_root: str | None = None, name: str = "user_candidates",
                             neighbours: DataFrame | None = None) -> DataFrame:
    """One JSON document per user merging two candidate channels: ``vector`` (the day's
    store recommendations, in store then item rank order) and ``history`` (the user's recent
    click sequence, newest first, score 1.0). Each channel keeps its first k distinct items.
    With ``publish_root`` the documents are published as the day's text snapshot."""
    recs = user_store_recommendations(spark, root, day, version, neighbours=neighbours)
    vec = recs.select(F.col("user").alias("key"), "item", "score",
                      (F.col("store_rank").cast("long") * F.lit(1 << 32) + F.col("rank")).alias("ord"))
    acts = clicks(actions(spark, root)).where((F.col("dt") <= F.lit(as_date(day))) & non_empty("user"))
    seq = OF.recent_sequence(acts, catalog_items(spark, root, day))
    hist = seq.select(F.col("user").alias("key"), F.posexplode("items").alias("ord", "item")).select(
        "key", "item", F.lit(1.0).alias("score"), F.col("ord").cast("long"))
    lists = (C.first_distinct(vec, k).withColumn("channel", F.lit("vector"))
             .unionByName(C.first_distinct(hist, k).withColumn("channel", F.lit("history"))))
    docs = C.merge_channels(lists, k)
    if publish_root:
        sinks.publish_snapshot(docs.select("document"), publish_root, name, day)
    return docs


def store_lookalike_audience(spark: SparkSession, root: str, version: str = "v1", n: int = 100) -> DataFrame:
    """For every store the n users most like its buyers who haven't ordered there yet, as an audience for its ads."""
    buyers = (actions(spark, root).where(event_is("event_type", "order") & non_empty("user") & F.col("store").isNotNull())
              .select("store", "user").distinct())
    return lookalikes(buyers, user_vectors(spark, root, version), n, DIM)
