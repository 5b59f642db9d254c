"""Exports, releases, training rows and evaluations against plain Python over the same tables."""

import collections
import datetime as dt
import json
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from storepulse.plans import candidates, cohorts, retrieval

DAY = dt.date(2026, 11, 30)


@pytest.fixture(scope="module")
def table(sf001):
    return lambda name: pd.read_parquet(os.path.join(sf001, f"{name}.parquet"))


def newest_vectors(table, version, until=DAY):
    rows = table("user_vectors")
    rows = rows[(rows.version == version) & (rows.dt <= until)]
    best = {}
    for r in rows.itertuples():
        key = (r.ts, r.dt, [] if r.vector is None else list(r.vector))
        best[r.user] = max(best.get(r.user, key), key)
    return {u: np.array(v, dtype=float) for u, (_, _, v) in best.items() if len(v) == 32}


def store_vectors(table, version):
    rows = table("item_vectors")
    rows = rows[(rows.version == version) & rows.vector.map(lambda v: v is not None and len(v) == 32)]
    return {(r.store, r.item): np.array(r.vector, dtype=float) for r in rows.itertuples()}


def clicked(table, day):
    rows = table("user_actions")
    rows = rows[(rows.event_type.str.strip().str.lower() == "click") & (rows.dt == day) & rows.item.notna()
                & rows.user.notna() & (rows.user != "")]
    return {(r.user, r.store, int(r.item)) for r in rows.itertuples()}


def nearest(vector, store, items, k):
    scored = sorted((-(vector * v).sum(), item) for (s, item), v in items.items() if s == store)
    return [item for _, item in scored[:k]]


def test_versions_are_compared_on_the_same_clicks(spark, sf001, table):
    day = dt.date(2026, 11, 29)
    users = {v: newest_vectors(table, v, day) for v in ("v1", "v2", "v3")}
    items = {v: store_vectors(table, v) for v in users}
    compared = set.intersection(*(set(i) for i in items.values()))
    truth = collections.defaultdict(set)
    for user, store, item in clicked(table, DAY):
        if all(user in u for u in users.values()) and (store, item) in compared:
            truth[user, store].add(item)
    got = {(r.version, r.k): r for r in retrieval.embedding_version_comparison(spark, sf001).collect()}
    assert truth and len(got) == 12
    for (version, k), r in got.items():
        pool = {key: v for key, v in items[version].items() if key in compared}
        hits = taken = ndcg = found = 0
        for (user, store), wanted in truth.items():
            first = nearest(users[version][user], store, pool, k)
            gains = [1 / math.log2(i + 2) for i, item in enumerate(first) if item in wanted]
            hits, taken, found = hits + len(gains), taken + len(first), found + bool(gains)
            ndcg += sum(gains) / sum(1 / math.log2(i + 2) for i in range(min(k, len(wanted))))
        want = (found / len(truth), hits / taken, hits / sum(map(len, truth.values())), ndcg / len(truth))
        assert r.pairs == len(truth) and np.allclose((r.hit_rate, r.precision, r.recall, r.ndcg), want)


def test_shelves_are_exported_above_the_least_number(spark, sf001, table):
    rows = table("shop_catalog")
    rows = rows[(rows.dt == DAY) & rows.on_sale].groupby(["store", "product", "item"], as_index=False).featured.max()
    want = {}
    for store, group in rows.groupby("store"):
        best = [min((not f, i) for f, i in zip(g.featured, g.item)) for _, g in group.groupby("product")]
        featured, rest = sorted(i for plain, i in best if not plain)[:10], sorted(i for plain, i in best if plain)
        if featured:
            want[f"shelf_{store}"] = ",".join(map(str, featured + rest[:20 - len(featured)]))
    assert dict(candidates.featured_shelf_export(spark, sf001, min_rows=len(want) - 1).collect()) == want
    assert candidates.featured_shelf_export(spark, sf001, min_rows=len(want)).count() == 0


def test_context_lists_follow_category_and_item_order(spark, sf001, table):
    kinds = dict(zip(table("store_profile").store, table("store_profile").area_type))
    top = collections.defaultdict(list)
    for r in candidates.area_top_item_shares(spark, sf001).collect():
        top[r.store, r.cat2].append((r["rank"], r.item))
    contexts = collections.defaultdict(list)
    for r in candidates.context_top_categories(spark, sf001).collect():
        contexts[r.area_type, r.weekend, r.meal].append((r["rank"], r.cat2))
    rows = candidates.area_context_candidates(spark, sf001).collect()
    assert any(r["items"] for r in rows)
    for r in rows:
        cats = sorted(contexts[kinds[r.store], r.weekend, r.meal])
        assert [i.item for i in r["items"]] == [item for _, cat in cats for _, item in sorted(top[r.store, cat])]


def test_cohorts_and_their_quality(spark, sf001, table):
    users, planes = newest_vectors(table, "v1"), np.random.default_rng(2).standard_normal((5, 32))
    signs = {u: "".join("01"[int(p @ v > 0)] for p in planes) for u, v in users.items()}
    sizes = collections.Counter(signs.values())
    label = {u: s if sizes[s] >= 12 else "-1" for u, s in signs.items()}
    rows = cohorts.simhash_cohorts(spark, sf001, k=12, planes=planes).collect()
    assert {r.user: (r.signature, r.cohort) for r in rows} == {u: (signs[u], label[u]) for u in users}
    assert "-1" in label.values() and len(rows) == len(users)
    for r in rows:
        members = [users[u] for u in users if label[u] == r.cohort]
        assert r.cohort_size == len(members) and np.allclose(r.centre, np.mean(members, axis=0))
    quality = {r.method: r for r in cohorts.cohort_quality(spark, sf001).collect()}
    own = [(users[r.user], np.array(r.centre), r.cohort) for r in cohorts.prefix_cohorts(spark, sf001).collect()]
    r = quality["prefix"]
    assert (r.users, r.cohorts, r.pool_size) == (len(own), len({c for _, _, c in own}), sum(c == "-1" for _, _, c in own))
    assert np.isclose(r.mean_l2, np.mean([np.linalg.norm(v - c) for v, c, _ in own]))
    assert np.isclose(r.mean_cosine, np.mean([v @ c / np.linalg.norm(v) / np.linalg.norm(c) for v, c, _ in own]))


def test_retrieval_evaluation_counts_hits(spark, sf001, table):
    users, items = newest_vectors(table, "v1"), store_vectors(table, "v1")
    usable = {item for _, item in items}
    truth, stores = collections.defaultdict(set), collections.defaultdict(set)
    for user, store, item in clicked(table, DAY):
        if item in usable:
            truth[user].add(item)
            stores[user].add(store)
    for r in retrieval.embedding_retrieval_evaluation(spark, sf001).collect():
        found = 0
        for user, wanted in truth.items():
            if user in users:
                merged = sorted((-(users[user] * items[s, i]).sum(), i) for s in stores[user] for i in nearest(users[user], s, items, 20))
                found += any(i in wanted for _, i in merged[:r.k])
        assert r.users == len(truth) and np.isclose(r.hit_rate, found / len(truth))
