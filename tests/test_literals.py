"""Small hand-worked cases for the core definitions."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from storepulse.operators import cohorts, evaluation, traffic


def test_sessions_split_at_gap_of_at_least_limit(spark):
    base = dt.datetime(2026, 11, 3, 10, 0, 0)
    rows = [(dt.date(2026, 11, 3), "u", base + dt.timedelta(seconds=s), 1) for s in (0, 1799, 3599)]
    df = spark.createDataFrame(rows, "dt date, user string, ts timestamp_ntz, item bigint")
    got = sorted((r.ts - base).seconds for r in traffic.sessionize(df).where(F.col("session") == 1).collect())
    assert got == [0, 1799]
    assert traffic.sessionize(df).agg(F.max("session")).first()[0] == 2


def test_multiset_difference_removes_one_occurrence(spark):
    df = spark.createDataFrame([([1, 1, 2], [1]), ([3, 3], [3, 3, 3]), ([], [1])], "a array<bigint>, b array<bigint>")
    got = [r.d for r in df.select(traffic.multiset_difference("a", "b").alias("d")).collect()]
    assert got == [[1, 2], [], []]


def test_ranking_metrics_retrieved_hits_ideal(spark):
    ranked = spark.createDataFrame([("u", i + 1, it) for i, it in enumerate([1, 2, 3, 4])], "user string, pos int, item bigint")
    truth = spark.createDataFrame([("u", 2), ("u", 4), ("u", 9)], "user string, item bigint")
    r = evaluation.ranking_metrics(ranked, truth, ks=(5,)).first()
    assert r.hit_rate == 1.0
    assert abs(r.precision - 0.5) < 1e-12
    assert abs(r.recall - 2 / 3) < 1e-12
    assert abs(r.ndcg - 0.650921) < 1e-6


def test_prefix_cohorts_descend_trie(spark):
    sigs = ["000", "000", "001", "010", "011", "110", "111"]
    df = spark.createDataFrame([(s,) for s in sigs], "signature string")
    got = {r.signature: r.trie_cohort for r in cohorts.prefix_cohort_labels(df, 2, 3).collect()}
    assert got == {"000": "00", "001": "00", "010": "01", "011": "01", "110": "11", "111": "11"}


def test_ctr_floor_checkpoints(spark):
    rows = [(1, 101, i / 100.0, 3, 1.0 if i > 20 else 0.0, dt.datetime(2026, 11, 1), f"r{i:02d}") for i in range(1, 26)]
    df = spark.createDataFrame(rows, "store bigint, slot int, pctr double, act int, charge double, ts timestamp_ntz, request string")
    got = [round(traffic.ctr_floors(df, t).first().floor, 2) for t in (200, 300, 1000, 2000)]
    assert got == [0.01, 0.11, 0.21, 0.25]


def test_packing_prints_fixed_decimals_half_up(spark):
    from storepulse.operators.candidates import pack_candidates
    rows = [(1, 2, 10, 1, 0.12345), (1, 2, 11, 2, 0.1), (1, 2, 12, 3, 2.0)]
    df = spark.createDataFrame(rows, "store bigint, category bigint, item bigint, rank int, score double")
    r = pack_candidates(df, ["store", "category"], 4).first()
    assert r.key == "1_2" and r.as_list == ["10:0.1235", "11:0.1000", "12:2.0000"]
    assert r.as_map == {10: 0.12345, 11: 0.1, 12: 2.0}


def test_ranking_metrics_relevant_ideal(spark):
    ranked = spark.createDataFrame([("u", i + 1, it) for i, it in enumerate([1, 2, 3, 4])], "user string, pos int, item bigint")
    truth = spark.createDataFrame([("u", 2), ("u", 4), ("u", 9)], "user string, item bigint")
    gain = 1 / math.log2(3) + 1 / math.log2(5)
    for k, found in ((5, gain), (2, 1 / math.log2(3))):
        r = evaluation.ranking_metrics(ranked, truth, ks=(k,), ideal="relevant").first()
        assert abs(r.ndcg - found / sum(1 / math.log2(i + 2) for i in range(min(3, k)))) < 1e-12


def test_ctr_floors_equal_a_plain_scan_of_a_busy_slot(spark):
    draw = random.Random(4)
    rows = [(7, slot, draw.choice((0.02, 0.03, draw.random() ** 3)), draw.choice((2, 3, 3, 3)), round(draw.random() ** 4, 2),
             dt.datetime(2026, 11, 1, 0, draw.randrange(60)), f"r{i}") for slot in (101, 205) for i in range(3000)]
    df = spark.createDataFrame(rows, "store bigint, slot int, pctr double, act int, charge double, ts timestamp_ntz, request string")
    for target in (50.0, 150.0, 280.0, 5000.0):
        got = {r.slot: r.floor for r in traffic.ctr_floors(df, target).collect()}
        for slot in (101, 205):
            own = sorted((r for r in rows if r[1] == slot), key=lambda r: (r[2], r[3], r[5], r[6]))
            want = own[-1][2]
            for at in range(0, len(own), max(len(own) // 100, 10)):
                views, cents = sum(r[3] == 3 for r in own[at:]), sum(round(100 * r[4]) for r in own[at:])
                if cents * 10 >= target * views if views else cents > 0:
                    want = own[at][2]
                    break
            assert got[slot] == want


def test_pooled_users_get_the_mean_of_the_pool(spark):
    users = [(f"u{i}", "-1" if i < 40 else "a", [float(i), 1.0]) for i in range(50)]
    df = spark.createDataFrame(users, "user string, cohort string, vector array<double>")
    rows = cohorts.attach_centres(df, dim=2).collect()
    assert sorted(r.user for r in rows) == sorted(u for u, _, _ in users)
    assert {(r.cohort, r.cohort_size, tuple(r.centre)) for r in rows} == {("-1", 40, (19.5, 1.0)), ("a", 10, (44.5, 1.0))}
