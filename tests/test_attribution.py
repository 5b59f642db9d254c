"""Calibrated click rates against the textbook formula, and labels that follow a stream of ads."""

import collections
import datetime as dt
import random
from fractions import Fraction


from storepulse.operators.attribution import rising_rates
from storepulse.plans import attribution
from storepulse.streaming import jobs


def closest_rising(points):
    """Best rising fit at each of the sorted (value, trials, hits): the highest over starts of the lowest mean over ends."""
    mean = lambda a, b: Fraction(sum(p[2] for p in points[a:b + 1]), sum(p[1] for p in points[a:b + 1]))
    n = len(points)
    return [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_rates_are_the_closest_rising_function(spark):
    rnd = random.Random(2)
    rows = [(slot, rnd.randrange(25) / 25, int(rnd.random() < 0.3 + 0.02 * slot)) for slot in range(4) for _ in range(300)]
    rows += [(9, 0.5, 1), (9, 0.7, 1), (8, 0.1, 1), (8, 0.2, 0), (7, None, 1)]
    df = spark.createDataFrame(rows, "slot int, pctr double, label int").repartition(5)
    want = set()
    for slot in {r[0] for r in rows if r[1] is not None}:
        per = collections.defaultdict(lambda: [0, 0])
        for s, x, y in rows:
            if s == slot and x is not None:
                per[x][0] += 1
                per[x][1] += y
        points = [(x, *per[x]) for x in sorted(per)]
        levels = collections.defaultdict(list)
        for point, rate in zip(points, closest_rising(points)):
            levels[rate].append(point)
        want |= {(slot, ps[0][0], ps[-1][0], sum(p[1] for p in ps), sum(p[2] for p in ps)) for ps in levels.values()}
    assert {tuple(r) for r in rising_rates(df, "slot", "pctr", "label").collect()} == want
    assert rising_rates(df.where("slot = 7"), "slot", "pctr", "label").count() == 0


def test_calibration_keeps_every_view(spark, sf001):
    got = attribution.ctr_calibration(spark, sf001).collect()
    ads = spark.read.parquet(f"{sf001}/ad_log.parquet").distinct().where("act = 3 and pctr is not null")
    assert {r.slot: r["count"] for r in ads.groupBy("slot").count().collect()} == {
        slot: sum(r.views for r in got if r.slot == slot) for slot in {r.slot for r in got}}
    for a, b in zip(sorted(got), sorted(got)[1:]):
        assert a.slot != b.slot or (a.pctr_to < b.pctr_from and a.ctr < b.ctr)


def test_late_rows_correct_samples_and_open_windows_wait(spark, tmp_root):
    at = lambda seconds: dt.datetime(2026, 11, 30, 23, 59, 30) + dt.timedelta(seconds=seconds)
    ad = lambda request, act, seconds, pctr=0.5: (at(seconds).date(), at(seconds), request, 1, 2, act, pctr)
    kw = dict(target=f"{tmp_root}/t", checkpoint=f"{tmp_root}/c")

    def arrive(rows, **how):
        schema = "dt date, ts timestamp_ntz, request string, store long, slot int, act int, pctr double"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_root}/ad_log.parquet")
        return {r.request: (r.viewed_at, r.pctr, r.clicked_at, r.label)
                for r in jobs.streaming_ctr_samples(spark, tmp_root, **kw, **how).collect()}

    # the click of a comes after midnight, and b's comes too late
    first = [ad("a", 3, 0), ad("a", 2, 45), ad("b", 3, 0), ad("b", 2, 61), ad("c", 2, 5), ad("d", 3, 30)]
    assert arrive(first, complete_until=at(70)) == {"a": (at(0), 0.5, at(45), 1), "b": (at(0), 0.5, None, 0)}
    # an earlier view of a leaves its click outside the window, and a later click takes b in
    got = arrive([ad("a", 3, -20, 0.3), ad("b", 2, 60), ad("b", 2, 60), ad("c", 3, 5, None)])
    assert got == {"a": (at(-20), 0.3, None, 0), "b": (at(0), 0.5, at(60), 1), "c": (at(5), None, at(5), 1), "d": (at(30), 0.5, None, 0)}
