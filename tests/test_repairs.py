"""Late and repeated events in a day-partitioned log."""

import datetime as dt
import glob
import os

from storepulse.plans import repairs
from storepulse.sources.repairs import repair_days

D = [dt.date(2026, 11, d) for d in range(1, 6)]
SCHEMA = "dt date, ts timestamp_ntz, user string, attributes map<string,string>"


def _event(stored, happened, user, **attributes):
    return D[stored], dt.datetime.combine(D[happened], dt.time(23, 59, 59, 999999)), user, attributes or None


def _log(spark, path):
    return sorted(((r.dt, r.ts, r.user, sorted((r.attributes or {}).items())) for r in spark.read.schema(SCHEMA).parquet(path).collect()), key=str)


def test_only_changed_days_are_replaced(spark, tmp_root):
    rows = [_event(0, 0, "a", x="1", y="2"), _event(1, 1, "b"), _event(1, 1, None), _event(2, 1, "late"), _event(2, 1, "b"),
            _event(3, 3, "c"), _event(3, 3, "c"), _event(3, 3, "C"), _event(4, 0, "a", y="2", x="1")]
    path = f"{tmp_root}/log"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.partitionBy("dt").parquet(path)
    files = lambda day: set(glob.glob(f"{path}/dt={day}/*.parquet"))
    first_day = files(D[0])
    # the first day holds its only event already, so the copy that came later doesn't change it
    assert [r.dt for r in repair_days(spark, path).collect()] == D[1:]
    want = [_event(0, 0, "a", x="1", y="2"), _event(1, 1, "b"), _event(1, 1, None), _event(1, 1, "late"), _event(3, 3, "c"), _event(3, 3, "C")]
    want = sorted(((d, ts, user, sorted((a or {}).items())) for d, ts, user, a in want), key=str)
    assert _log(spark, path) == want and files(D[0]) == first_day
    assert repair_days(spark, path).count() == 0 and _log(spark, path) == want
    # repairs after each delivery give what one repair at the end gives
    spark.createDataFrame([_event(4, 2, "later"), _event(4, 4, "d"), _event(0, 1, "b")], SCHEMA).write.mode("append").partitionBy("dt").parquet(path)
    assert [r.dt for r in repair_days(spark, path).collect()] == [D[0], D[2], D[4]]  # of these, D[4] keeps its own event
    assert len(_log(spark, path)) == len(want) + 2


def test_the_behaviour_log_keeps_every_event_once(spark, sf0001):
    got = repairs.behaviour_log_repair(spark, sf0001)
    key = lambda r: str((r.ts, r.request, r.user, r.store, r.item, r.product, r.event_type, r.page, sorted((r.attributes or {}).items())))
    rows = got.collect()
    assert all(r.dt == r.ts.date() for r in rows)
    assert sorted(map(key, rows)) == sorted({key(r) for r in spark.read.parquet(os.path.join(sf0001, "user_actions.parquet")).collect()})
