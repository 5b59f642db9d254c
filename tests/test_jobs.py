"""Jobs on the normal and the small odd cases that their definitions single out."""

import os

from pyspark.sql import functions as F
from storepulse.plans import catalog, channels, cohorts, dumps, reports, retrieval, text, traffic
from storepulse.sources.tables import read_table


def test_one_vector_document_per_item(spark, sf001):
    docs = retrieval.item_vector_documents(spark, sf001)
    assert docs.count() == docs.select("pKey").distinct().count() > 0


def test_unreadable_results_count_as_unmatched(spark, sf001):
    day = retrieval.as_date("2026-11-30")
    exposed = channels._exposures(spark, sf001, day)
    logged = read_table(spark, sf001, "request_log").select("request")
    want = exposed.join(logged, "request", "left_semi").select("request").distinct().count()
    got = channels.retrieval_channel_coverage(spark, sf001).where("level = 'request'").agg(F.sum("n")).first()[0]
    assert got == want


def test_all_dump_lines_are_loaded_and_split(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "embedding_dumps.parquet")).where("trim(line) != ''")
    loaded = dumps.embedding_text_load(spark, sf001)
    assert loaded.count() == lines.where("dump = 'plain'").count()
    assert loaded.where("vector is not null and size(vector) != 32").count() == 0
    assert dumps.embedding_dump_split_by_day(spark, sf001).count() == lines.where("dump = 'dated'").count()


def test_packed_records_and_keywords(spark, sf001):
    def order(record):
        fields = record.split(",")
        return (-(10000 * float(fields[3]) - float(fields[4])) if len(fields) == 5 else float("inf"), record)

    given = {r.store: r.records for r in spark.read.parquet(os.path.join(sf001, "packed_records.parquet")).collect()}
    for r in dumps.packed_record_rerank(spark, sf001).collect():
        assert r.records == (None if given[r.store] is None else sorted(given[r.store], key=order)[:5])
    weights = [v for r in dumps.keyword_weight_pruning(spark, sf001).collect() for v in (r.words or {}).values()]
    assert weights and all(v > 0.9 for v in weights)


def test_titles_split_into_known_words(spark, sf001):
    rows = text.title_keywords(spark, sf001).collect()
    assert all("".join(r.words) == "".join(r.item_name.lower().split()) for r in rows if r.item_name.isascii())
    spans = text.entity_spans(spark, sf001)
    assert {r[0] for r in spans.select("entity").distinct().collect()} == {"PRODUCT", "BRAND", "QUANTITY"}


def test_history_extended_by_a_day_equals_one_built_from_all(spark, sf001):
    rows = read_table(spark, sf001, "shop_catalog")
    earlier = catalog.item_history(rows.where("dt < '2026-11-30'"))
    extended = catalog.catalog_history(spark, sf001, stored=earlier)
    assert sorted(map(str, extended.collect())) == sorted(map(str, catalog.catalog_history(spark, sf001).collect()))


def test_audit_sample_takes_what_each_store_has(spark, sf001):
    rows = catalog.catalog_audit_sample(spark, sf001, n=5).collect()
    taken = {}
    for r in rows:
        taken.setdefault((r.store, r.pool), set()).add(r.item)
    assert rows and all(len(items) == min(5, pool) for (_, pool), items in taken.items())
    assert set(rows) != set(catalog.catalog_audit_sample(spark, sf001, n=5, seed=8).collect())


def test_backtest_keeps_traffic_above_the_earlier_floor(spark, sf001):
    floors = {(r.store, r.slot): r.floor for r in traffic.ctr_floor_tuning(spark, sf001, "2026-11-29", 100.0).collect()}
    views = {}
    for r in traffic.priced_ads(spark, sf001, "2026-11-30").where("act = 3").collect():
        views.setdefault((r.store, r.slot), []).append(r.pctr)
    for r in reports.ctr_floor_backtest(spark, sf001).collect():
        floor, seen = floors.get((r.store, r.slot)), views.get((r.store, r.slot), [])
        assert r.floor == floor and r.views == len(seen)
        assert r.kept_views == sum(floor is None or x >= floor for x in seen)


def test_no_interest_of_a_small_cohort_is_released(spark, sf001):
    rows = cohorts.cohort_interests(spark, sf001, k=20).collect()
    assert rows and all(r.members >= 20 and 0 < r.clickers <= r.members and r["rank"] <= 5 for r in rows)
