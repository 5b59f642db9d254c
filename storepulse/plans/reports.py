"""Reports for people who run the platform: experiments, search demand and ad floors."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ranking import event_is, non_empty
from storepulse.operators import traffic as T
from storepulse.plans.common import DEFAULT_DAY, actions, catalog_day, clicks
from storepulse.plans.geo import search_term
from storepulse.plans.traffic import priced_ads
from storepulse.sources.tables import as_date, read_table


def experiment_click_report(spark: SparkSession, root: str, begin="2026-11-01", end=DEFAULT_DAY) -> DataFrame:
    """Per experiment, how often its requests lead to a click compared with all other requests, with
    the lift and the z score of the difference. Only requests with a view or click count."""
    outcome = (actions(spark, root).where(event_is("event_type", "view") | event_is("event_type", "click"))
               .groupBy("request").agg(F.max(event_is("event_type", "click").cast("long")).alias("clicked")))
    logged = (read_table(spark, root, "request_log")
              .where(F.col("dt").between(F.lit(as_date(begin)), F.lit(as_date(end))))
              .select("request", "experiments").distinct().join(outcome, "request"))
    total = logged.agg(F.count(F.lit(1))).scalar()
    total_clicked = logged.agg(F.sum("clicked")).scalar()
    ids = F.array_distinct(F.filter(F.transform(F.split("experiments", ","), lambda x: F.trim(x)), lambda x: x != ""))
    per = (logged.select("clicked", F.explode(ids).alias("experiment")).groupBy("experiment")
           .agg(F.count(F.lit(1)).alias("requests"), F.sum("clicked").alias("clicked"))
           .withColumns({"other_requests": total - F.col("requests"), "other_clicked": total_clicked - F.col("clicked"),
                         "p": total_clicked / total})
           .withColumns({"rate": F.col("clicked") / F.col("requests"),
                         "other_rate": F.try_divide("other_clicked", "other_requests")}))
    spread = F.sqrt(F.col("p") * (1 - F.col("p"))
                    * (1 / F.col("requests") + F.try_divide(F.lit(1.0), F.col("other_requests"))))
    return per.select("experiment", "requests", "clicked", "rate", "other_requests", "other_clicked", "other_rate",
                      (F.try_divide("rate", "other_rate") - 1).alias("lift"),
                      F.try_divide(F.col("rate") - F.col("other_rate"), spread).alias("z"))


def _squeezed(text: Column) -> Column:
    """Lower case without white space, so that differently spaced terms are one."""
    return F.regexp_replace(F.lower(text), r"\s+", "")


def search_success_by_term(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Per search term, how many searches are followed by the user's click on a fitting item on the
    same day, and how many on-sale items fit.

    An item fits if a title of it contains the term. Titles are cut into all pieces that have the
    length of some term, which turns the test into an equi-join."""
    searches = (actions(spark, root).where(event_is("event_type", "search") & non_empty("user"))
                .select("user", "ts", _squeezed(search_term()).alias("term")).where(non_empty("term")).distinct())
    terms = searches.select("term").distinct()
    catalog = catalog_day(spark, root, day)
    titles = catalog.select("item", _squeezed(F.col("item_name")).alias("title")).distinct()
    lengths = terms.agg(F.collect_set(F.length("term"))).scalar()
    pieces = F.transform(F.sequence(F.lit(1), F.length("title") - F.col("n") + 1), lambda at: F.col("title").substr(at, F.col("n")))
    fits = (titles.select("item", "title", F.explode(lengths).alias("n")).where(F.col("n") <= F.length("title"))
            .select("item", F.explode(F.array_distinct(pieces)).alias("term"))
            .join(terms, "term", "left_semi").distinct())
    on_sale = catalog.where("on_sale").select("item").distinct()
    supply = fits.join(on_sale, "item", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("items"))
    latest = (clicks(actions(spark, root)).where(non_empty("user") & F.col("item").isNotNull())
              .groupBy("user", F.to_date("ts").alias("day"), "item").agg(F.max("ts").alias("last")))
    found = (searches.withColumn("day", F.to_date("ts")).join(latest, ["user", "day"]).where("last >= ts")
             .join(fits, ["term", "item"], "left_semi").groupBy("user", "ts", "term").agg(F.lit(1).alias("hit")))
    per = searches.join(found, ["user", "ts", "term"], "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user").alias("users"), F.count("hit").alias("successes"))
    return per.join(supply, "term", "left").select(
        "term", "searches", "users", "successes", (F.col("successes") / F.col("searches")).alias("rate"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"))


def ctr_floor_backtest(spark: SparkSession, root: str, day="2026-11-29", target: float = 100.0) -> DataFrame:
    """The next day's traffic of every store and slot with and without the ads that the day's floors
    would have held back. Groups without a floor keep all rows."""
    d = as_date(day)
    floors = T.ctr_floors(priced_ads(spark, root, d), target)
    rows = priced_ads(spark, root, d + _dt.timedelta(days=1)).join(floors, ["store", "slot"], "left")
    kept = F.col("floor").isNull() | (F.col("pctr") >= F.col("floor"))
    view, money = (F.col("act") == 3).cast("long"), F.col("charge").cast(T.MONEY)
    totals = rows.groupBy("store", "slot").agg(
        F.first("floor").alias("floor"), F.sum(view).alias("views"), F.sum(money).cast("double").alias("charge"),
        F.sum(F.when(kept, view).otherwise(0)).alias("kept_views"),
        F.sum(F.when(kept, money).otherwise(0)).cast("double").alias("kept_charge"))
    cost = lambda charge, views: F.try_divide(1000 * F.col(charge), F.col(views))  # charge per thousand views
    return totals.select("store", "slot", "floor", "views", "charge", cost("charge", "views").alias("cost"),
                         "kept_views", "kept_charge", cost("kept_charge", "kept_views").alias("kept_cost"))
