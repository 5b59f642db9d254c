"""k-anonymous cohort jobs over user embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import vectors as FV
from storepulse.functions.ranking import top_k
from storepulse.operators import cohorts as OC
from storepulse.operators import vectors as OV
from storepulse.plans.common import DEFAULT_DAY, actions, catalog_items, clicks
from storepulse.sources import sinks
from storepulse.sources.tables import as_date, read_table

DIM = 32


def cohort_users(spark: SparkSession, root: str, version: str = "v1") -> DataFrame:
    """Each user's newest vector of the version (ties: larger vector), kept when DIM long."""
    uv = read_table(spark, root, "user_vectors").where(F.col("version") == version)
    latest = OV.latest_per_key(uv.select("user", "ts", "vector"), "user", ["ts"])
    return latest.where(FV.usable("vector", DIM)).select("user", "vector")


def simhash_cohorts(spark: SparkSession, root: str, k: int = 5, version: str = "v1", bits: int = 18,
                    seed: int = 1, planes=None, target: str | None = None, day=DEFAULT_DAY) -> DataFrame:
    """Cohorts from the full sign pattern against seeded hyperplanes; small cohorts pooled."""
    planes = OC.gaussian_planes(bits, DIM, seed) if planes is None else planes
    out = OC.simhash_cohorts(cohort_users(spark, root, version), k, planes, DIM)
    if target:
        sinks.write_partition(out, target, {"dt": as_date(day), "method": "simhash"})
    return out


def prefix_cohorts(spark: SparkSession, root: str, k: int = 5, version: str = "v1", bits: int = 20,
                   seed: int = 10, planes=None, target: str | None = None, day=DEFAULT_DAY) -> DataFrame:
    """Cohorts by descending the signature trie, splitting only when both children keep at
    least k users; small cohorts pooled."""
    planes = OC.gaussian_planes(bits, DIM, seed) if planes is None else planes
    out = OC.prefix_cohorts(cohort_users(spark, root, version), k, planes, DIM)
    if target:
        sinks.write_partition(out, target, {"dt": as_date(day), "method": "prefix"})
    return out


def cohort_quality(spark: SparkSession, root: str, k: int = 5, version: str = "v1") -> DataFrame:
    """Per method, users, cohorts, pool size, mean cosine and mean L2 distance to the centre."""
    users = cohort_users(spark, root, version)
    rows = []
    for name, fn in (("simhash", simhash_cohorts), ("prefix", prefix_cohorts)):
        c = fn(spark, root, k, version).join(users, "user")
        rows.append(OC.cohort_quality(c).select(F.lit(name).alias("method"), "*"))
    return rows[0].unionByName(rows[1])


def cosine_planes(bits: int = 20, dim: int = DIM) -> np.ndarray:
    """Fixed hyperplanes that any system can compute again: cos(n^2) for the n-th component."""
    return np.cos(np.arange(bits * dim, dtype=np.float64) ** 2).reshape(bits, dim)


def cohort_interests(spark: SparkSession, root: str, day=DEFAULT_DAY, k: int = 50, planes=None, top: int = 5) -> DataFrame:
    """The categories that most members of each cohort clicked in. A pool of under k users is left out,
    so nothing is released about fewer than k people."""
    cohorts = (prefix_cohorts(spark, root, k, planes=cosine_planes() if planes is None else planes)
               .where(F.col("cohort_size") >= k).select("user", "cohort", F.col("cohort_size").alias("members")))
    clicked = clicks(actions(spark, root)).where(F.col("dt") <= F.lit(as_date(day))).select("user", "item").distinct()
    seen = clicked.join(catalog_items(spark, root, day).select("item", "cat2"), "item").select("user", "cat2").distinct()
    counts = cohorts.join(seen, "user").groupBy("cohort", "members", "cat2").agg(F.count(F.lit(1)).alias("clickers"))
    return top_k(counts, "cohort", [F.desc("clickers"), F.col("cat2")], top).select(
        "cohort", "rank", "members", "cat2", "clickers", (F.col("clickers") / F.col("members")).alias("share"))
