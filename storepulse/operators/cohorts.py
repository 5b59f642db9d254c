"""k-anonymous user cohorts from random-hyperplane signatures."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import vectors as V
from storepulse.operators.vectors import group_centroids

POOL = "-1"
POOL_PARTS = 64


def gaussian_planes(bits: int, dim: int, seed: int) -> np.ndarray:
    """``bits`` x ``dim`` standard normal hyperplanes from a seeded generator."""
    return np.random.default_rng(seed).standard_normal((bits, dim))


def hyperplane_signature(df: DataFrame, planes, vector: str = "vector", out: str = "signature") -> DataFrame:
    """One character per plane: '1' when the double dot product is strictly positive.

    The planes are literals in the plan, so the signature is a pure per-row expression with no
    Python worker and no shuffle.
    """
    planes = np.asarray(planes, dtype=np.float64)
    bits = []
    for p in planes:
        lit = F.array(*[F.lit(float(x)) for x in p])
        bits.append(F.when(V.dot(F.col(vector), lit) > 0, F.lit("1")).otherwise(F.lit("0")))
    return df.withColumn(out, F.concat(*bits))


def suppress_small_groups(df: DataFrame, label: str, k: int, out: str = "cohort") -> DataFrame:
    """Labels with fewer than k members become the pool label '-1' (the pool may be small)."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    j = df.join(sizes, label)
    return j.withColumn(out, F.when(F.col("_n") < k, F.lit(POOL)).otherwise(F.col(label))).drop("_n")


def attach_centres(df: DataFrame, cohort: str = "cohort", vector: str = "vector", dim: int = 32) -> DataFrame:
    """Cohort size and element-wise mean joined back to every member. Most users may be in the pool,
    so its members are spread over ``POOL_PARTS`` keys and its one centre is repeated under each."""
    cents = group_centroids(df, cohort, vector, dim).select(
        cohort, F.col("members").alias("cohort_size"), F.col("vector_mean").alias("centre"))
    pooled = F.col(cohort) == POOL
    parts = F.when(pooled, F.sequence(F.lit(0), F.lit(POOL_PARTS - 1))).otherwise(F.array(F.lit(0)))
    own = F.when(pooled, F.pmod(F.xxhash64(vector), F.lit(POOL_PARTS)).cast("int")).otherwise(F.lit(0))
    return df.withColumn("_part", own).join(cents.withColumn("_part", F.explode(parts)), [cohort, "_part"]).drop("_part")


def simhash_cohorts(users: DataFrame, k: int, planes, dim: int = 32) -> DataFrame:
    """Cohort = the full signature; cohorts under k users pooled; members get cohort means."""
    sig = hyperplane_signature(users, planes)
    lab = suppress_small_groups(sig, "signature", k)
    return attach_centres(lab, dim=dim).select("user", "signature", "cohort", "cohort_size", "centre")


def prefix_cohort_labels(signatures: DataFrame, k: int, bits: int) -> DataFrame:
    """Per signature, the trie cohort: the shortest prefix p (length 0..bits-1) whose two
    children both have users and one has fewer than k; else the full signature.

    Works on signature counts, so the work is bounded by distinct signatures x bits, without
    collecting the trie anywhere.
    """
    counts = signatures.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    lengths = F.explode(F.sequence(F.lit(0), F.lit(bits)))
    prefixes = (counts.select("n", F.col("signature"), lengths.alias("len"))
                .select(F.expr("substring(signature, 1, len)").alias("prefix"), "n")
                .groupBy("prefix").agg(F.sum("n").alias("pn")))
    steps = counts.select("signature", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("len"))
    steps = steps.withColumn("p", F.expr("substring(signature, 1, len)"))
    c0 = prefixes.select(F.col("prefix").alias("c0p"), F.col("pn").alias("n0"))
    c1 = prefixes.select(F.col("prefix").alias("c1p"), F.col("pn").alias("n1"))
    j = (steps.join(c0, F.concat(F.col("p"), F.lit("0")) == F.col("c0p"), "left")
         .join(c1, F.concat(F.col("p"), F.lit("1")) == F.col("c1p"), "left"))
    stop = (F.col("n0") > 0) & (F.col("n1") > 0) & ((F.col("n0") < k) | (F.col("n1") < k))
    first = j.where(stop).groupBy("signature").agg(F.min("len").alias("cut"))
    return (counts.join(first, "signature", "left")
            .select("signature", F.when(F.col("cut").isNull(), F.col("signature"))
                    .otherwise(F.expr("substring(signature, 1, cut)")).alias("trie_cohort")))


def prefix_cohorts(users: DataFrame, k: int, planes, dim: int = 32) -> DataFrame:
    """Trie cohorts (split only when both children keep at least k users), pooled, with means."""
    planes = np.asarray(planes)
    sig = hyperplane_signature(users, planes)
    labels = prefix_cohort_labels(sig.select("signature"), k, planes.shape[0])
    lab = suppress_small_groups(sig.join(labels, "signature"), "trie_cohort", k)
    return attach_centres(lab, dim=dim).select("user", "signature", "cohort", "cohort_size", "centre")


def cohort_quality(df: DataFrame, vector: str = "vector", centre: str = "centre") -> DataFrame:
    """Users, cohorts, pool size, mean cosine (zero norms left out) and mean L2 to the centre."""
    cos = V.cosine(vector, centre)
    return df.agg(
        F.count(F.lit(1)).alias("users"),
        F.countDistinct("cohort").alias("cohorts"),
        F.sum(F.when(F.col("cohort") == POOL, 1).otherwise(0)).cast("long").alias("pool_size"),
        F.avg(cos).alias("mean_cosine"),
        F.avg(V.l2_distance(vector, centre)).alias("mean_l2"),
    )
