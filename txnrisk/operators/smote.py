"""SMOTE over Spark: exact k nearest minority neighbours and seeded interpolation.

Neighbour search is exact and blocked. Minority rows are hashed into blocks of
at most ``block_rows``; every pair of blocks meets in one task, which computes
the distance matrix with NumPy and emits only each row's k best candidates from
the other block. A final reduction keeps each row's overall k nearest. No task
holds more than two blocks and no all-pairs table is materialised; the cost is
the inherent O(F^2) distance computations, spread over (B^2)/2 tasks.

Synthetic rows are x + u * (z - x) with x a minority row (round-robin over a
seeded order), z one of x's k nearest other minority rows and u uniform in
[0, 1), all chosen by seeded hashes, so the result does not depend on layout.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.common import join_large
from txnrisk.operators.sampling import seeded_rank, uniform

NEIGHBOUR_SCHEMA = "id long, nbr long, dist double"


def _pair_top_k(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out_ids, out_nbr, out_d = [], [], []
        lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
        left = pdf[pdf["_block"] == lo]
        right = pdf[pdf["_block"] == hi] if hi != lo else left
        a = np.vstack(left["vec"].to_numpy()) if len(left) else np.zeros((0, 0))
        b = np.vstack(right["vec"].to_numpy()) if len(right) else np.zeros((0, 0))
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({"id": [], "nbr": [], "dist": []})
        ida = left["id"].to_numpy()
        idb = right["id"].to_numpy()
        d2 = (np.sum(a * a, axis=1)[:, None] + np.sum(b * b, axis=1)[None, :] - 2.0 * a @ b.T)
        d2 = np.maximum(d2, 0.0)
        if hi == lo:
            np.fill_diagonal(d2, np.inf)
        sides = [(ida, idb, d2)] if hi == lo else [(ida, idb, d2), (idb, ida, d2.T)]
        for own, other, m in sides:
            kk = min(k, m.shape[1] - (1 if hi == lo else 0))
            if kk <= 0:
                continue
            idx = np.argpartition(m, kk - 1, axis=1)[:, :kk] if kk < m.shape[1] else \
                np.tile(np.arange(m.shape[1]), (m.shape[0], 1))
            for row in range(m.shape[0]):
                for j in idx[row]:
                    if np.isfinite(m[row, j]):
                        out_ids.append(own[row])
                        out_nbr.append(other[j])
                        out_d.append(float(math.sqrt(m[row, j])))
        return pd.DataFrame({"id": np.asarray(out_ids, dtype="int64"),
                             "nbr": np.asarray(out_nbr, dtype="int64"),
                             "dist": np.asarray(out_d, dtype="float64")})
    return run


def nearest_neighbours(rows: DataFrame, id_col: str, vec_col: str, k: int = 5,
                       block_rows: int = 2048) -> DataFrame:
    """Exact k nearest other rows by Euclidean distance: (id, nbr, dist, rank 0..k-1)."""
    n = rows.count()
    blocks = max(1, math.ceil(n / block_rows))
    base = rows.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("_block"))
    paired = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_j")) \
        .select("id", "vec", "_block", F.least("_block", "_j").alias("_lo"),
                F.greatest("_block", "_j").alias("_hi"))
    cands = paired.groupBy("_lo", "_hi").applyInPandas(_pair_top_k(k), NEIGHBOUR_SCHEMA)
    best = Window.partitionBy("id").orderBy("dist", "nbr")
    return cands.withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < k)


def smote(df: DataFrame, *, id_col: str, label: str, vec_col: str, ratio: float = 1.0,
          k: int = 5, seed: int = 42, minority: int = 1, majority: int = 0) -> DataFrame:
    """Input rows (is_synthetic false) plus max(0, floor(ratio * majority) - minority)
    synthetic minority rows with a null id."""
    counts = df.groupBy(label).count().collect()
    by_label = {r[label]: r["count"] for r in counts}
    n_major = by_label.get(majority, 0)
    n_minor = by_label.get(minority, 0)
    needed = max(0, math.floor(ratio * n_major) - n_minor)
    original = df.withColumn("is_synthetic", F.lit(False))
    if needed == 0 or n_minor == 0:
        return original
    minor = df.where(F.col(label) == minority).select(F.col(id_col).alias("_id"),
                                                      F.col(vec_col).alias("_x"))
    nbrs = nearest_neighbours(minor, "_id", "_x", k)
    n_nbrs = nbrs.groupBy("id").agg(F.count(F.lit(1)).alias("_nk"))
    ranked = seeded_rank(minor, [], "_id", seed)
    per_row = needed // n_minor
    extra = needed % n_minor
    share = F.lit(per_row) + F.when(F.col("_rank") < extra, 1).otherwise(0)
    parents = ranked.where(share > 0).select(
        "_id", "_x", F.col("_rank"),
        F.explode(F.sequence(F.lit(0), share - 1)).alias("_j"))
    parents = parents.withColumn("_s", F.col("_j") * n_minor + F.col("_rank"))
    parents = join_large(parents, n_nbrs, parents["_id"] == n_nbrs["id"], "left").drop("id")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("_s")), F.coalesce(F.col("_nk"), F.lit(1)))
    parents = parents.withColumn("_pick", pick.cast("int"))
    chosen = join_large(parents, nbrs.select(F.col("id").alias("_pid"), "nbr", "rank"),
                        (parents["_id"] == F.col("_pid")) & (parents["_pick"] == F.col("rank")), "left")
    zvec = minor.select(F.col("_id").alias("_zid"), F.col("_x").alias("_z"))
    with_z = join_large(chosen, zvec, chosen["nbr"] == zvec["_zid"], "left")
    u = uniform(seed + 1, F.col("_s"))
    z = F.coalesce(F.col("_z"), F.col("_x"))
    synth = with_z.select(
        F.lit(None).cast(df.schema[id_col].dataType).alias(id_col),
        F.lit(minority).cast(df.schema[label].dataType).alias(label),
        F.zip_with(F.col("_x"), z, lambda a, b: a + u * (b - a)).alias(vec_col),
        F.lit(True).alias("is_synthetic"))
    return original.select(id_col, label, vec_col, "is_synthetic").unionByName(synth)


def smote_then_undersample(df: DataFrame, *, id_col: str, label: str, vec_col: str,
                           k: int = 5, seed: int = 42, minority: int = 1,
                           majority: int = 0) -> DataFrame:
    """Synthetic minority rows up to half the majority, then majority rows down to one to one."""
    over = smote(df, id_col=id_col, label=label, vec_col=vec_col, ratio=0.5, k=k, seed=seed,
                 minority=minority, majority=majority)
    # How many minority rows there will be follows from the counts, without computing them.
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n_minor = counts.get(minority, 0) and max(counts[minority], math.floor(0.5 * counts.get(majority, 0)))
    kept = seeded_rank(df.where(F.col(label) == majority), [], id_col, seed).where(F.col("_rank") < n_minor) \
        .drop("_rank", "_rank_n").withColumn("is_synthetic", F.lit(False))
    return over.where(F.col(label) == minority).unionByName(kept)
