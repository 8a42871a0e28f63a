"""Distribution tails for test statistics.

Spark SQL has no error function, so the tails are vectorised pandas UDFs. They
are only ever applied to aggregated rows (one per feature or column), never to
raw rows, so the Python cost is negligible.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _chi2_sf(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution for a whole number of degrees."""
    if x is None or dof is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    k = int(round(dof))
    if k <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    half = x / 2.0
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half + math.log(total)) if total > 0 else 0.0)
    # Odd degrees: 2 * normal tail at sqrt(x) plus a finite series.
    total = 2.0 * _normal_sf(math.sqrt(x))
    if k > 1:
        term = math.sqrt(2.0 * x / math.pi) * math.exp(-half)
        acc = term
        for i in range(1, (k - 1) // 2):
            term *= x / (2 * i + 1)
            acc += term
        total += acc
    return min(1.0, total)


def _kolmogorov_sf(lam: float) -> float:
    """Limiting Kolmogorov tail P(K > lam) = 2 sum (-1)^(k-1) exp(-2 k^2 lam^2)."""
    if lam is None or (isinstance(lam, float) and math.isnan(lam)):
        return float("nan")
    if lam <= 0:
        return 1.0
    if lam < 0.2:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        term = math.exp(-2.0 * k * k * lam * lam)
        total += term if k % 2 == 1 else -term
        if term < 1e-300:
            break
    return float(min(1.0, max(0.0, 2.0 * total)))


@F.pandas_udf(T.DoubleType())
def _normal_sf_udf(z: pd.Series) -> pd.Series:
    return pd.Series([_normal_sf(v) if v is not None and not np.isnan(v) else np.nan
                      for v in z.astype("float64")])


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([_chi2_sf(a, b) for a, b in zip(x.astype("float64"), dof.astype("float64"))])


@F.pandas_udf(T.DoubleType())
def _kolmogorov_sf_udf(lam: pd.Series) -> pd.Series:
    return pd.Series([_kolmogorov_sf(v) for v in lam.astype("float64")])


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return _normal_sf_udf(z.cast("double"))


def chi2_sf(x: Column, dof: Column) -> Column:
    """P(X > x) for a chi-square X with ``dof`` degrees of freedom."""
    return _chi2_sf_udf(x.cast("double"), dof.cast("double"))


def kolmogorov_sf(lam: Column) -> Column:
    return _kolmogorov_sf_udf(lam.cast("double"))
