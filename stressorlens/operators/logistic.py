"""Per-group logistic regression of poor condition on stressor level.

Spark ML fits one model per call; the assessment needs one small model per
(target, analyte).  The fit runs as a grouped pandas UDF, but first Spark
pre-aggregates each group to distinct (value, outcome) pairs with their
counts.  The likelihood only depends on those counts, so a group with
many comparator rows arrives at Python as a handful of weighted points, and
the heavy lifting (fan-out, grouping, counting) stays in the JVM.

The fit maximises the unpenalised likelihood by Newton steps, halved as long as
they don't lower the deviance.  It ends when a step brings nothing more, which it
does for every group: groups without a finite optimum never reach it.  Those are
groups of one outcome, and groups whose outcomes are separated by the stressor
level.  They get a p-value of 1 and no covariance.  A constant stressor level
leaves the slope and its statistics NULL.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The grouped fit runs in Python workers.  Pickling this module's functions by
# value lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_SCHEMA = ("test_site string, analytename string, b0 double, b1 double, "
                "v00 double, v01 double, v11 double, p_value double, converged boolean")

# The linear predictor of an outcome that is certain.
_CERTAIN = 30.0


def _finite(v) -> float | None:
    v = float(v)
    return v if math.isfinite(v) else None


def _deviance(y: np.ndarray, w: np.ndarray, eta: np.ndarray) -> float:
    return float(2.0 * np.sum(w * np.logaddexp(0.0, np.where(y > 0.5, -eta, eta))))


def _newton(z: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, float, float, float, float]:
    """Intercept and slope at the optimum, and the inverse information (v00, v01, v11) there."""
    share = float(np.sum(w * y) / w.sum())
    b0, b1 = math.log(share / (1.0 - share)), 0.0
    deviance = _deviance(y, w, b0 + b1 * z)
    while True:
        mu = np.exp(-np.logaddexp(0.0, -(b0 + b1 * z)))
        weight = w * mu * (1.0 - mu)
        total = weight.sum()
        centre = np.sum(weight * z) / total
        spread = np.sum(weight * (z - centre) ** 2)
        step1 = np.sum(w * (y - mu) * (z - centre)) / spread
        step0 = np.sum(w * (y - mu)) / total - step1 * centre
        size, whole = 1.0, _deviance(y, w, b0 + step0 + (b1 + step1) * z)
        new = whole
        while new >= deviance and size > 1e-12:
            size /= 2.0
            new = _deviance(y, w, b0 + size * step0 + (b1 + size * step1) * z)
        if not new < deviance:
            if whole <= deviance * (1.0 + 1e-13):
                # At the optimum the deviance is flat, and the last step still sharpens the coefficients.
                b0, b1 = b0 + step0, b1 + step1
            return b0, b1, 1.0 / total + centre ** 2 / spread, -centre / spread, 1.0 / spread
        b0, b1, deviance = b0 + size * step0, b1 + size * step1, new


def fit_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> dict:
    """Weighted two-parameter logistic fit; returns coefficients and covariance.

    Points whose ``x`` is not finite are left out.
    """
    out = dict(b0=None, b1=None, v00=None, v01=None, v11=None, p_value=None, converged=False)
    keep = (w > 0) & np.isfinite(x)
    x, y, w = x[keep].astype(float), y[keep].astype(float), w[keep].astype(float)
    if len(x) == 0:
        return out
    total, poor, good = w.sum(), x[y > 0.5], x[y <= 0.5]
    share = float(np.sum(w * y) / total)
    certain = math.copysign(_CERTAIN, share - 0.5)
    if x.min() == x.max():
        # Constant predictor: only the intercept is identified.
        if len(poor) and len(good):
            out.update(b0=math.log(share / (1.0 - share)), v00=1.0 / (total * share * (1.0 - share)), converged=True)
        else:
            out.update(b0=certain)
        return out
    if not len(poor) or not len(good):
        return out | dict(b0=certain, b1=0.0, p_value=1.0)
    rising, falling = good.max() <= poor.min(), poor.max() <= good.min()
    if rising or falling:
        # A steep curve through the middle between both outcomes.
        low, high = (good.max(), poor.min()) if rising else (poor.max(), good.min())
        slope = 2.0 * _CERTAIN / max(high - low, 1e-9 * (x.max() - x.min())) * (1.0 if rising else -1.0)
        return out | dict(b0=_finite(-slope * (low / 2.0 + high / 2.0)), b1=_finite(slope), p_value=1.0)
    # Relative to the largest, squares of very high or low levels stay finite.
    unit = float(np.abs(x).max())
    b0, b1, v00, v01, v11 = _newton(x / unit, y, w)
    return dict(b0=_finite(b0), b1=_finite(b1 / unit), v00=_finite(v00), v01=_finite(v01 / unit), v11=_finite(v11 / unit / unit),
                p_value=math.erfc(abs(b1) / math.sqrt(2.0 * v11)), converged=True)


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    # Rows reach a group in no fixed order; sorting makes the floating-point sums, and so the fit, independent of it.
    pdf = pdf.sort_values(["x", "y"], kind="mergesort")
    res = fit_logistic(pdf["x"].to_numpy(), pdf["y"].to_numpy(), pdf["w"].to_numpy())
    return pd.DataFrame([{
        "test_site": pdf["test_site"].iloc[0],
        "analytename": pdf["analytename"].iloc[0],
        **res,
    }])


def fit_models(points: DataFrame) -> DataFrame:
    """Fits one model per (test_site, analytename).

    ``points`` holds (test_site, analytename, x, y, w): distinct stressor
    value ``x``, outcome ``y`` (1 = poor condition) and its count ``w``.
    """
    return (points.groupBy("test_site", "analytename")
            .applyInPandas(_fit_group, MODEL_SCHEMA))


def logit_threshold(q: float) -> Column:
    """Stressor level at which the model gives probability ``q``."""
    return F.try_divide(F.lit(math.log(q / (1.0 - q))) - F.col("b0"), F.col("b1"))


def _without_slope(term: Column, x: Column) -> Column:
    """``term``, or 0 for any level ``x`` where comparator values are constant, which leaves no slope."""
    return F.when(F.col("b1").isNotNull(), term).when(x.isNotNull(), F.lit(0.0))


def predicted_probability(x: Column) -> Column:
    """1 / (1 + exp(-(b0 + b1 x))); without a slope, the share of poor events."""
    eta = F.col("b0") + _without_slope(F.col("b1") * x, x)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def eta_standard_error(x: Column) -> Column:
    """sqrt(v00 + 2 x v01 + x^2 v11) of the linear predictor; without a slope, sqrt(v00)."""
    v = F.col("v00") + _without_slope(F.lit(2.0) * x * F.col("v01") + x * x * F.col("v11"), x)
    return F.sqrt(F.when(v >= 0, v))
