"""Forecasts of placement returns from what was known at issue.

A deal's return is known once it unlocks. So for the deals issued in a year, a ridge regression is fitted on deals that
unlocked before that year. Deals are reduced to moment matrices by the year in which they unlock, and running sums of
these over the years give every model: no year reads the deals again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import config
from dealscope.operators import lasso as L
from dealscope.plans import attribution as A
from dealscope.plans.mart import cohort, load_mart
from dealscope.plans.reports import distinct_values

LEAST_DEALS = 10
PENALTY = 0.05


@dataclass
class Ridge:
    """A fitted model on the features' own scale."""

    mean: float
    intercept: float
    weights: np.ndarray


def fit_ridge(m: L.Moments, penalty: float) -> Ridge:
    """Minimize (1/2n)·|y - b - Zw|² + penalty·|w|², where Z are the z-scored features.

    Features that are equal in all rows get no weight.
    """
    g, c, _, means, mean = L.quadratic(m, intercept=True)
    squares = np.diag(m.xtx) / m.n
    # A variance this small against the squares is rounding error of the sums.
    varies = np.diag(g) > 1e-12 * squares
    scale = np.sqrt(np.diag(g)[varies])
    z = g[np.ix_(varies, varies)] / np.outer(scale, scale)
    weights = np.zeros(len(c))
    weights[varies] = np.linalg.solve(z + 2 * penalty * np.eye(len(scale)), c[varies] / scale) / scale
    return Ridge(mean, mean - means @ weights, weights)


def models_by_year(moments: DataFrame, p: int, years: list[int], penalty: float, least_deals: int) -> DataFrame:
    """One model for each of ``years`` before which enough deals unlocked: ``year``, ``n_train``, ``baseline``, ``intercept``, ``w``.

    ``moments`` are those of ``attribution.fold_moments``, with the unlock year as the fold.
    """
    schema = "year int, n_train long, baseline double, intercept double, w array<double>"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        by_year = pdf.pivot(index="fold", columns="pos", values="value").sort_index()
        sums = by_year.to_numpy(dtype=float).cumsum(axis=0)
        out = []
        for year in years:
            known = int(np.searchsorted(by_year.index.to_numpy(), year))
            if known and sums[known - 1][0] >= least_deals:
                m = L.unflatten(sums[known - 1], p)
                model = fit_ridge(m, penalty)
                out.append((year, round(m.n), model.mean, model.intercept, model.weights.tolist()))
        return pd.DataFrame(out, columns=["year", "n_train", "baseline", "intercept", "w"])

    return moments.groupBy("grp").applyInPandas(fit, schema)


def forecast_deals(deals: DataFrame, penalty: float = PENALTY, least_deals: int = LEAST_DEALS) -> DataFrame:
    """Forecast the return of each deal with the model of its issue year; deals of years without a model are left out."""
    deals = A.with_return_features(deals, benchmarks=())
    names, columns = A.feature_columns(A.category_levels(deals), benchmarks=())
    rows = deals.select("*", F.array(*columns).alias("x"))
    known = rows.where(F.col("nav").isNotNull()).select(
        F.lit(A.POOLED).alias("grp"), F.year("unlock_date").alias("fold"), "x", F.col("target").alias("y")
    )
    moments = A.fold_moments(known, len(names))
    models = models_by_year(moments, len(names), distinct_values(deals, "year"), penalty, least_deals)
    product = F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    return rows.join(models, "year").select(
        *A.KEYS, "status", "n_train", (F.col("intercept") + product).alias("forecast"), "baseline",
        F.when(F.col("status") != config.LOCKED, F.col("target")).alias("actual"),
    )


def walk_forward_return_forecast(
    spark: SparkSession, base_dir: str, term: int = config.DEFAULT_TERM, pay_method: str = config.DEFAULT_PAY_METHOD, as_of: dt.date = config.AS_OF
) -> DataFrame:
    """Each deal's return as forecast from deals that had unlocked before its issue year, beside the actual one."""
    return forecast_deals(cohort(load_mart(spark, base_dir, as_of), term, pay_method))
