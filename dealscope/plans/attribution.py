"""Return attribution: cross-validated L1-penalized regressions of a cohort's lock-up returns.

The target is a deal's return (nav - 1). Features are the discount return, the
lock-up growth of chosen benchmarks, and indicators of the deal's categories.
Nulls become 0 before fitting. A model is fitted per group (board by default)
or over the whole cohort.

Row-scale work stays in Spark: z-scores come from grouped aggregates, folds
from a skew-safe row numbering, and the rows of each (group, fold) are reduced
to moment matrices by a map-side partial sum and a shuffle aggregation. Only
those small matrices reach the per-group solver in ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope import config
from dealscope.functions import columns as C
from dealscope.operators import lasso as L
from dealscope.operators.numbering import number_rows
from dealscope.plans.mart import MART_CTE, cohort, load_mart
from dealscope.plans.shared import remember
from dealscope.session import ship_package

KEYS = ["code", "amount", "issue_date"]
ISSUE_ORDER = ["issue_date", "code", "amount"]
CATEGORY_FEATURES = ["purpose", "industry_vendor", "investor_class", "ownership", "size_bucket"]
DEFAULT_BENCHMARKS = ("csi300", "chinext")
POOLED = "all"

# Groups are category values such as boards; their statistics are broadcast below this count.
GROUP_BROADCAST_LIMIT = 10000


def with_return_features(deals: DataFrame, benchmarks=DEFAULT_BENCHMARKS) -> DataFrame:
    """Add target (nav - 1), discount_return (1 / ratio - 1) and bench_<index> (<index>_nav - 1)."""
    return deals.select(
        "*",
        (F.col("nav") - 1).alias("target"),
        C.discount_return("price_ratio").alias("discount_return"),
        *[(F.col(f"{b}_nav") - 1).alias(f"bench_{b}") for b in benchmarks],
    )


def numeric_features(benchmarks=DEFAULT_BENCHMARKS) -> list[str]:
    return ["discount_return", *[f"bench_{b}" for b in benchmarks]]


def category_levels(deals: DataFrame, columns=CATEGORY_FEATURES) -> dict[str, list[str]]:
    """Distinct non-null values of each category column: small domains, collected once."""
    pairs = deals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct().collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs:
        levels[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in levels.items()}


def indicator_features(levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(feature name, column, level) for every level, in column then level order."""
    return [(f"{c}_{lv}", c, lv) for c, lvs in levels.items() for lv in lvs]


def feature_columns(levels: dict[str, list[str]], benchmarks=DEFAULT_BENCHMARKS) -> tuple[list[str], list[Column]]:
    """Feature names and their expressions, NULLs becoming 0."""
    names, cols = [], []
    for f in numeric_features(benchmarks):
        names.append(f)
        cols.append(F.coalesce(F.col(f), F.lit(0.0)))
    for name, c, lv in indicator_features(levels):
        names.append(name)
        cols.append(F.col(c).eqNullSafe(F.lit(lv)).cast("double"))
    return names, cols


def _cohort_deals(spark, base_dir, term, pay_method, as_of) -> DataFrame:
    return with_return_features(cohort(load_mart(spark, base_dir, as_of), term, pay_method))


def return_features(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Regression input of one cohort: target, discount return and benchmark returns per deal."""
    d = _cohort_deals(spark, base_dir, term, pay_method, as_of)
    return d.select(*KEYS, "board", "target", *numeric_features())


def one_hot_features(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Indicators of one cohort's deal categories in long form: one row per deal and level."""
    d = _cohort_deals(spark, base_dir, term, pay_method, as_of)
    ind = indicator_features(category_levels(d))
    if not ind:
        return d.select(*KEYS, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(c).eqNullSafe(F.lit(lv)).cast("double").alias("value")) for n, c, lv in ind])
    return d.select(*KEYS, F.explode(pairs).alias("p")).select(*KEYS, "p.feature", "p.value")


# ---------------------------------------------------------------- design matrix


def design(deals: DataFrame, group_col: str | None, benchmarks=DEFAULT_BENCHMARKS) -> tuple[DataFrame, list[str]]:
    """Rows (keys, group, x array, y) with nulls as 0; returns the frame and the feature names."""
    names, cols = feature_columns(category_levels(deals), benchmarks)
    group = F.col(group_col) if group_col else F.lit(POOLED)
    d = deals.select(
        *KEYS, group.cast("string").alias("grp"),
        F.array(*cols).alias("x") if cols else F.array().cast("array<double>").alias("x"),
        F.coalesce(F.col("target"), F.lit(0.0)).alias("y"),
    )
    return d.where(F.col("grp").isNotNull()), names


def group_stats(d: DataFrame, p: int) -> DataFrame:
    """Per group: row count, and mean and population deviation of each feature and of y."""
    long = d.select("grp", F.posexplode(F.concat(F.col("x"), F.array(F.col("y")))).alias("j", "v"))
    per = long.groupBy("grp", "j").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
    stats = per.groupBy("grp").agg(F.array_sort(F.collect_list(F.struct("j", "m", "s"))).alias("st"))
    counts = d.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    return stats.join(counts, "grp").select(
        "grp", "n",
        F.transform("st", lambda e: e["m"]).alias("mean"),
        F.transform("st", lambda e: e["s"]).alias("std"),
    )


def _small_side(df: DataFrame) -> DataFrame:
    n = df.count()
    return F.broadcast(df) if n <= GROUP_BROADCAST_LIMIT else df


def standardized(d: DataFrame, p: int) -> DataFrame:
    """Rows with x and y z-scored within their group; 0 where the group's deviation is 0."""
    st = _small_side(group_stats(d, p))
    j = d.join(st, "grp")
    z = lambda v, i: F.when(F.col("std")[i] != 0, (v - F.col("mean")[i]) / F.col("std")[i]).otherwise(F.lit(0.0))
    return j.select(
        *KEYS, "grp", "n",
        F.transform("x", lambda v, i: z(v, i)).alias("x"),
        z(F.col("y"), F.lit(p)).alias("y"),
    )


def standardize_features(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, as_of=config.AS_OF):
    """Z-scores of each deal's features and target within its board, after nulls became 0, in long form."""
    d, names = design(_cohort_deals(spark, base_dir, term, pay_method, as_of), "board")
    s = standardized(d, len(names))
    pairs = F.arrays_zip(F.array(*[F.lit(n) for n in names + ["target"]]).alias("feature"), F.concat("x", F.array("y")).alias("value"))
    return s.select(*KEYS, F.col("grp").alias("board"), F.explode(pairs).alias("p")).select(
        *KEYS, "board", F.col("p.feature").alias("feature"), F.col("p.value").alias("value")
    )


def with_folds(d: DataFrame, k: int) -> DataFrame:
    """Contiguous folds in issue order within each group, the first n % k folds one row larger."""
    if "n" not in d.columns:
        counts = d.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
        d = d.join(_small_side(counts), "grp")
    numbered = number_rows(d, ISSUE_ORDER, partition=["grp"], name="__seq")
    q = F.floor(F.col("n") / k)
    r = F.col("n") % k
    big = r * (q + 1)
    fold = F.when(F.col("__seq") < big, F.floor(F.col("__seq") / (q + 1))).otherwise(
        r + F.floor((F.col("__seq") - big) / F.greatest(q, F.lit(1)))
    )
    return numbered.withColumn("fold", fold.cast("int")).drop("__seq")


# ---------------------------------------------------------------- moments and fits


def fold_moments(d: DataFrame, p: int) -> DataFrame:
    """(grp, fold, pos, value): summed flattened moments of each group's folds.

    Each task reduces its rows to one moment vector per (group, fold) with
    NumPy; Spark then sums the vectors element-wise across tasks.
    """
    size = L.layout_size(p)

    def partial(batches):
        acc: dict[tuple[str, int], np.ndarray] = {}
        for b in batches:
            for (g, f), part in b.groupby(["grp", "fold"], sort=False):
                x = np.stack(part["x"].to_numpy()) if p else np.zeros((len(part), 0))
                v = L.flatten(L.moments_of(x.astype(float), part["y"].to_numpy(dtype=float)))
                key = (g, int(f))
                acc[key] = acc[key] + v if key in acc else v
        if acc:
            keys = list(acc)
            yield pd.DataFrame({"grp": [k[0] for k in keys], "fold": [k[1] for k in keys], "m": [acc[k].tolist() for k in keys]})

    schema = "grp string, fold int, m array<double>"
    ship_package(d.sparkSession)
    parts = d.select("grp", "fold", "x", "y").mapInPandas(partial, schema)
    long = parts.select("grp", "fold", F.posexplode("m").alias("pos", "value"))
    out = long.groupBy("grp", "fold", "pos").agg(F.sum("value").alias("value"))
    assert size > 0
    return out


FIT_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("coef", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("cv_mse", T.DoubleType()),
])


def solver(names: list[str], k: int, intercept: bool, skip_failed: bool = False) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that fits one group from its fold moments: one row per feature, none with an empty fold.

    A fit that makes no more progress raises an error or, with ``skip_failed``, gives no rows.
    """
    p = len(names)
    size = L.layout_size(p)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf["grp"].iloc[0]
        folds = []
        for f in range(k):
            part = pdf[pdf["fold"] == f]
            if part.empty:
                return pd.DataFrame(columns=[f.name for f in FIT_SCHEMA.fields])
            v = np.zeros(size)
            v[part["pos"].to_numpy(dtype=int)] = part["value"].to_numpy(dtype=float)
            folds.append(L.unflatten(v, p))
        try:
            fit = L.cross_validated_lasso(folds, intercept)
        except ArithmeticError:
            if not skip_failed:
                raise
            fit = None
        if fit is None:
            return pd.DataFrame(columns=[f.name for f in FIT_SCHEMA.fields])
        feats = list(names) + (["intercept"] if intercept else [])
        coefs = list(fit.coef) + ([fit.intercept] if intercept else [])
        return pd.DataFrame({
            "grp": g, "feature": feats, "alpha": fit.alpha, "coef": coefs,
            "n_rows": fit.n_rows, "cv_mse": fit.cv_mse,
        })

    return solve


def fit_groups(moments: DataFrame, names: list[str], k: int, intercept: bool, skip_failed: bool = False) -> DataFrame:
    """One cross-validated fit per group from its fold moments: one row per feature."""
    ship_package(moments.sparkSession)
    return moments.groupBy("grp").applyInPandas(solver(names, k, intercept, skip_failed), FIT_SCHEMA)


def fit_cohort(
    deals: DataFrame, group_col: str | None = "board", k: int = 10, scaled: bool = True,
    benchmarks=DEFAULT_BENCHMARKS,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Fit a cohort: returns (coefficients per group and feature, the rows used, feature names).

    Scaled fits z-score features and target within each group and have no
    intercept; raw fits keep the values and fit an unpenalized intercept.
    Groups with fewer rows than folds are not fitted. A fit of the whole cohort that
    fails gives no coefficients; a group's stops the job.
    """
    d, names = design(deals, group_col, benchmarks)
    rows = standardized(d, len(names)) if scaled else d
    rows = with_folds(rows, k).checkpoint(eager=True)
    coefs = fit_groups(fold_moments(rows, len(names)), names, k, intercept=not scaled, skip_failed=group_col is None)
    return coefs, rows, names


def _fit(spark, base_dir, term, pay_method, as_of, group_col, k, scaled):
    """The cohort's fit, computed once per session and shared by the reports built on it."""
    def build():
        coefs, rows, names = fit_cohort(_cohort_deals(spark, base_dir, term, pay_method, as_of), group_col, k, scaled)
        return coefs.checkpoint(eager=True), rows, names
    return remember(spark, ("lasso", base_dir, term, pay_method, as_of, group_col, k, scaled), build)


def lasso_grouped_scaled(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, k=10, as_of=config.AS_OF):
    """Coefficients of one standardized L1-penalized return model per board."""
    coefs, _, _ = _fit(spark, base_dir, term, pay_method, as_of, "board", k, True)
    return coefs.select(F.col("grp").alias("board"), "feature", "alpha", "coef")


def lasso_grouped_raw(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, k=20, as_of=config.AS_OF):
    """Coefficients and intercept of one L1-penalized model per board on raw values."""
    coefs, _, _ = _fit(spark, base_dir, term, pay_method, as_of, "board", k, False)
    return coefs.select(F.col("grp").alias("board"), "feature", "alpha", "coef")


def lasso_pooled(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, k=10, as_of=config.AS_OF):
    """Coefficients of one standardized L1-penalized model over the whole cohort."""
    coefs, _, _ = _fit(spark, base_dir, term, pay_method, as_of, None, k, True)
    return coefs.select("feature", "alpha", "coef")


def lasso_select_alpha(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, k=10, as_of=config.AS_OF):
    """The penalty chosen by k-fold validation for each board's standardized model."""
    coefs, _, _ = _fit(spark, base_dir, term, pay_method, as_of, "board", k, True)
    return coefs.groupBy(F.col("grp").alias("board")).agg(
        F.first("alpha").alias("alpha"), F.first("n_rows").alias("n_rows"), F.first("cv_mse").alias("cv_mse")
    )


def fitted_values(coefs: DataFrame, rows: DataFrame, names: list[str]) -> DataFrame:
    """In-sample fitted target of each row of a fitted group, on the scale of the fit."""
    w = coefs.where(F.col("feature") != "intercept").groupBy("grp").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "coef"))).alias("wm")
    )
    w = w.select("grp", F.array(*[F.col("wm")[n] for n in names]).alias("w") if names else F.array().cast("array<double>").alias("w"))
    j = rows.join(_small_side(w), "grp")
    dot = F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return j.select(*KEYS, "grp", F.col("y").alias("actual"), dot.alias("fitted"))


def lasso_fitted(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, k=10, as_of=config.AS_OF):
    """Standardized target and in-sample prediction of each deal of every fitted board model."""
    coefs, rows, names = _fit(spark, base_dir, term, pay_method, as_of, "board", k, True)
    f = fitted_values(coefs, rows, names)
    return f.select(*KEYS, F.col("grp").alias("board"), "actual", "fitted")


def lasso_coefficient_matrix(spark, base_dir, term=config.DEFAULT_TERM, pay_method=config.DEFAULT_PAY_METHOD, k=10, as_of=config.AS_OF):
    """Feature by board matrix of the standardized per-board models' coefficients."""
    coefs, _, _ = _fit(spark, base_dir, term, pay_method, as_of, "board", k, True)
    wide = coefs.groupBy("feature").pivot("grp", C.BOARDS).agg(F.first("coef"))
    return wide.select("feature", *[F.col(f"`{b}`").alias(C.BOARD_COLUMNS[b]) for b in C.BOARDS])


# A DuckDB statement over the input tables, registered as views under their
# names, that states what ``return_features`` returns; tests compare the job with it.
RETURN_FEATURES_SQL = f"""
WITH {MART_CTE}
SELECT code, amount, issue_date, board, nav - 1 AS target, 1 / price_ratio - 1 AS discount_return,
       csi300_nav - 1 AS bench_csi300, chinext_nav - 1 AS bench_chinext
FROM mart WHERE term = 1 AND pay_method = '现金'
"""

_CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS col, {c} AS level FROM cohort WHERE {c} IS NOT NULL" for c in CATEGORY_FEATURES
)

_COHORT_SQL = "cohort AS (SELECT * FROM mart WHERE term = 1 AND pay_method = '现金')"

ONE_HOT_FEATURES_SQL = f"""
WITH {MART_CTE}, {_COHORT_SQL},
levels AS ({_CATEGORY_LEVELS_SQL}),
cells AS (
    SELECT d.code, d.amount, d.issue_date, l.col || '_' || l.level AS feature,
           CASE l.col {" ".join(f"WHEN '{c}' THEN d.{c}" for c in CATEGORY_FEATURES)} END AS value_text, l.level
    FROM cohort d CROSS JOIN levels l
)
SELECT code, amount, issue_date, feature, CASE WHEN value_text = level THEN 1.0 ELSE 0.0 END AS value FROM cells
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {MART_CTE}, {_COHORT_SQL},
levels AS ({_CATEGORY_LEVELS_SQL}),
raw AS (
    SELECT code, amount, issue_date, board, 'discount_return' AS feature, coalesce(1 / price_ratio - 1, 0.0) AS x FROM cohort
    UNION ALL SELECT code, amount, issue_date, board, 'bench_csi300', coalesce(csi300_nav - 1, 0.0) FROM cohort
    UNION ALL SELECT code, amount, issue_date, board, 'bench_chinext', coalesce(chinext_nav - 1, 0.0) FROM cohort
    UNION ALL SELECT code, amount, issue_date, board, 'target', coalesce(nav - 1, 0.0) FROM cohort
    UNION ALL
    SELECT d.code, d.amount, d.issue_date, d.board, l.col || '_' || l.level,
           CASE WHEN (CASE l.col {" ".join(f"WHEN '{c}' THEN d.{c}" for c in CATEGORY_FEATURES)} END) = l.level
                THEN 1.0 ELSE 0.0 END
    FROM cohort d CROSS JOIN levels l
)
SELECT code, amount, issue_date, board, feature,
       CASE WHEN stddev_pop(x) OVER g <> 0 THEN (x - avg(x) OVER g) / stddev_pop(x) OVER g ELSE 0.0 END AS value
FROM raw WHERE board IS NOT NULL
WINDOW g AS (PARTITION BY board, feature)
"""
