"""Per-key ordinary least squares (OLS) regression in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, try_divide, when

from farelake.operators.totals import group_totals

MAX_SQUARED_CORRELATION = 0.999


def fit_two_feature_ols(
    df: DataFrame, keys: Sequence[str], y: Column, a: Column, b: Column
) -> DataFrame:
    """Fit y = `intercept` + `slope_a` * a + `slope_b` * b for each key. Inputs must be finite.

    Also returns `rows`, `mean_y` and `rmse`. The coefficients and `rmse` are null if a or b is
    constant, or if the two features are nearly collinear.
    """
    moments_df = group_totals(
        df.select(*keys, y.alias("y"), a.alias("a"), b.alias("b")),
        keys,
        {
            "rows": count("*"),
            "varies": (F.min("a") < F.max("a")) & (F.min("b") < F.max("b")),
            **{f"mean_{name}": avg(name) for name in "yab"},
            **{pair: covar_pop(*pair) for pair in ("aa", "bb", "ab", "ay", "by", "yy")},
        },
    )
    var_a, var_b, cov_ab, cov_ay, cov_by, var_y = map(
        col, ("aa", "bb", "ab", "ay", "by", "yy")
    )
    is_solvable = col("varies") & (
        cov_ab * cov_ab <= MAX_SQUARED_CORRELATION * var_a * var_b
    )
    determinant = when(is_solvable, var_a * var_b - cov_ab * cov_ab)
    slope_a = try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    slope_b = try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    intercept = col("mean_y") - slope_a * col("mean_a") - slope_b * col("mean_b")
    residual_variance = var_y - slope_a * cov_ay - slope_b * cov_by
    return moments_df.select(
        *keys,
        "rows",
        "mean_y",
        intercept.alias("intercept"),
        slope_a.alias("slope_a"),
        slope_b.alias("slope_b"),
        sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )
