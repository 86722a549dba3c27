"""Yule-Walker autoregressive models fitted to the residuals from each series' daily profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.forecasting import arma
from fairsky.forecasting.arima import roll_forward
from fairsky.forecasting.moments import HAS_DYNAMICS, summarise_series
from fairsky.forecasting.profiles import with_interval
from fairsky.functions.values import snap_to_zero
from fairsky.parameters import CONFIDENCE_LEVEL, HORIZON_HOURS, SERIES_KEY

MAX_AR_ORDER = 5


def select_ar_models(panel: DataFrame, max_order: int = MAX_AR_ORDER) -> DataFrame:
    """Return the lowest-AICc order `p`, its coefficients `phi` and `sigma2` for each series matching `HAS_DYNAMICS`."""
    return _with_best_ar_order(panel, max_order).select(
        *SERIES_KEY, "n_hours", "p", "phi", "sigma2", "aicc"
    )


def autoregressive_forecast(
    panel: DataFrame,
    horizon: int = HORIZON_HOURS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each series from its last observation with the selected AR model, filling missing residuals with 0."""
    models = (
        _with_best_ar_order(panel, MAX_AR_ORDER)
        .selectExpr(
            *SERIES_KEY,
            "profile",
            f"transform(slice(residuals, -{MAX_AR_ORDER}, {MAX_AR_ORDER}), residual -> nanvl(residual, 0)) AS recent",
            "phi AS ar",
            "cast(array() AS array<double>) AS ma",
            "sigma2 AS variance",
            "timestamp_seconds(last_hour * 3600) AS last_ts",
            "1 AS step_hours",
            f"{horizon} AS horizon",
        )
        .withColumn("state", arma.final_state("ar", "ma", "0", "0", "recent"))
    )
    forecast_value = snap_to_zero(F.col("forecast_value")).alias("forecast_value")
    forecasts = roll_forward(models).select(
        *SERIES_KEY, "forecast_timestamp", forecast_value, "standard_error"
    )
    return with_interval(forecasts, confidence_level)


def _with_best_ar_order(panel: DataFrame, max_order: int) -> DataFrame:
    """Fit each AR order with the Levinson-Durbin recursion as column expressions, and select the lowest AICc."""
    fits = summarise_series(panel).filter(HAS_DYNAMICS)
    fits = fits.selectExpr(
        "*", "cast(array() AS array<double>) AS phi_0", "autocov[0] AS sigma2_0"
    )
    for p in range(1, max_order + 1):
        phi, sigma2 = f"phi_{p - 1}", f"sigma2_{p - 1}"
        pacf_numerator = " - ".join(
            [
                f"autocov[{p}]",
                *(f"{phi}[{j - 1}] * autocov[{p - j}]" for j in range(1, p)),
            ]
        )
        fits = fits.selectExpr(
            "*", f"try_divide({pacf_numerator}, {sigma2}) AS partial_{p}"
        ).selectExpr(
            "*",
            f"array_append(zip_with({phi}, reverse({phi}), (a, b) -> a - partial_{p} * b), partial_{p}) AS phi_{p}",
            f"{sigma2} * (1 - partial_{p} * partial_{p}) AS sigma2_{p}",
        )
    candidates = ", ".join(
        f"struct(n_hours * ln(sigma2_{p}) + 2 * n_hours * {p + 1} / (n_hours - {p + 2}) AS aicc, "
        f"{p} AS p, phi_{p} AS phi, sigma2_{p} AS sigma2)"
        for p in range(max_order + 1)
    )
    return fits.selectExpr(
        "*",
        f"inline(array(array_min(filter(array({candidates}), fit -> fit.aicc IS NOT NULL))))",
    )
