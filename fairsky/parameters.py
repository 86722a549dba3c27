"""Weather parameter definitions and constants shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Parameter:
    """A weather parameter and its identifiers in forecasts, API responses and the panel."""

    name: str
    code: str
    column: str
    unit: str
    model_name: str


# The six forecast parameters, in the column order of the panel.
PARAMETERS = (
    Parameter(
        "precipitation",
        "PRECTOTCORR",
        "precipitation_mm",
        "mm/hour",
        "precipitation_arima",
    ),
    Parameter("temperature", "T2M", "temperature_2m_c", "°C", "temperature_arima"),
    Parameter("wind", "WS10M", "windspeed_10m_ms", "m/s", "wind_arima"),
    Parameter("humidity", "RH2M", "humidity_2m_pct", "%", "humidity_arima"),
    Parameter(
        "solar_radiation",
        "ALLSKY_SFC_SW_DWN",
        "solar_radiation_wm2",
        "W/m²",
        "solar_arima",
    ),
    Parameter("cloud_cover", "CLOUD_AMT", "cloud_cover_pct", "%", "cloud_arima"),
)

# Column names for API codes that are recognized but not forecast.
EXTRA_CODE_COLUMNS = {
    "T2MDEW": "dewpoint_2m_c",
    "PS": "surface_pressure_kpa",
    "QV2M": "specific_humidity_2m",
}

PARAMETER_NAMES = tuple(parameter.name for parameter in PARAMETERS)
VALUE_COLUMNS = tuple(parameter.column for parameter in PARAMETERS)
UNITS = {parameter.name: parameter.unit for parameter in PARAMETERS}
MODEL_NAMES = {parameter.name: parameter.model_name for parameter in PARAMETERS}
NON_NEGATIVE_PARAMETERS = tuple(
    name for name in PARAMETER_NAMES if name != "temperature"
)

POINT_COLUMNS = ("lat", "lon")
SERIES_KEY = ("lat", "lon", "parameter")

HORIZON_HOURS = 336
CONFIDENCE_LEVEL = 0.9


def resolve_parameters(name_or_code: str | None = None) -> tuple[str, ...]:
    """Resolve a parameter name or API code to parameter names; None selects all six."""
    if name_or_code is None:
        return PARAMETER_NAMES
    for parameter in PARAMETERS:
        if name_or_code in (parameter.name, parameter.code):
            return (parameter.name,)
    raise ValueError(
        f"unknown parameter {name_or_code!r}; choose from {', '.join(PARAMETER_NAMES)}"
    )
