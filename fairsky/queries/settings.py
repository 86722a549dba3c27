"""Dates and locations used by the predefined queries. Operators and jobs take them as arguments."""

from datetime import date, datetime, timezone

from fairsky.operators.areas import BoundingBox

AS_OF = datetime(2025, 10, 7, tzinfo=timezone.utc)
WEEKEND_START = datetime(2025, 10, 11, tzinfo=timezone.utc)
SATURDAY_RUN_WINDOW = (WEEKEND_START.replace(hour=8), WEEKEND_START.replace(hour=9))
LOOKUP_WINDOW = (
    datetime(2025, 10, 5, 8, tzinfo=timezone.utc),
    datetime(2025, 10, 5, 9, tzinfo=timezone.utc),
)

PREVIOUS_QUARTER_START = datetime(2025, 7, 1, tzinfo=timezone.utc)
QUARTER_START = datetime(2025, 10, 1, tzinfo=timezone.utc)
HOLDOUT_START = QUARTER_START
REFRESH_DATE = date(2025, 11, 1)

HOME_POINT = (7.07, 125.61)
HOME_BOX = BoundingBox(lat_min=6.5, lat_max=8.0, lon_min=125.0, lon_max=126.5)

ARCHIVE_FOLDER = "grids/daily.zarr"
ARCHIVE_URL = "https://grid-store.example/"
