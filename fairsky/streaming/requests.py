"""Streaming assessment of activity requests."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fairsky.operators.assessment import assess
from fairsky.operators.interpolation import ForecastInterpolator
from fairsky.operators.requests import validate_requests
from fairsky.session import checkpointed
from fairsky.sources.schemas import column_names
from fairsky.sources.warehouse import Warehouse
from fairsky.streaming.runner import drop_already_written, start_stream

LIVE_RESPONSES_TABLE = "live_answers"
LIVE_QUARANTINE = "live_rejected_requests"

_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp, status string, activity_class string, risk_level string, "
    "suitable boolean, confidence string, primary_concerns array<string>"
)


def assess_arriving_requests(
    requests: DataFrame,
    forecasts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Assess each request once, using a forecast interpolator that is built once per stream start.

    Requests may be redelivered at any time, so each micro-batch is deduplicated against earlier responses. Each
    batch writes its own output partition and overwrites it on replay.
    """
    get_interpolator = cache(lambda: ForecastInterpolator(forecasts))
    response_columns = column_names(_RESPONSE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpointed(
            validate_requests(
                drop_already_written(
                    batch_df, "request_id", warehouse, LIVE_RESPONSES_TABLE, batch_id
                )
            )
        )
        rejected_df = validated_df.filter("NOT valid").select(
            *batch_df.columns, "reason"
        )
        warehouse.write(f"{LIVE_QUARANTINE}/batch={batch_id}", rejected_df)
        warehouse.write(
            f"{LIVE_RESPONSES_TABLE}/batch={batch_id}",
            assess(validated_df, get_interpolator()).select(*response_columns),
        )

    return start_stream(
        requests, warehouse, LIVE_RESPONSES_TABLE, write_batch, interval
    )


def read_live_responses(warehouse: Warehouse) -> DataFrame:
    """Read all responses written so far."""
    return warehouse.read(LIVE_RESPONSES_TABLE, _RESPONSE_SCHEMA).drop("batch")
