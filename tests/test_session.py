"""Test that intermediate results are written to the shared directory and filters are pushed down to file scans."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fairsky.operators.forecast_table import with_lead_hours
from fairsky.queries import history, interpolation, reports
from fairsky.session import (
    SHARED_DIR_SETTING,
    checkpointed,
    checkpoint_preserving_partitioning,
    get_shared_dir,
)
from fairsky.sources.tables import read_table
from fairsky.sources.warehouse import scratch_tables


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpointed(spark.range(10))
    assert (
        set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 10
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_checkpoint_preserves_partitioning_and_session_config(
    spark, settings, work, adaptive
):
    settings({"spark.sql.adaptive.enabled": adaptive})
    checkpointed_df = checkpoint_preserving_partitioning(
        spark.range(100).repartition(9, "id")
    )
    run = work(lambda: checkpointed_df.groupBy("id").count())
    assert (run.result.num_rows, run.shuffled_rows) == (100, 0)
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_missing_shared_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("query", "filtered", "unread"),
    [
        (history.recent_week_average, ["ts"], "precipitation_mm"),
        (history.training_series_hourly, ["ts"], "location_name"),
        (reports.weekly_rain_outlook, ["forecast_timestamp"], "standard_error"),
        (
            interpolation.home_radius_search,
            ["forecast_timestamp", "lat", "lon"],
            "standard_error",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_data, capsys, query, filtered, unread
):
    query(spark, tiny_data).explain("formatted")
    scan = dict(
        re.findall(
            r"^(PushedFilters|ReadSchema): (.*)$", capsys.readouterr().out, re.MULTILINE
        )
    )
    assert all(
        f"GreaterThanOrEqual({column}," in scan["PushedFilters"] for column in filtered
    )
    assert unread not in scan["ReadSchema"]


def test_record_highs_and_lead_hours_each_use_one_scan(spark, tiny_data, as_if_large):
    lead_hours_df = with_lead_hours(read_table(spark, tiny_data, "issued_forecasts"))
    for result_df in (history.record_highs(spark, tiny_data), lead_hours_df):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Scan ") == 1 and "Join" not in plan


def test_only_scratch_tables_are_deleted_on_exit(spark, warehouse):
    source_df = warehouse.write("kept", spark.range(3))
    with scratch_tables(spark) as write_scratch:
        files = [
            Path(urlparse(file).path) for file in write_scratch(source_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and source_df.count() == 3
