"""Spark jobs for weather history, forecasts and outdoor-activity advice."""
