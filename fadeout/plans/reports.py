"""Helpers for collecting and logging job reports."""

import logging
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame


def collect_records(report: DataFrame) -> list[dict]:
    """Collect a fixed-size report to the driver as a list of dictionaries."""
    return [row.asDict() for row in report.collect()]


def log_table(
    logger: logging.Logger, title: str, records: Sequence[dict | tuple]
) -> None:
    """Log a few dictionaries or named tuples as an aligned table."""
    logger.info(
        "%s:\n%s", title, pd.DataFrame(records, dtype=object).to_string(index=False)
    )
