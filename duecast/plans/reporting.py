"""Log small summary DataFrames during a job run."""

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("duecast.report")

MAX_REPORT_ROWS = 100


def report(title: str, summary: DataFrame) -> list[Row]:
    """Log and return the summary rows, raising ``ValueError`` if they exceed ``MAX_REPORT_ROWS``."""
    rows = summary.coalesce(1).take(MAX_REPORT_ROWS + 1)
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(f"the report {title!r} has more than {MAX_REPORT_ROWS} rows")
    lines = (
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows
    )
    log.info("%s", "\n  ".join([f"{title}:", *lines]))
    return rows
