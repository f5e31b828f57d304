"""Build nightly run notifications as rows with a subject and a body. A separate mailer handles delivery."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from skyledger.operators.reports import format_temperature
from skyledger.settings import POOLED


def _format_value(value: Column) -> Column:
    return coalesce(value.cast("string"), lit("N/A"))


def _format_body(fields: Mapping[str, Column]) -> Column:
    return concat_ws(
        "\n",
        *[
            concat(lit(f"{label}: "), _format_value(value))
            for label, value in fields.items()
        ],
    )


def build_success_notice(report: DataFrame, run_date: date) -> DataFrame:
    """Add the run date and the success notification's subject and body to a run report."""
    mean = format_temperature(col("avg_temperature"))
    body = {
        "Newest day": col("summary_date"),
        "Mean": mean,
        "Range": col("temperature_range"),
        "Weather": col("weather_condition"),
        "Assessment": col("assessment"),
        "Trend": col("trend"),
        "Records processed": col("records_processed"),
        "Data quality": col("data_quality"),
    }
    return report.select(
        lit(run_date).alias("run_date"),
        concat(
            lit(f"Weather marts of {run_date} are ready, newest mean "),
            _format_value(mean),
        ).alias("subject"),
        _format_body(body).alias("body"),
        "*",
    )


def failure_notices(
    failures: DataFrame,
    run_date: date,
    keys: Sequence[str] = POOLED,
    consequence: str = "stopped at",
) -> DataFrame:
    """Build one notification per row of ``failures``, which must have ``task`` and ``error`` columns."""
    body = {
        **{key: col(key) for key in keys},
        "Task": col("task"),
        "Run date": lit(run_date),
        "Error": col("error"),
    }
    return failures.select(
        lit(run_date).alias("run_date"),
        *keys,
        "task",
        "error",
        concat(lit(f"Weather run of {run_date} {consequence} "), col("task")).alias(
            "subject"
        ),
        _format_body(body).alias("body"),
    )
