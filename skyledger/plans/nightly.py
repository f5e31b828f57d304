"""The nightly run for a single location: wait for the load, check freshness, build, validate, summarise, notify."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from skyledger.operators import checks, notices, reports
from skyledger.operators.loads import get_awaited_loads
from skyledger.plans.marts import Marts
from skyledger.plans.night import Night, TaskCrashed, overwrite_run_partition
from skyledger.settings import POOLED

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaskOutcome:
    """A task's status (``pass``, ``warn``, ``fail`` or ``skipped``) and the record count it is based on."""

    status: str
    records: int | None = None
    error: str | None = None


def publish_success_notice(
    marts: Marts, freshness_df: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Write the success notice for the stored pooled marts and return the underlying run report."""
    report = reports.build_run_report(
        reports.summarize_business(marts.daily.read(), marts.trends.read()),
        freshness_df,
    )
    notice = overwrite_run_partition(
        notices.build_success_notice(report, run_date),
        f"{output_dir}/success_notices",
        run_date,
    )
    return notice.select(*report.columns)


class NightlyRun(Night):
    """Nightly pipeline over the tables in ``input_dir``, with all stations pooled. No station column is required.

    The checks deliberately run after the build: dashboards get the new tables regardless of the result, while the
    summary and the success notice are published only if the checks pass.
    """

    keys = POOLED

    def run(self) -> DataFrame:
        """Run the tasks in order until one fails. Return the stored run log, with one row per task even if skipped."""
        outcomes: dict[str, TaskOutcome] = {}
        has_failed = False
        for task in (
            self.wait_for_load,
            self.freshness,
            self.build,
            self.checks,
            self.summary,
            self.notice,
        ):
            outcome = TaskOutcome("skipped") if has_failed else self._outcome_of(task)
            log.info("%s of %s: %s", task.__name__, self.run_date, outcome)
            outcomes[task.__name__] = outcome
            has_failed = has_failed or outcome.status == "fail"
        run_log = self._record(self._as_rows(outcomes), "run_log")
        # Write even when empty, so a successful rerun clears the previous attempt's failure notice.
        failure_notices = notices.failure_notices(
            run_log.filter(col("status") == "fail"), self.run_date
        )
        self._record(failure_notices, "failure_notices")
        return run_log.drop("error").orderBy("task_order")

    def report(self, strict: bool = True) -> DataFrame:
        """Return one row with the ``outcome``, mart row counts and success notice from the output of :meth:`run`.

        The outcome is ``published`` or the name of the failed task. A failure raises if ``strict`` and warns otherwise.
        """
        statuses = {row.task: row.status for row in self._recorded("run_log").collect()}
        outcome = next(
            (task for task, status in statuses.items() if status == "fail"), "published"
        )
        is_built = statuses["build"] == "pass"
        tables = {"daily_rows": self.marts.daily, "trend_rows": self.marts.trends}
        counts = [
            lit(t.read().count() if is_built else None).cast("long").alias(name)
            for name, t in tables.items()
        ]
        null_cols = [
            lit(None).cast(data_type).alias(name)
            for name, data_type in reports.RUN_REPORT_COLUMNS.items()
        ]
        notice = (
            self._recorded("success_notices")
            if outcome == "published"
            else self.spark.range(1).select(null_cols)
        )
        report = notice.select(
            lit(outcome).alias("outcome"), *counts, *reports.RUN_REPORT_COLUMNS
        )
        if outcome != "published":
            checks.raise_or_warn(
                f"the run of {self.run_date} stopped at {outcome}", report, strict
            )
        return report

    def wait_for_load(self) -> TaskOutcome:
        """Poll the load log until a load succeeds or the timeout expires. Historical runs poll only once."""
        for polled_at, load_runs in self._looks_at_loads():
            if load_count := get_awaited_loads(
                load_runs, self.run_date, polled_at
            ).count():
                return TaskOutcome("pass", load_count)
        return TaskOutcome(
            "fail",
            0,
            f"no load of {checks.expected_date(self.run_date)} finished in time",
        )

    def freshness(self) -> TaskOutcome:
        """Fail if the expected date has no rows; warn and continue if its row count is low."""
        result = checks.freshness(self._observations(), self.run_date).first()
        error = (
            f"the source has no rows for {result.expected_date}"
            if result.status == "fail"
            else None
        )
        return TaskOutcome(result.status, result.record_count, error)

    def build(self) -> TaskOutcome:
        """Rebuild both marts."""
        self.marts.rebuild(self._observations(), self.run_date, self.bounds)
        return TaskOutcome(
            "pass", self.marts.daily.read().count() + self.marts.trends.read().count()
        )

    def checks(self) -> TaskOutcome:
        """Run data quality checks on the source and the published daily table."""
        report = checks.run_checks(self._observations(), self.marts.daily.read())
        failures = {
            row.check_name: row.failures
            for row in report.filter(col("status") == "fail").collect()
        }
        if not failures:
            return TaskOutcome("pass", 0)
        return TaskOutcome(
            "fail",
            sum(failures.values()),
            ", ".join(f"{name}: {n}" for name, n in failures.items()),
        )

    def summary(self) -> TaskOutcome:
        """Write the business summary."""
        try:
            summary = self.marts.business_summary()
        except checks.DataCheckFailed as exc:
            return TaskOutcome("fail", 0, str(exc))
        self._record(summary, "business_summary")
        return TaskOutcome("pass", 1)

    def notice(self) -> TaskOutcome:
        """Write the success notice."""
        freshness_df = checks.freshness(self._observations(), self.run_date)
        publish_success_notice(self.marts, freshness_df, self.output_dir, self.run_date)
        return TaskOutcome("pass", 1)

    def _outcome_of(self, task: Callable[[], TaskOutcome]) -> TaskOutcome:
        try:
            return self._attempt(task)
        except TaskCrashed as exc:
            return TaskOutcome("fail", None, exc.error)

    def _as_rows(self, outcomes: dict[str, TaskOutcome]) -> DataFrame:
        rows = [
            struct(
                lit(order).alias("task_order"),
                lit(task).alias("task"),
                lit(outcome.status).alias("status"),
                lit(outcome.records).cast("long").alias("records"),
                lit(outcome.error).cast("string").alias("error"),
            )
            for order, (task, outcome) in enumerate(outcomes.items(), start=1)
        ]
        return self.spark.tvf.inline(array(*rows))
