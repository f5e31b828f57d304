"""Table maintenance for a stored copy of the source: merging corrections and archiving old rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, lit, pmod, substring

from skyledger.functions.bits import BITSET_WIDTH, bitset_agg
from skyledger.operators.checks import DataCheckFailed
from skyledger.operators.corrections import (
    apply_changes,
    get_unsupported_changes,
    get_latest_changes,
)
from skyledger.operators.joins import semi_join, anti_join
from skyledger.settings import RETENTION_DAYS
from skyledger.sources.published import DatePartitions, PublishedTable
from skyledger.sources.scratch import materialize

BY_MONTH = DatePartitions("fetch_date", "month")


class ObservationStore:
    """Raw observations in a live and an archive tier, both partitioned by the month of ``fetch_date``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        # Raw rows arrive roughly in date order, so they are written without a shuffle.
        self.live = PublishedTable(
            spark, f"{output_dir}/live_observations", BY_MONTH, regroup=False
        )
        self.archive = PublishedTable(
            spark, f"{output_dir}/archived_observations", BY_MONTH, regroup=False
        )
        self.set_aside = PublishedTable(spark, f"{output_dir}/changes_set_aside")

    def merge(self, changes: DataFrame) -> None:
        """Atomically apply a change log to the live tier, quarantining entries that aren't upserts or deletes.

        Changed ids are then deleted from the archive; the next :meth:`retire` archives their new rows. Only partitions
        containing a changed id are rewritten. The merge is idempotent.
        """
        self._withdraw_unconfirmed_copy()
        self.set_aside.upsert(get_unsupported_changes(changes), ["change_id"])
        latest_changes = materialize(get_latest_changes(changes))
        changed_ids = latest_changes.select("id")
        partitions = self.live.partitions_of(semi_join(self.live.read(), changed_ids))
        self.live.replace_partitions(
            partitions, apply_changes(self.live.read(partitions), latest_changes)
        )
        if self.archive.version:
            partitions = self.archive.partitions_of(
                semi_join(self.archive.read(), changed_ids)
            )
            self.archive.replace_partitions(
                partitions, anti_join(self.archive.read(partitions), changed_ids)
            )

    def retire(self, run_date: date, retention_days: int = RETENTION_DAYS) -> None:
        """Move rows fetched more than ``retention_days`` before ``run_date`` to the archive.

        Rows are deleted from the live tier only after the archive row counts are verified. If the job fails in between,
        the next run rolls back the unconfirmed archive write and starts over, so no rows are lost or duplicated.
        """
        self._withdraw_unconfirmed_copy()
        cutoff = run_date - timedelta(retention_days)
        is_expired = col("fetch_date") < cutoff
        live_version = self.live.version
        expired_counts = BY_MONTH.count_rows(self.live.read().filter(is_expired))
        if not expired_counts:
            return
        counts_before = (
            BY_MONTH.count_rows(self.archive.read(expired_counts))
            if self.archive.version
            else {}
        )
        self.archive.append(
            self.live.read(expired_counts).filter(is_expired), live_version=live_version
        )
        counts_after = BY_MONTH.count_rows(self.archive.read(expired_counts))
        appended_counts = {
            month: count - counts_before.get(month, 0)
            for month, count in counts_after.items()
        }
        if appended_counts != expired_counts:
            raise DataCheckFailed(
                f"the archive gained {appended_counts} rows, but {expired_counts} were due"
            )
        self.live.replace_partitions(
            expired_counts,
            self.live.read(expired_counts).filter(~is_expired),
            archived_before=cutoff.isoformat(),
        )

    def describe_tiers(self) -> DataFrame:
        """Return control totals for the stored rows by tier and fetch month.

        Exact distinct counts use bitsets over blocks of consecutive ids, which avoids shuffling individual ids.
        """
        df = self.live.read().withColumn("tier", lit("live"))
        if self.archive.version:
            df = df.unionByName(self.archive.read().withColumn("tier", lit("archive")))
        offset = pmod("id", lit(BITSET_WIDTH))
        id_blocks = df.groupBy(
            "tier", BY_MONTH.first_date().alias("month"), col("id") - offset
        ).agg(
            F.count("*").alias("rows"),
            bit_count(bitset_agg(offset)).alias("ids"),
            F.sum("temperature").alias("total"),
        )
        year_month = substring(col("month").cast("string"), 1, len("YYYY-MM"))
        return id_blocks.groupBy(
            "tier", coalesce(year_month, lit("none")).alias("fetch_month")
        ).agg(
            F.sum("rows").alias("row_count"),
            coalesce(F.sum("ids"), lit(0)).alias("id_count"),
            F.sum("total").cast("decimal(24,3)").alias("temperature_sum"),
        )

    def _withdraw_unconfirmed_copy(self) -> None:
        source_version = self.archive.labels.get("live_version")
        if source_version and "archived_before" not in self.live.labels_at(
            source_version + 1
        ):
            self.archive.roll_back()
