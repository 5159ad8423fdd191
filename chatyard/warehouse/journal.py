"""Track the progress of jobs with multiple writes so they can resume after a restart.

Partition overwrites are idempotent. Appends are not, which is the main reason for the journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, max_by

from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import WriteResult, DatedTable, create_single_row_df

APPENDING = "appending"
FINISHED = "finished"


class Journal:
    """The progress log of a named job, stored in the warehouse's ``job_journal`` table."""

    def __init__(self, warehouse: Warehouse, job: str) -> None:
        self._table = warehouse.table("job_journal")
        self._job = job
        self._entries = 0
        #: The latest recorded step, or ``None`` if the job has not recorded one yet.
        self.step: str | None = None
        if self._table.exists():
            job_entries = self._table.read().filter(col("job") == job)
            self._entries, self.step = job_entries.agg(
                count("*"), max_by("step", "entry")
            ).first()

    def record(self, step: str) -> None:
        """Persist a journal entry recording that the job has reached ``step``."""
        entry = create_single_row_df(
            self._table.spark,
            job=self._job,
            entry=self._entries + 1,
            step=step,
            recorded_at=current_timestamp(),
        )
        entry.write.format("parquet").mode("append").saveAsTable(self._table.name)
        self._entries += 1
        self.step = step

    def append_once(self, table: DatedTable, rows: DataFrame) -> WriteResult:
        """Append ``rows``, skipping those already written when resuming an interrupted append."""
        if self.step == APPENDING:
            rows = rows.exceptAll(
                table.read_dates(table.dates_of(rows)).select(*rows.columns)
            )
        else:
            self.record(APPENDING)
        return table.append(rows)
