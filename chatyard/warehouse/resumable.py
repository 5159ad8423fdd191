"""A window load that can resume after an interruption at any point."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame

from chatyard.dates import DateRange
from chatyard.warehouse.batch import validated_batch
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.journal import APPENDING, FINISHED, Journal
from chatyard.warehouse.loads import replace_window, filter_outside_window

BATCH_SAVED = "batch_saved"
WINDOW_REPLACED = "window_replaced"


class ResumableLoad:
    """A resumable :func:`~chatyard.warehouse.loads.reload_window`, run exactly once per ``run_id``.

    The validated batch is saved as a table and each step is recorded in the journal. A process with
    the same run id and window resumes from the last step using the saved batch, even if the source
    has since changed. Rerunning a finished load is a no-op.
    """

    def __init__(self, warehouse: Warehouse, run_id: str, window: DateRange) -> None:
        if not re.fullmatch(r"[a-z0-9_]+", run_id):
            raise ValueError(
                f"run id {run_id!r} may hold only lower-case letters, digits and '_'"
            )
        name = f"load_{window.first:%Y%m%d}_{window.last:%Y%m%d}_{run_id}"
        self._warehouse = warehouse
        self._window = window
        self._journal = Journal(warehouse, name)
        self._saved = warehouse.table(name)

    def run(self, pull: DataFrame, run_time: datetime, until: str = FINISHED) -> None:
        """Run the remaining steps, stopping once ``until`` is reached."""
        table = self._warehouse.create_chat_table()
        journal = self._journal
        while journal.step not in (until, FINISHED):
            if journal.step is None:
                with validated_batch(self._warehouse, pull, run_time) as batch:
                    self._saved.rebuild(batch.rows)
                journal.record(BATCH_SAVED if batch.chat_count else FINISHED)
            elif journal.step == BATCH_SAVED:
                replace_window(table, self._window, self._saved.read())
                journal.record(WINDOW_REPLACED)
            elif journal.step in (WINDOW_REPLACED, APPENDING):
                journal.append_once(
                    table, filter_outside_window(self._saved.read(), self._window)
                )
                journal.record(FINISHED)
            else:
                raise RuntimeError(f"the journal names an unknown step: {journal.step}")
        if journal.step == FINISHED:
            self._saved.drop()
