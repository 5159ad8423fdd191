"""Inspect a table's data files to detect which date partitions a job rewrote."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from chatyard.warehouse.tables import DatedTable
from tests.rows import values


def get_files_by_date(table: DatedTable) -> dict[date | None, set[str]]:
    files = defaultdict(set)
    for day, file_name in values(
        table.read(), table.date_column, "_metadata.file_name"
    ):
        files[day].add(file_name)
    return files


@contextmanager
def keeping_files(table: DatedTable, *dates: date | None) -> Iterator[None]:
    """Assert that all existing files for ``dates`` are still present after the ``with`` block."""
    before = get_files_by_date(table)
    yield
    after = get_files_by_date(table)
    for day in dates:
        assert before[day] and before[day] <= after[day], f"{day} was rewritten"
