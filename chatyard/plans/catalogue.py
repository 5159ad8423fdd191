"""Registry for looking up built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatyard.plans.audience import jobs as audience
from chatyard.plans.ingestion import jobs as ingestion
from chatyard.plans.learning import jobs as learning
from chatyard.plans.loading import jobs as loading
from chatyard.plans.maintenance import jobs as maintenance
from chatyard.plans.quality import jobs as quality
from chatyard.plans.service import jobs as service
from chatyard.plans.streams import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    loading,
    ingestion,
    maintenance,
    quality,
    service,
    audience,
    streams,
    learning,
)


def all_jobs() -> dict[str, Job]:
    """Return every public function defined in the ``jobs`` modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
