"""Audience analytics jobs: traffic, visitors and conversation content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatyard.plans.snapshot import records
from chatyard.reports import conversations, traffic, visitors
from chatyard.sources.datasets import read_dataset
from chatyard.staging import new_staging_path
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.summaries import estimate_visitors, store_visitor_sketches


def app_local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily chat volume per app in the app's local time zone.

    Site staff report by local day, which can span two UTC dates.
    """
    return traffic.daily_volume_by_app(
        records(spark, data_dir), read_dataset(spark, data_dir, "chat_apps")
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up chat volume by account, app and month, with subtotals and a grand total.

    Distinct visitor counts are not additive, so they are computed separately at each level.
    """
    return traffic.rollup(records(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` pages per app by number of chats started.

    These are the pages that leave visitors with the most questions.
    """
    return traffic.busiest_pages(records(spark, data_dir), count)


def referrer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chat traffic by referring site.

    Chats with an email address show which referrers bring visitors who can be contacted later.
    """
    return traffic.referrers(records(spark, data_dir))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of chat duration per app.

    The approximation needs only a small sketch per app, regardless of chat volume.
    """
    return traffic.duration_quantiles(records(spark, data_dir))


def rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's rolling volume over the quality report's lookback window.

    The eight-day window smooths out weekly seasonality. Each visitor counts once per window.
    """
    return visitors.rolling_volume(records(spark, data_dir))


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches and estimate daily, monthly and total distinct visitors.

    The sketches can be merged for any longer period without rescanning the chats.
    """
    sketch_table = store_visitor_sketches(
        Warehouse.scratch(spark), records(spark, data_dir)
    )
    return estimate_visitors(sketch_table.read())


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's totals and latest contact details.

    Agents can use these to see whether a visitor is new and how to contact them.
    """
    return visitors.profiles(records(spark, data_dir))


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly visitor retention, with cohorts defined by the month of the first chat.

    This separates growth from new visitors and growth from returning visitors.
    """
    return visitors.cohorts(records(spark, data_dir))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping visitor ids that share contact details.

    A visitor id identifies a browser, so one person's history can span several ids.
    """
    return visitors.identity_groups(records(spark, data_dir))


def transcript_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export every chat as a text transcript and read the export back.

    Output goes to a new staging directory, or to ``folder`` within the shared directory.
    Supervisors can read it without Spark. Message bodies are exported in full and unmodified.
    """
    folder = folder or new_staging_path(spark, "transcripts")
    return conversations.export_transcripts(records(spark, data_dir), folder)


def transcript_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = ("refund", "deposit")
) -> DataFrame:
    """Find chats that contain all of the given words.

    Supervisors use this to find conversations on a topic. The words may appear in different
    messages.
    """
    return conversations.search(records(spark, data_dir), words)


def frequent_questions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which opening questions visitors ask most often.

    These are candidates for help pages and canned replies.
    """
    return conversations.frequent_questions(records(spark, data_dir))
