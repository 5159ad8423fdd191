"""Jobs that measure support desk demand, service levels and agent performance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatyard.plans.snapshot import SNAPSHOT_TIME, attempts, records
from chatyard.reports import agents, conversations, demand, replies


def contact_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desk state, route and notice for each contact attempt (chat button click).

    Visitors get a live chat while the desk is open, and are otherwise asked to leave a message.
    """
    return demand.route_contacts(attempts(spark, data_dir))


def attempt_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each contact attempt to the chat that followed it, if any.

    An attempt with no chat within 30 minutes is considered abandoned.
    """
    return demand.conversions(attempts(spark, data_dir), records(spark, data_dir))


def availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business-hours, after-hours and weekend chats per local day.

    Together with the count of chats with no agent, this shows the demand that business hours miss.
    """
    return demand.daily_availability(records(spark, data_dir))


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chats and contact attempts by local weekday and hour.

    Comparing this with business hours shows where extending them would be worthwhile.
    """
    return demand.weekly_profile(records(spark, data_dir), attempts(spark, data_dir))


def staffing_needs(
    spark: SparkSession,
    data_dir: str,
    target_level: float = 0.8,
    answer_seconds: int = 60,
) -> DataFrame:
    """Compute the chat slots needed in each business hour to meet the target service level.

    The default target is 80% of chats answered within a minute. Slots are calculated with the
    Erlang C formula from each hour's actual chat volume and durations.
    """
    return demand.staffing(records(spark, data_dir), target_level, answer_seconds)


def message_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its timestamp, the gap since the previous one and the desk state.

    This is the base dataset for analyzing pace and idle time within a conversation.
    """
    return conversations.timeline(records(spark, data_dir))


def offline_reply_promise(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check each message left outside business hours against the 24-hour reply SLA.

    The SLA is published on the support page, and this report identifies breaches.
    """
    return replies.reply_sla_outcomes(records(spark, data_dir), now)


def first_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first reply time by month and desk state.

    Outliers skew the mean, so the exact median and 90th percentile are also reported.
    """
    return replies.monthly_waits(records(spark, data_dir))


def open_hours_wait(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each chat's wait for a first reply, in both elapsed time and business hours.

    The business-hours metric avoids penalizing agents for nights and weekends.
    """
    return replies.business_hours_wait_times(records(spark, data_dir), now)


def agent_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent id with its most common name, chat count and active period.

    The source spells agent names inconsistently, so reports should group by id and look up the
    name here.
    """
    return agents.directory(records(spark, data_dir))


def agent_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily chat volume and handling time, ranked within each day.

    This shows how evenly work is distributed. Invalid durations are excluded from handling time.
    """
    return agents.daily_workload(records(spark, data_dir))


def agent_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's peak number of concurrent chats and busy time.

    Summing durations double-counts overlapping chats, which hides both overload and idle time.
    """
    return agents.peak_concurrency(records(spark, data_dir))


def agent_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chat handovers between pairs of agents.

    A frequent pair suggests that those chats should be routed directly to the receiving agent.
    """
    return agents.handovers(records(spark, data_dir))


def repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's 24-hour repeat contact rate.

    A quick repeat contact suggests that the chat did not resolve the visitor's issue.
    """
    return agents.repeat_contacts(records(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Draw a deterministic stratified sample of ``size`` chats per agent and month for review.

    Chats cannot be hand-picked, and the sampling weights let supervisors extrapolate their findings
    to all chats.
    """
    return agents.sample_for_review(records(spark, data_dir), size)
