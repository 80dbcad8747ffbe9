"""Marketing strategy and campaign targeting for each customer segment."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.functions.columns import collection_literal
from tillworks.operators.numbering import rank_within_group
from tillworks.operators.segment_reports import (
    require_consistent_segments,
    compute_segment_measures,
)
from tillworks.operators.segments import AT_RISK, HIGH_VALUE, LOYAL, RECENT
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.sources.local import create_local_dataframe

# Ordered from highest to lowest priority.
PRIORITIES = ("Very High", "High", "Medium", "Low")


class Recommendation(NamedTuple):
    """The marketing recommendation for one segment."""

    business_objective: str
    priority: str
    risk_level: str
    recommended_action: str
    campaign: str
    avoid: str


# The default recommendation for each segment; callers may pass their own.
PLAYBOOK = {
    LOYAL: Recommendation(
        business_objective="Retain",
        priority="Very High",
        risk_level="Medium",
        recommended_action="Reward the habit of coming back, and fix their service problems first.",
        campaign="A members' tier with early access, free delivery and picks from neighbouring categories.",
        avoid="Price cuts on purchases they would have made anyway.",
    ),
    HIGH_VALUE: Recommendation(
        business_objective="Retain / Reactivate",
        priority="Very High",
        risk_level="Medium",
        recommended_action="Turn one large order into a relationship while the purchase is still remembered.",
        campaign="Personal follow-ups with accessories and upgrades for what they bought.",
        avoid="Bargain mailings that go to everyone.",
    ),
    RECENT: Recommendation(
        business_objective="Convert",
        priority="High",
        risk_level="Low",
        recommended_action="Earn a second order in the first weeks and nudge the basket upwards.",
        campaign="A welcome series with bundles and a free-delivery threshold.",
        avoid="Vouchers worth more than the margin on a small basket.",
    ),
    AT_RISK: Recommendation(
        business_objective="Win Back",
        priority="Very High",
        risk_level="High",
        recommended_action="Give lapsed buyers one good reason to return, starting with the best spenders.",
        campaign="A reminder of what is new, then a single offer that expires.",
        avoid="Repeated discounts with no control group to show that they work.",
    ),
}


def _build_playbook_df(
    spark: SparkSession, playbook: Mapping[str, Recommendation]
) -> DataFrame:
    ddl = ", ".join(f"{name} string" for name in ("segment", *Recommendation._fields))
    return create_local_dataframe(
        spark,
        ((segment, *recommendation) for segment, recommendation in playbook.items()),
        ddl,
    )


def build_segment_strategy(
    customers: DataFrame,
    profile: DataFrame,
    playbook: Mapping[str, Recommendation] = PLAYBOOK,
) -> DataFrame:
    """Return each segment's measures and recommendation, ranked by priority and then segment name.

    The measures are computed from ``customers``; the stored ``profile`` is only checked for consistency.
    Raises ``DataError`` if a profiled segment has no customers, or if a segment is missing from the playbook.
    """
    customer_segments, profile_segments = require_consistent_segments(
        customers, profile
    )
    if empty_segments := profile_segments - customer_segments:
        raise DataError(
            f"the profile has segments without customers: {sorted(empty_segments)}"
        )
    if unmapped_segments := customer_segments - set(playbook):
        raise DataError(
            f"there is no strategy for the segments {sorted(unmapped_segments)}"
        )

    priority_order = F.nullifzero(
        F.array_position(
            collection_literal(PRIORITIES, "array<string>"), F.col("priority")
        )
    )
    rank = F.row_number().over(
        Window.orderBy(priority_order.asc_nulls_last(), "segment")
    )
    strategy_df = compute_segment_measures(customers).join(
        _build_playbook_df(customers.sparkSession, playbook), "segment"
    )
    return strategy_df.withColumn("priority_rank", rank)


def rank_campaign_targets(
    customers: DataFrame, playbook: Mapping[str, Recommendation] = PLAYBOOK
) -> DataFrame:
    """Return each customer with their segment's objective and their ``target_rank`` in it, by descending spend."""
    targets_df = customers.select(CUSTOMER_UNIQUE_ID, "segment", "recency", "monetary")
    ranked_df = rank_within_group(
        targets_df, "segment", [F.desc("monetary"), CUSTOMER_UNIQUE_ID], "target_rank"
    )
    objectives = collection_literal(
        {
            segment: recommendation.business_objective
            for segment, recommendation in playbook.items()
        },
        "map<string,string>",
    )
    objective = objectives[F.col("segment")].alias("business_objective")
    return ranked_df.select(
        CUSTOMER_UNIQUE_ID, "segment", objective, "recency", "monetary", "target_rank"
    )
