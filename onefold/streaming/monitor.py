"""Monitor the data quality of incoming silver rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.logic import any_of
from onefold.functions.text import is_empty
from onefold.model.feeds import PLAN_CODES
from onefold.model.schema import Field, Table, required_integer_fields
from onefold.model.tables import SILVER, SOURCE_SYSTEM
from onefold.plans.conform import is_complete
from onefold.quality.member_checks import SSN_PATTERN, ZIP_PATTERN
from onefold.quality.rules import is_not_in, matches_regex
from onefold.streaming.batches import StreamJob
from onefold.streaming.state import LiveTable

DAILY_QUALITY = LiveTable(
    Table(
        "daily_quality",
        "dq",
        (
            SOURCE_SYSTEM,
            Field("staged_on", "date", required=True),
            *required_integer_fields(
                "row_count",
                "incomplete",
                "bad_ssn",
                "bad_zip",
                "unknown_plan",
                "failing_rows",
            ),
        ),
        key=("source_system", "staged_on"),
    )
)


def _defect_conditions() -> dict[str, Column]:
    return {
        "incomplete": ~is_complete() | is_empty("match_key"),
        "bad_ssn": matches_regex("ssn_last4", SSN_PATTERN).broken,
        "bad_zip": matches_regex("zip_code", ZIP_PATTERN).broken,
        "unknown_plan": is_not_in("plan_code", PLAN_CODES),
    }


def daily_quality(silver: DataFrame) -> DataFrame:
    """Count the rows with each defect and with any defect, per source and day. Accepts batch or streaming input."""
    defects = _defect_conditions()
    daily_groups = silver.withColumns(defects).groupBy(
        "source_system", F.to_date("staged_at").alias("staged_on")
    )
    return daily_groups.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in defects),
        F.count_if(any_of(map(F.col, defects))).alias("failing_rows"),
    )


def quality_monitor_job(state_partitions: int = 4) -> StreamJob:
    """Keep the daily data quality counts up to date.

    This is a streaming aggregation without a watermark: late rows must be counted, and its state is only
    one row per source and day. Rows are partially aggregated before the shuffle, so a few `state_partitions`
    are enough for any cluster size. Each batch upserts only the days that changed.
    """
    return StreamJob(
        SILVER,
        DAILY_QUALITY.log,
        apply=DAILY_QUALITY.upsert,
        prepare=daily_quality,
        own_settings={"spark.sql.shuffle.partitions": str(state_partitions)},
    )
