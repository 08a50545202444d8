"""Member eligibility and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def counted_members(warehouse: Warehouse) -> DataFrame:
    """Return non-test members with a non-null type, segmented as 'ppv' (pay per visit) or 'std'.

    Keeping the segment as a column lets each measure be computed for both segments in one pass.
    """
    return (
        warehouse.table("club_members")
        .filter(
            "(is_test_member IS NULL OR is_test_member != 1) AND current_type_key IS NOT NULL"
        )
        .selectExpr(
            "customer_key",
            "current_type_key",
            f"if(current_type_key = {warehouse.rules.pay_per_visit_type}, 'ppv', 'std') AS segment",
        )
    )


def member_segments(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the members eligible for the mart's measures, with their segments."""
    return counted_members(Warehouse(spark, data_dir, rules))
