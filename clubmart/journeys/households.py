"""Group members linked by shared agreements into households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.operators.components import connected_components
from clubmart.operators.joins import join_lookup
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import checkpoint_dataframe
from clubmart.sources.warehouse import Dirs, Warehouse


def member_households(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each member's household, identified by its lowest customer key, and its size.

    The mart counts a shared agreement once per member; households show where that happens.
    Each member is linked only to the lowest customer key on the agreement rather than pairwise,
    so an agreement with n members produces n - 1 edges.
    """
    agreement_members_df = (
        Warehouse(spark, data_dir, rules)
        .table("relationships")
        .select("agreement_key", "customer_key")
        .dropna()
    )
    holders_df = agreement_members_df.groupBy("agreement_key").agg(
        expr("min(customer_key) AS holder")
    )
    edges_df = checkpoint_dataframe(
        join_lookup(
            agreement_members_df.distinct(), holders_df, ["agreement_key"], "inner"
        )
    )
    components_df = connected_components(
        edges_df.selectExpr("customer_key AS a", "holder AS b")
    )

    members_df = edges_df.groupBy("customer_key").agg(
        expr("count_if(customer_key = holder) AS held")
    )
    labelled_members_df = members_df.join(
        components_df, expr("customer_key = node"), "left"
    ).selectExpr(
        "customer_key", "held", "coalesce(component, customer_key) AS component"
    )
    households_df = labelled_members_df.groupBy("component").agg(
        expr("min(customer_key) AS household_key"),
        expr("count(*) AS household_members"),
        expr("sum(held) AS household_agreements"),
    )
    return join_lookup(labelled_members_df, households_df, ["component"], "inner").drop(
        "held", "component"
    )
