"""Absorption probabilities of a Markov chain, computed from transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clubmart.session import written

TOLERANCE = 1e-12


def absorption_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Return each ``state`` with its total ``steps`` and its ``probability`` of ending in success.

    The transition matrix is repeatedly squared with a self-join, doubling the path length each
    time, until the probability of remaining in a transient state is negligible.

    Args:
        transitions_df: Rows of an int ``state``, its ``next_state``, and the transition count in
            ``steps``. A null ``next_state`` marks absorption, with the outcome in ``succeeds``.
            Absorption must be reachable from every state, which holds for counts of finite paths.
    """
    total_steps = "sum(steps) OVER (PARTITION BY state)"
    matrix_df = written(
        transitions_df.selectExpr(
            "state",
            f"{total_steps} AS steps",
            "next_state",
            "next_state IS NULL AND succeeds AS succeeds",
            f"steps / {total_steps} AS chance",
        )
    )
    while not matrix_df.filter(
        f"next_state IS NOT NULL AND chance > {TOLERANCE}"
    ).isEmpty():
        matrix_df = written(_double_walks(matrix_df))
    probability = "least(sum(if(succeeds, chance, 0)), 1) AS probability"
    return matrix_df.groupBy("state", "steps").agg(expr(probability))


def _double_walks(matrix_df: DataFrame) -> DataFrame:
    """Square the transition matrix by joining each unabsorbed walk to those from its end state."""
    next_hop_df = matrix_df.selectExpr(
        "state AS via",
        "next_state AS goal",
        "succeeds AS then_succeeds",
        "chance AS then_chance",
    )
    return (
        matrix_df.join(next_hop_df, expr("next_state = via"), "left")
        .groupBy(
            "state",
            "steps",
            expr("goal AS next_state"),
            expr("coalesce(then_succeeds, succeeds) AS succeeds"),
        )
        .agg(expr("sum(chance * coalesce(then_chance, 1)) AS chance"))
    )
