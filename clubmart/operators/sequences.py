"""Exact per-key window computations that handle keys too large for a single task.

A window partitioned by member would send the walk-in account's entire history to one task.
Instead, rows are range-partitioned by (key, order) into blocks of similar size, so a skewed key
spans many blocks. Window functions run within each block. A second full shuffle then co-locates
the first rows of a key's blocks to propagate results across block boundaries, while the remaining
rows stay distributed by block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BLOCK = "_block"


@dataclass(frozen=True)
class Running:
    """A cumulative aggregate of ``value``.

    ``aggregate`` must also be valid over its own partial results. ``merge`` combines the result of
    the preceding blocks (``earlier``) with the result within the current block (``inside``).
    """

    value: str
    aggregate: str
    merge: str


def running_sum(value: str) -> Running:
    """Define a cumulative sum of non-null ``value``, including the current row."""
    return Running(value, "sum({})", "coalesce({earlier}, 0) + {inside}")


def forward_fill(value: str) -> Running:
    """Define a forward fill: the last non-null ``value`` up to and including the current row."""
    return Running(value, "last({}, true)", "coalesce({inside}, {earlier})")


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key (ascending, nulls first) and split into numbered blocks."""

    blocks: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        """Range-partition ``df`` into blocks. Rows tied on ``order`` must be interchangeable."""
        partitioned_df = df.repartitionByRange(key, *order)
        return cls(
            partitioned_df.selectExpr("*", f"spark_partition_id() AS {BLOCK}"),
            key,
            order,
        )

    @property
    def window(self) -> str:
        """The window specification for one key's rows within one block."""
        return f"PARTITION BY {self.key}, {BLOCK} ORDER BY {', '.join(self.order)}"

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding internal ones."""
        return self.blocks.drop(BLOCK, "_position")

    def with_column(self, name: str, expression: str) -> "Sequences":
        """Add a column computed from a row-level SQL expression."""
        return replace(self, blocks=_with_expressions(self.blocks, {name: expression}))

    def scan(
        self,
        lags: Mapping[str, str] | None = None,
        running: Mapping[str, Running] | None = None,
    ) -> "Sequences":
        """Add columns for previous-row values (``lags``) and ``running`` aggregates."""
        lags, running = lags or {}, running or {}
        df = self._carry_over(self._scan_blocks(lags, running), lags, running)
        if running:
            block_window = f"PARTITION BY {self.key}, {BLOCK} ORDER BY _position"
            merge_exprs = {
                name: agg.merge.format(
                    earlier=f"first(_{name}) OVER ({block_window})", inside=name
                )
                for name, agg in running.items()
            }
            df = _with_expressions(df, merge_exprs)
        carry_cols = (f"_{name}" for name in (*lags, *running))
        return Sequences(df.drop("_lane", *carry_cols), self.key, ["_position"])

    def _scan_blocks(
        self, lags: Mapping[str, str], running: Mapping[str, Running]
    ) -> DataFrame:
        """Compute per-block results, storing the carry-over for the next block in ``_<name>``."""
        running_window = f"{self.window} ROWS UNBOUNDED PRECEDING"
        full_window = (
            f"{self.window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        exprs = {"_position": f"row_number() OVER ({self.window})"}
        for name, value in lags.items():
            exprs[name] = f"lag({value}) OVER ({self.window})"
            exprs[f"_{name}"] = f"last({value}) OVER ({full_window})"
        for name, agg in running.items():
            exprs[name] = f"{agg.aggregate.format(agg.value)} OVER ({running_window})"
            exprs[f"_{name}"] = (
                f"{agg.aggregate.format(agg.value)} OVER ({full_window})"
            )
        return _with_expressions(self.blocks, exprs)

    def _carry_over(
        self, df: DataFrame, lags: Mapping[str, str], running: Mapping[str, Running]
    ) -> DataFrame:
        """Propagate results across a key's blocks by co-locating only their first rows."""
        carry_window = f"PARTITION BY {self.key}, _lane ORDER BY {BLOCK}"
        preceding_window = (
            f"{carry_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        exprs = {
            name: f"if(_position = 1, lag(_{name}) OVER ({carry_window}), {name})"
            for name in lags
        }
        for name, agg in running.items():
            exprs[f"_{name}"] = (
                f"{agg.aggregate.format('_' + name)} OVER ({preceding_window})"
            )
        return _with_expressions(
            df.selectExpr("*", f"if(_position = 1, -1, {BLOCK}) AS _lane"), exprs
        )


def _with_expressions(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})
