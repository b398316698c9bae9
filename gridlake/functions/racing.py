"""Motor racing business rules shared by tables and reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

ROUNDS_PER_BLOCK = 16_384


def result_flags() -> dict[str, Column]:
    """Return the win, podium and points flags for a result. A flag is null if its input is null."""
    position = col("finish_position")
    return {
        "is_win": position == 1,
        "is_podium": position.between(1, 3),
        "has_points": col("points") > 0,
    }


def points_or_zero() -> Column:
    return coalesce("points", lit(0.0))


def total_sql(points: str) -> str:
    """Build SQL for an order-independent sum of ``points``, safe for tie detection and joins.

    Summing doubles such as 0.1 is nondeterministic because rounding depends on the order of
    addition. Each value is therefore split into its high, middle and low bits, which sum without
    rounding. No bits are dropped. Nulls, NaN and infinities behave as in ``sum``.
    """
    mid_low_bits, low_bits = (
        f"nanvl({points} % power(2, -{bits}), 0)" for bits in (16, 42)
    )
    return f"sum({points} - {mid_low_bits}) + (sum({mid_low_bits} - {low_bits}) + sum({low_bits}))"


def round_bucket(width: int = ROUNDS_PER_BLOCK) -> Column:
    """Assign a season's rounds to buckets of up to ``width`` races, numbered in calendar order."""
    return expr(f"round div {width:d}")


@dataclass(frozen=True)
class GreatnessWeights:
    """Weights for the all-time score. Championships count far more than single race results."""

    championship: int = 100
    win: int = 10
    podium: int = 3

    def score(self) -> Column:
        return (
            self.championship * col("total_championships")
            + self.win * col("total_wins")
            + self.podium * col("total_podiums")
        )
