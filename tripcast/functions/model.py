"""The two logistic pass models and their terms, as column expressions.

Both models are a weighted sum of feature columns followed by the logistic
link; neither has an intercept. The weights are fixed literals; the standard
model is the default, the inline model reproduces the cohort job's arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

STALE_AFTER_DAYS = 15


def stale_flag(min_days: str | Column = "min_days", threshold: int = STALE_AFTER_DAYS) -> Column:
    """1 when the last trip lies strictly more than ``threshold`` days back, else 0.

    Exactly ``threshold`` days is not stale; a NULL ``min_days`` gives 0.
    """
    m = F.col(min_days) if isinstance(min_days, str) else min_days
    return F.when(m > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def standard_density_ratio(unique_days: str = "unique_days", max_days: str = "max_days") -> Column:
    """``unique_days / max_days`` as a real number; NULL when ``max_days`` is 0 or NULL."""
    return F.try_divide(F.col(unique_days).cast("double"), F.col(max_days).cast("double"))


def inline_density_ratio(unique_days: str = "unique_days", max_days: str = "max_days") -> Column:
    """``unique_days`` integer-divided by ``max_days``, 0 when ``unique_days`` is 0.

    NULL when ``max_days`` is 0 and ``unique_days`` is not, or an input is NULL.
    """
    u = F.col(unique_days).cast("long")
    m = F.col(max_days).cast("long")
    return (
        F.when(u == 0, F.lit(0).cast("long"))
        .otherwise(F.when(m != 0, F.expr(f"CAST({unique_days} AS BIGINT) div CAST({max_days} AS BIGINT)")))
    )


@dataclass(frozen=True)
class LogisticModel:
    """Weighted sum of terms and the logistic link ``1 / (1 + exp(-sign * z))``.

    ``density_weight`` multiplies the density ratio, ``stale_weight`` the stale
    flag, ``flag_weights`` maps a feature column to its weight.
    """

    density_weight: float
    integer_density: bool
    stale_weight: float
    flag_weights: tuple[tuple[str, float], ...]
    sign: float = 1.0

    def density_term(self) -> Column:
        ratio = inline_density_ratio() if self.integer_density else standard_density_ratio()
        return F.lit(self.density_weight) * ratio.cast("double")

    def stale_term(self) -> Column:
        return F.lit(self.stale_weight) * stale_flag().cast("double")

    def flags_term(self, columns: list[str]) -> Column:
        """The weighted sum of some of the feature columns; NULL if any is NULL."""
        weights = dict(self.flag_weights)
        return sum((F.lit(weights[c]) * F.col(c).cast("double") for c in columns), F.lit(0.0))

    def z(self) -> Column:
        total = self.density_term() + self.stale_term()
        for column, weight in self.flag_weights:
            total = total + F.lit(weight) * F.col(column).cast("double")
        return total

    def probability(self, z: Column | None = None) -> Column:
        zz = self.z() if z is None else z
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-self.sign) * zz))


# The scoring job's model: 100 * 0.044259 on the density percentage, and one
# weight per day slot, daily pass and discount flag. Values as published in the
# scoring job; the link is 1 / (1 + exp(-z)).
STANDARD_MODEL = LogisticModel(
    density_weight=4.4259,
    integer_density=False,
    stale_weight=-1.962858,
    flag_weights=(
        ("travelled_1", -0.352331),
        ("travelled_2", 0.20997),
        ("travelled_3", 0.194127),
        ("travelled_4", 0.186123),
        ("travelled_5", 0.105154),
        ("travelled_6", 0.19696),
        ("travelled_7", 0.274139),
        ("daily_pass", 0.280865),
        ("discount_applied", 0.15187),
    ),
    sign=1.0,
)

# The cohort job's inline arithmetic as written: negative density weight on an
# integer ratio, a smaller stale weight, the day-one flag counted for days one,
# four, five, six and seven (net 0.410045), the discount amount instead of the
# flag, and the link 1 / (1 + exp(z)).
INLINE_MODEL = LogisticModel(
    density_weight=-4.4259,
    integer_density=True,
    stale_weight=-0.352331,
    flag_weights=(
        ("travelled_1", 0.410045),
        ("travelled_2", 0.20997),
        ("travelled_3", 0.194127),
        ("daily_pass", 0.280865),
        ("discount", 0.15187),
    ),
    sign=-1.0,
)
