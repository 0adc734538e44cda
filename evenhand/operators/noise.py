"""Local differential privacy using randomized response (Warner 1965)."""

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions.randomness import secure_uniform
from evenhand.operators.crosstabs import Domains
from evenhand.runtime import create_small_dataframe

SECRET_CONF_KEY = "spark.evenhand.noise.secret"
SECRET_ENV_VAR = "EVENHAND_NOISE_SECRET"


@dataclass(frozen=True)
class RandomizedResponse:
    """Randomized response with noise determined by the secret, column name and row key.

    Retries and reruns produce the same response for a row, since a second independent draw would
    weaken its privacy guarantee. Anyone who knows the secret can recover the true values.
    """

    secret: str = field(repr=False)
    key: str = "row_id"

    @classmethod
    def from_session(
        cls, spark: SparkSession, key: str = "row_id"
    ) -> "RandomizedResponse":
        """Read the required secret from the Spark config, falling back to the environment."""
        secret = spark.conf.get(SECRET_CONF_KEY, None) or os.environ.get(SECRET_ENV_VAR)
        if not secret:
            raise ValueError(
                f"Noise needs a secret: set {SECRET_CONF_KEY} or {SECRET_ENV_VAR}"
            )
        return cls(secret, key)

    def draw(self, column: str) -> Column:
        """Return a uniform random draw per row for ``column``.

        The true value is kept when the draw is below the truth probability.
        """
        # Pass the secret as a scalar subquery: a literal would appear in plans and event logs.
        secret_subquery = create_small_dataframe(
            SparkSession.active(), [(self.secret,)], "secret string"
        ).scalar()
        return secure_uniform(secret_subquery, column, self.key)

    def bit(
        self, column: str, keep_one: float, keep_zero: float | None = None
    ) -> Column:
        """Return a randomized 0/1 response, treating nonzero values as 1 and preserving nulls."""
        keep_zero = keep_one if keep_zero is None else keep_zero
        if not (0 <= keep_one <= 1 and 0 <= keep_zero <= 1):
            raise ValueError("A truth probability must lie between 0 and 1")
        is_one = F.col(column) != 0
        keep_prob = F.when(is_one, keep_one).otherwise(keep_zero)
        return (is_one == (self.draw(column) < keep_prob)).cast("int")

    def answer(self, column: str, domain: Sequence[str], keep_prob: float) -> Column:
        """Randomly keep or swap the two values in ``domain``, leaving other values unchanged."""
        value, (first, second) = F.col(column), domain
        swapped = (
            F.when(value == first, second).when(value == second, first).otherwise(value)
        )
        return F.when(self.draw(column) < keep_prob, value).otherwise(swapped)

    def privatize_bits(
        self,
        df: DataFrame,
        columns: Sequence[str],
        keep_one: float,
        keep_zero: float | None = None,
    ) -> DataFrame:
        """Apply randomized response independently to each 0/1 column."""
        return df.withColumns(
            {name: self.bit(name, keep_one, keep_zero) for name in columns}
        )

    def privatize_answers(
        self, df: DataFrame, domains: Domains, keep_prob: float
    ) -> DataFrame:
        """Randomize each string column independently within its two-value domain."""
        return df.withColumns(
            {
                name: self.answer(name, domain, keep_prob)
                for name, domain in domains.items()
            }
        )


def epsilon(keep_one: float, keep_zero: float | None = None) -> float:
    """Return the privacy loss of a single randomized response; smaller is more private."""
    keep_zero = keep_one if keep_zero is None else keep_zero
    loss = 0.0
    for p_kept, p_flipped in ((keep_one, 1 - keep_zero), (keep_zero, 1 - keep_one)):
        if p_kept != p_flipped:
            loss = max(
                loss,
                abs(math.log(p_kept / p_flipped)) if p_kept * p_flipped else math.inf,
            )
    return loss


def truth_odds(keep_prob: float) -> tuple[int, int]:
    """Convert a truth probability to integer odds (9:1 for 0.9) to keep bias correction exact."""
    fraction = Fraction(str(keep_prob))
    if not 0.5 < fraction <= 1:
        raise ValueError(
            "Noise can be undone only for a truth probability above one half"
        )
    return fraction.numerator, fraction.denominator - fraction.numerator
