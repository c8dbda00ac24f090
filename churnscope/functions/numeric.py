"""Exact decimal ratios, rounding half away from zero, and the Student t tail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dividing a DECIMAL(38,18) numerator keeps 18 fractional digits in Spark's result
# type, enough for a single exact half-up rounding to two places afterwards.
WIDE = T.DecimalType(38, 18)


def div_round(num: Column, den: Column, scale: int = 2,
              out: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """``round(num / den, scale)`` with halves away from zero; NULL on a zero denominator."""
    quotient = F.try_divide(num.cast(WIDE), den)
    return F.round(quotient, scale).cast(out)


def pct_round(part: Column, whole: Column, out: T.DecimalType = T.DecimalType(9, 2)) -> Column:
    """``part / whole * 100`` rounded half away from zero to two places."""
    return div_round(part.cast(WIDE) * F.lit(100), whole, 2, out)


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: the regularised incomplete beta
    ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``, evaluated by the JVM's Commons Math."""
    dfd = df.cast("double")
    x = dfd / (dfd + t * t)
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x, dfd / F.lit(2.0), F.lit(0.5),
    ).cast("double")
