"""Statistical functions that Spark lacks, or whose built-in versions fail on constant input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, java_method, lit, when


def varies(column: Column | str) -> Column:
    """Build an aggregate that checks for at least two distinct values.

    Checking the variance is unreliable because rounding error can leave it slightly above zero.
    """
    return F.min(column) < F.max(column)


def two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability of ``z``, capped at 1, or 0 on underflow."""
    erfc = java_method(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), z / math.sqrt(2)
    )
    p_value = erfc.cast("double")
    return when(z <= 0, 1.0).when(z > 0, when(p_value < 1e-300, 0.0).otherwise(p_value))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
