"""Return-risk scores that need no trained model, and risk bands for reporting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, least, lit, when

from returnlens.functions.common import map_lookup
from returnlens.functions.statistics import logistic
from returnlens.schema import FEATURES

# Fallback return rate for categories without a configured target.
DEFAULT_TARGET_RATE = 0.15

# Business rules: the multiplier applied to a category's return rate when each predicate matches,
# and the cap on the resulting propensity.
PROPENSITY_FACTORS = {
    "customer_segment = 'First_Time'": 1.4,
    "customer_segment = 'Wholesale'": 0.3,
    "payment_method = 'Cash_on_Delivery'": 1.5,
    "device_type = 'Mobile'": 1.1,
    "click_depth <= 3": 1.2,
    "time_on_page_seconds < 60": 1.15,
}
PROPENSITY_CAP = 0.70

# Inclusive lower bounds on return probability for the medium and high risk bands.
MEDIUM_RISK_THRESHOLD = 0.25
HIGH_RISK_THRESHOLD = 0.50


def target_rate(targets: Mapping[str, float]) -> Column:
    """Look up the target return rate for the row's product category."""
    return map_lookup("product_category", targets, DEFAULT_TARGET_RATE)


def rule_propensity(targets: Mapping[str, float]) -> Column:
    """Compute a purchase's return probability from the business rules. Null values match no rule."""
    propensity = target_rate(targets)
    for predicate, factor in PROPENSITY_FACTORS.items():
        propensity *= when(expr(predicate), factor).otherwise(1.0)
    return least(propensity, lit(PROPENSITY_CAP))


def scorecard_probability(weights: Mapping[str, float]) -> Column:
    """Apply a logistic model to the standardized features. Missing weights are treated as zero."""
    terms = [
        col(f"z_{feature}") * weights[feature]
        for feature in FEATURES
        if feature in weights
    ]
    return logistic(sum(terms, lit(weights.get("intercept", 0.0))))


def risk_band(
    probability: Column,
    medium_threshold: float | Column = MEDIUM_RISK_THRESHOLD,
    high_threshold: float | Column = HIGH_RISK_THRESHOLD,
) -> Column:
    """Bucket a probability into low, medium or high risk. Null is treated as high risk."""
    lower_band = when(probability < medium_threshold, "Low_Risk").otherwise(
        "Medium_Risk"
    )
    return when(probability < high_threshold, lower_band).otherwise("High_Risk")
