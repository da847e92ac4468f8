"""Speed comparison, classification and unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

# Congestion classes, slowest first. "Heavy traffic" is a link's baseline range for the weekday and hour.
VERY_HEAVY = "Very heavy traffic"
HEAVY = "Heavy traffic"
FLUID = "Fluid traffic"
TRAFFIC_CLASSES = (VERY_HEAVY, HEAVY, FLUID)

KM_PER_MILE = 1.609344

# Compare derived speeds at this many decimal places so floating-point error cannot affect classification.
DECIMALS = 6


def is_below(value: Column, threshold: Column) -> Column:
    """Check `value < threshold` at six decimal places. Rounding is slow, so only near-equal values are rounded."""
    diff = threshold - value
    return (diff > 0) & (
        (diff > 10.0 ** (1 - DECIMALS))
        | (F.round(value, DECIMALS) < F.round(threshold, DECIMALS))
    )


def classify_by_range(
    value: Column, lower: Column, upper: Column, labels: tuple[str, str, str]
) -> Column:
    """Label a value as below, within or above an inclusive range; return null if the value or range is missing."""
    below_label, within_label, above_label = labels
    return (
        when(is_below(value, lower), below_label)
        .when(is_below(upper, value), above_label)
        .when((value + lower + upper).isNotNull(), within_label)
    )


def classify_traffic(speed: Column, q1: Column, q3: Column) -> Column:
    """Classify congestion by comparing a speed to its baseline quartiles; return null if there is no baseline."""
    return classify_by_range(speed, q1, q3, TRAFFIC_CLASSES)


def mph_to_rounded_kmh(mph: Column) -> Column:
    """Convert mph to whole km/h, rounding half to even."""
    return rint(mph * KM_PER_MILE)
