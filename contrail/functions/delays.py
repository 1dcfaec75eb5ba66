"""Arrival-delay classes and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the four classes, as shown to users.
CLASS_LABELS = {
    0: "Early (15+ Minutes Early)",
    1: "Slightly Early (0-15 Minute Early)",
    2: "Slightly Late (0-30 Minute Delay)",
    3: "Very Late (30+ Minutes Late)",
}
UNKNOWN_LABEL = "Unknown"


def delay_class(minutes: Column) -> Column:
    """Class 0-3 of a delay in minutes as an int; null stays null.

    Classes start at -15, 0 and 30 minutes, each edge included; -0.0 equals 0.
    """
    return (F.when(minutes < -15, 0).when(minutes < 0, 1).when(minutes < 30, 2)
            .when(minutes.isNotNull(), 3)).cast("int")


def class_label(prediction: Column) -> Column:
    """Display name of a predicted class; any other or null value is 'Unknown'."""
    expr = F.when(F.lit(False), F.lit(None))
    for code, name in CLASS_LABELS.items():
        expr = expr.when(prediction == float(code), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_LABEL))
