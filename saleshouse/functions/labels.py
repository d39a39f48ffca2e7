"""Review score labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of each rounded mean review score; anything else is NOT AVAILABLE.
SCORE_LABELS = {1: "VERY BAD", 2: "BAD", 3: "MEDIOCRE", 4: "GOOD", 5: "VERY GOOD"}
NOT_AVAILABLE = "NOT AVAILABLE"


def score_label(mean_score: Column) -> Column:
    """Round a mean score half up (2.5 gives 3) and name it."""
    rounded = F.round(mean_score, 0)
    label = None
    for value, name in SCORE_LABELS.items():
        cond = rounded == F.lit(float(value))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(NOT_AVAILABLE))
