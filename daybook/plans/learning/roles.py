"""Split users into training, held-out and unlabelled sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAINING = "training"
HELD_OUT = "held_out"
MISSING = "missing"


def assign_dataset_role(label_col: str) -> Column:
    """Mark unlabelled users for prediction, and hold out a fifth of the rest for evaluation."""
    is_held_out = F.col("user_id") % 5 == 0
    return (
        F.when(F.isnull(label_col), MISSING)
        .when(is_held_out, HELD_OUT)
        .otherwise(TRAINING)
    )
