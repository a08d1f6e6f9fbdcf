"""Helpers for cross-validation and reporting held-out scores."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.store.table import publish

logger = logging.getLogger(__name__)

NUM_FOLDS = 3


def fold() -> Column:
    """Return the fold of a row's game. Each game is predicted by a model fitted on other folds."""
    return F.pmod("game_id", F.lit(NUM_FOLDS)).cast("int")


def explode_training_folds() -> Column:
    """Explode a row into one row per fold whose training set includes the row's game."""
    return F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), fold()))


def report_score(score_df: DataFrame, path: str) -> None:
    """Write a model's single-row ``score_df`` as a table and log it."""
    logger.info(
        "Held-out score in %s: %s", path, publish(score_df, path).first().asDict()
    )
