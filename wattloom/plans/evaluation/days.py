"""Split readings into folds grouped by day.

Readings from the same day are correlated, so a row-level split would leak data and overstate model accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from wattloom.functions.times import epoch_day
from wattloom.operators.readings import labelled, filter_valid_time
from wattloom.schemas import TIME_COL

N_FOLDS = 5
HOLDOUT_FOLD = 0


def day_fold() -> Column:
    """Return the fold index: the parsed timestamp's epoch day modulo `N_FOLDS`, or null if the timestamp is null."""
    return pmod(epoch_day(TIME_COL), lit(N_FOLDS))


def dated(readings: DataFrame) -> DataFrame:
    """Filter raw readings to those with a finite label and a valid timestamp, and parse the timestamp."""
    return filter_valid_time(labelled(readings))


def held_out(readings: DataFrame) -> DataFrame:
    return dated(readings).where(day_fold() == HOLDOUT_FOLD)


def is_training_day() -> Column:
    return day_fold() != HOLDOUT_FOLD
