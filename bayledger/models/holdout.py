"""Train/test split shared by all models: the last seven dates of the history are held out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff

from bayledger.functions import clock
from bayledger.operators.histories import latest_retrieved_at

TEST_DAYS = 7


def is_training_date(day: Column, parking: DataFrame) -> Column:
    """Return whether ``day`` falls before the holdout period of the parking history."""
    return datediff(clock.to_date(latest_retrieved_at(parking)), day) >= TEST_DAYS
