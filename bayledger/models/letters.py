"""Impute car park letters for stored ``?`` rows from capacity, since the history stores no ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, struct, when

from bayledger.functions import clock
from bayledger.functions.numbers import are_valid_counts
from bayledger.models.holdout import is_training_date
from bayledger.operators.sequences import with_running_extremes
from bayledger.schemas import UNKNOWN_LETTER
from bayledger.workspace import materialise

_EXAMPLE_COLUMNS = ["centre_id", "retrieved_at", "car_park", "occupied", "vacant"]
_CAPACITY_KEYS = ["centre_id", "capacity"]
_CAPACITIES_PER_BUCKET = 10_000


def predict_letters(parking: DataFrame) -> DataFrame:
    """Return a ``predicted_car_park`` for every ``?`` row and, for evaluation, every held-out row.

    The prediction is the most frequent letter at the nearest capacity in the centre's training
    data. It is computed once per distinct capacity rather than per row.
    """
    is_training = (col("car_park") != UNKNOWN_LETTER) & is_training_date(
        clock.to_date("retrieved_at"), parking
    )
    capacity = col("capacity")
    examples = (
        parking.filter(are_valid_counts("occupied", "vacant"))
        .select(_EXAMPLE_COLUMNS)
        .distinct()
        .withColumn("capacity", col("occupied").cast("double") + col("vacant"))
    )
    inference_df = examples.filter(~is_training)
    letter_counts = (
        examples.filter(is_training).groupBy(*_CAPACITY_KEYS, "car_park").count()
    )
    frequency_sort_key = struct("capacity", (-col("count")).alias("rarity"), "car_park")
    capacities = (
        letter_counts.select(*_CAPACITY_KEYS, frequency_sort_key.alias("known"))
        .unionByName(inference_df.select(_CAPACITY_KEYS), allowMissingColumns=True)
        .groupBy(_CAPACITY_KEYS)
        .agg(F.min("known").alias("known"))
    )
    larger_is_nearer = col("after.capacity") - capacity < capacity - col(
        "before.capacity"
    )
    nearest = coalesce("known", when(larger_is_nearer, col("after")), "before", "after")
    predictions = with_running_extremes(
        materialise(capacities, "sizes"),
        keys=["centre_id"],
        bucket=rint(capacity / _CAPACITIES_PER_BUCKET),
        position="capacity",
        value="known",
    ).select(*_CAPACITY_KEYS, nearest["car_park"].alias("predicted_car_park"))
    return inference_df.join(predictions, _CAPACITY_KEYS).select(
        *_EXAMPLE_COLUMNS, "predicted_car_park"
    )
