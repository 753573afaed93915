"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score verdict leaks shard group bucket shingles head leader rank row lines version "
    "digest part piece original vector distances _salt copy count first serial "
    "ids whitened segment position tag origin seen rows conversation"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 + 34 ?!",
    "x",
    "Ünï çødé 世界 😀",
    "a\x00b \ufeff",
]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Create a documents DataFrame with ``extra_columns`` as strings, plus ``CONFLICTING_COLUMNS``.

    IDs default to a sequence starting at 0.
    """
    ids = list(range(len(texts))) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return add_conflicting_columns(spark.createDataFrame(pa.table(columns)).coalesce(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("not ours")))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after its first batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
