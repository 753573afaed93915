"""SparkSession configuration tuned for these jobs.

These settings do not affect results, so the jobs can run on any session.
"""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Tables that grow with the data are joined without hints. AQE broadcasts a side that is small
    # at runtime, and otherwise splits the skewed partitions caused by frequently polled centres.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark keeps only average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # These tables are highly compressible, so file size is a poor estimate of in-memory size.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Medians and sketches here have small buffers, so far more than 128 groups fit in memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A capture is typically 16 KB and can reach 400 KB, so the default batch sizes are too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.inMemoryColumnarStorage.batchSize": "256",
    # Reuse generated code across batches and streams, and skip call-site capture in plan building.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Small splits and many partitions keep sorts from spilling. AQE coalesces small partitions.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
}

# Without its native library, Hadoop spawns a chmod process for every local file and directory it
# creates. On Linux, vfork avoids the overhead of launching each one through Java's jspawnhelper.
_VFORK_JVM_OPTION = (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)

LOCAL_SETTINGS = {
    # Local files are cheap to open and list, and captures expand about 100x when decompressed.
    "spark.sql.files.openCostInBytes": "65536",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # All tasks share one heap, most objects are short-lived, and GC pauses are acceptable.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn512m -XX:MetaspaceSize=256m -XX:+UseTransparentHugePages"
        + _VFORK_JVM_OPTION
    ),
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with ``local_cores`` threads, or use the ``spark-submit`` master.

    ``settings`` override the module defaults.
    """
    builder = SparkSession.builder.appName("bayledger").config(map=SETTINGS)
    if local_cores is None:
        builder = builder.config(map=CLUSTER_SETTINGS)
    else:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", str(local_cores))
            .config("spark.driver.memory", f"{1024 + 256 * local_cores}m")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
