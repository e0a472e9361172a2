"""Session settings these jobs are designed for.

The library never changes a running session's settings; apply these when
building the session (``SparkSession.builder.config(map=...)``).
"""

from __future__ import annotations


def recommended_conf(cores: int, shared_folder: str | None = None) -> dict[str, str]:
    """Settings for a cluster with ``cores`` executor cores in total.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the RocksDB state store keeps the de-duplication state of
    the streaming jobs on disk rather than in executor memory.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 2 * cores)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shared_folder:
        conf["spark.checkpoint.dir"] = shared_folder
    return conf
