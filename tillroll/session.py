"""A local SparkSession configured the way the jobs expect.

On a cluster, build the session with the cluster's own settings instead; the
jobs only rely on adaptive execution being on and on ``spark.checkpoint.dir``
naming a folder that every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive re-planning (runtime broadcast of
# small join sides, partition coalescing, skew-join splitting) and zone-less
# time handling.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every distinct line as state: keep it in
    # RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "tillroll",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A ``local[cores]`` session; ``checkpoint_dir`` is used only if none is set."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = sc.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir
        if named:
            sc.setCheckpointDir(named)
    return spark
