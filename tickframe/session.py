"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder that lineage cuts and streaming state are written to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the test-suite and tools expect.

    On a cluster, build the session with the cluster's own settings instead;
    nothing in the library depends on these values.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tickframe")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_FOLDERS = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session may leave it unset: a fresh folder is then made under the
    system temporary directory, once per context, and registered as the
    context's checkpoint folder. On a cluster the executors could not see such
    a folder, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    key = id(sc)
    if key not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[key] = tempfile.mkdtemp(prefix="tickframe-ckpt-")
        sc.setCheckpointDir(_LOCAL_FOLDERS[key])
    return _LOCAL_FOLDERS[key]
