"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every sensorflow job expects: UTC session time, adaptive execution with
# skew handling, RocksDB state for stateful streams, Arrow for pandas exchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled partitions are merged up to this size.  Sorts, windows and hash tables take
    # about 30 times as much memory, as rows are compressed in the shuffle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Long texts must not fill the memory of Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(master: str | None = None, app_name: str = "sensorflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable parts of ``DEFAULT_CONF`` to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.execution.arrow.pyspark.enabled",
                "spark.sql.execution.arrow.maxBytesPerBatch",
                "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(key, DEFAULT_CONF[key])
    if spark.conf.get(ADVISORY_SIZE, None) is None:  # a size that the user has chosen stays
        spark.conf.set(ADVISORY_SIZE, DEFAULT_CONF[ADVISORY_SIZE])
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs that the library creates
    for itself live below it.  The cluster must name a folder every executor can
    reach; the library never falls back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sensorflow`` importable on executors when it runs from a source
    checkout rather than an installed package (like ``--py-files``).

    Python functions that Spark sends to executors (pandas UDFs, grouped maps)
    refer to this package by name."""
    import os
    import tempfile
    import zipfile

    import sys

    from pyspark import cloudpickle

    # The stateful-processor runner that Spark starts for transformWithState
    # does not see added Python files, so functions and classes of this
    # package travel by value.
    cloudpickle.register_pickle_by_value(sys.modules["sensorflow"])
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="sensorflow-pkg-")
    archive = os.path.join(folder, "sensorflow.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder, so that branches that read it twice
    don't compute it again and a lost executor doesn't change its rows."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return df.checkpoint(eager=True)


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def folder_exists(spark: SparkSession, folder: str) -> bool:
    files, path = _file_system(spark, folder)
    return files.exists(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the running job has made for itself."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)


ROCKSDB_PROVIDER = DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"]


def require_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors (``transformWithStateInPandas``) need the RocksDB
    state store; select it for queries started from now on."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
