"""Session helpers: recommended settings and where written tables and checkpoints live."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job assumes: UTC so that no time zone is applied to zone-less timestamps,
# adaptive execution so that small join sides become broadcasts only after their real size is
# measured and skewed partitions of large joins are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Starting points for a large cluster (hundreds of executors, tens of terabytes per job):
# many shuffle partitions that adaptive execution coalesces to about 256 MB each, 256 MB scan
# splits, broadcasts of measured sides up to 64 MB, and skew splitting of partitions above
# 512 MB.  Tune to the cluster; the jobs do not depend on these values for correctness.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
}

TABLES_DIR_KEY = "spendlens.tables.dir"


def build_session(master: str | None = None, app_name: str = "spendlens", conf: dict | None = None,
                  large_cluster: bool = False) -> SparkSession:
    """Create or get a session with the recommended settings (and the large-cluster ones when
    asked) plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(LARGE_CLUSTER_CONF if large_cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on (time zone, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.execution.arrow.pyspark.enabled":
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state there.  It must be set by the deployment; the
    library never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path


def tables_dir(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write.

    ``spendlens.tables.dir`` if set, else a ``spendlens`` folder in the SQL warehouse.
    """
    path = spark.conf.get(TABLES_DIR_KEY, None)
    if path:
        return path
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "spendlens")


def table_path(spark: SparkSession, name: str) -> str:
    return os.path.join(tables_dir(spark), name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by the ``mapInPandas`` steps).

    When executors cannot import ``spendlens`` already (installed or on their path), the package
    is zipped once per application and added with ``addPyFile``, which distributes it with the
    job the same way ``--py-files`` does.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="spendlens-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "spendlens"), "zip", os.path.dirname(pkg_dir), "spendlens")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
