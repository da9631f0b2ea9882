"""Session helpers: building a session for command-line runs and locating the
shared folders a job writes to.

Jobs never invent machine-local folders. Tables go under the warehouse root
(``ridgeline.warehouse.dir``, else Spark's ``spark.sql.warehouse.dir``) and
lineage cuts and stream progress go under the checkpoint root the cluster
names in ``spark.checkpoint.dir``. Only when that is unset does a job fall
back to a folder inside the warehouse root.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ridgeline.warehouse.dir"


def build_session(app_name: str = "ridgeline", master: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme(root).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a folder in the warehouse root if the
    session names none."""
    # Spark's own checkpoint folder gets a per-session suffix; streams need the
    # stable root to find their progress again after a restart.
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    root = _strip_scheme(root).rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
