"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that must write an intermediate or result table (rollups, clean tables,
round trips, lineage cuts in iterative graph jobs) write under the cluster's
shared checkpoint folder, named by ``spark.checkpoint.dir``. The library
never invents a machine-local folder: the session names its shared folder
when it is built, with ``extra={"spark.checkpoint.dir": ...}`` or in its
defaults.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raise if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a shared folder visible to every executor")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-work/{name}-{uuid.uuid4().hex[:12]}"


def job(fn):
    """Mark a named job ``(spark, base_dir) -> DataFrame``.

    Jobs compute calendar days and hours in UTC, so the session time zone is
    set to UTC. The package is shipped to the Python workers once per
    application.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, base_dir: str, *args, **kwargs):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ship_package(spark)
        return fn(spark, base_dir, *args, **kwargs)

    return run


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    The driver zips the package and hands it to ``addPyFile``, which serves it
    to the executors; no shared folder is involved. An application that
    already shipped it is left alone.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tessera-package-")).resolve() / "tessera.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(application)
