"""Session settings and shared-storage folders.

Jobs read their scratch location from the session's ``spark.checkpoint.dir``
(the shared folder a cluster names for checkpoints), so staged outputs live
on storage every executor can reach. ``build_session`` sets one only when the
caller gives a folder and none is configured yet, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI casts, adaptive execution
# (runtime coalescing and skew-join splitting), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app_name: str = "farebox",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if extra_conf:
        conf.update(extra_conf)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_folder(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for staged data")
    return folder


def shared_folder(spark: SparkSession) -> str:
    """The folder for staged data: ``spark.checkpoint.dir``, which all executors share.

    Where it is unset, a local session gets a temporary folder of its own; on a
    cluster that is an error, since executors would not see each other's files.
    """
    folder = checkpoint_folder(spark, required=not spark.sparkContext.master.startswith("local["))
    if not folder:
        folder = tempfile.mkdtemp(prefix="farebox-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by executor-side Python workers.

    Jobs that run Python on executors (workbook decoding, archive expansion,
    landing files) call this, so the package need not be installed on every
    node: it is zipped once per session into the shared checkpoint folder and
    shipped with ``addPyFile``. Defaults to this package.
    """
    import os
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    import io

    from farebox.sources import storage

    name = os.path.basename(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    archive = f"{shared_folder(spark).rstrip('/')}/code-{uuid.uuid4().hex[:12]}/{name}.zip"
    storage.write_bytes(archive, buffer.getvalue())
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
