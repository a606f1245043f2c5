"""Session settings and the shared work folder.

Jobs that write (documents, upserts, staged batches) put their scratch data
in a fresh folder under the cluster's checkpoint folder, which every
executor can reach.  A job never invents a machine-local folder.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A Python worker holds up to three batches at once; Spark's default is 64 MB each.
    ARROW_BATCH_BYTES: "4m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let Spark delete checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "dossier", **conf: str) -> SparkSession:
    """A session with the settings the jobs are designed for (AQE on, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    A ``local`` session without one (a test or a laptop run) gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dossier-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    The package is zipped once per application into the shared work
    folder and added with ``addPyFile``.  Skipped when the package is
    already installed where the workers run (the usual cluster setup),
    which a deployment signals with ``spark.dossier.installed=true``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or sc.getConf().get("spark.dossier.installed", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{new_run_dir(spark, 'package')}/dossier.zip"
    from dossier.sources.filesystem import open_fs

    fs, path = open_fs(target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def prepare_session(spark: SparkSession) -> None:
    """Ready any session for the jobs: ship the package, and send pages and files to Python in small batches.

    A batch size that the application was configured with is kept.
    """
    ship_package(spark)
    if not spark.sparkContext.getConf().contains(ARROW_BATCH_BYTES):
        spark.conf.set(ARROW_BATCH_BYTES, RECOMMENDED_CONF[ARROW_BATCH_BYTES])


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path that no earlier run used, under the shared work folder."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df.checkpoint()`` into the shared checkpoint folder, resolving that folder first."""
    work_root(df.sparkSession)
    return df.checkpoint()
