"""Session-level helpers: the shared work folder and code for the executors."""

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own; a cluster
    session must name a shared folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tradelake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs with Arrow or pandas steps pickle functions of this package by
    reference, so workers must be able to import it.  The package is zipped
    once per application and added with ``addPyFile``, as ``--py-files``
    would on submission; Spark distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tradelake-pyfiles-")
    archive = os.path.join(folder, "tradelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(app)
