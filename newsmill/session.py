"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "newsmill", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration: it must name shared storage.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs of jobs that write (corpus partitions, ledgers, exports, stream
    sinks and checkpoints) go below it.  When it is unset and Spark runs in
    local mode, a fresh local folder is created and registered instead; on a
    cluster an unset checkpoint folder is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        path = tempfile.mkdtemp(prefix="newsmill-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/newsmill/{label}-{uuid.uuid4().hex[:12]}"


def is_local_uri(uri: str) -> bool:
    """True for file: URIs and plain paths, which Python code in tasks can
    open directly when the folder is mounted on every machine."""
    return uri.startswith("file:") or "://" not in uri


def local_path(uri: str) -> str:
    """Filesystem path of a file: URI (paths without a scheme pass through)."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    return uri


def ensure_local_dir(uri: str) -> str:
    """Create a local folder for a file: URI and return its path."""
    path = local_path(uri)
    os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in every Python worker of the session.

    The package is zipped once per application into the shared folder and
    added with ``addPyFile``, so executors import it whatever their working
    directory or environment.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    package = os.path.dirname(os.path.abspath(__file__))
    shared = shared_dir(spark)
    if is_local_uri(shared):
        target = ensure_local_dir(f"{shared.rstrip('/')}/newsmill/packages")
    else:
        # addPyFile serves a file from the driver to every executor, so the
        # archive only has to exist on the driver.
        target = tempfile.mkdtemp(prefix="newsmill-package-")
    archive = os.path.join(target, f"newsmill-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
