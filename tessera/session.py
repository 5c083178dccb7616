"""Session construction and shared working folders.

Jobs that write intermediate or final tables put them under the folder the cluster names in
``spark.checkpoint.dir``. On a local master with no such setting a fresh folder is created, so
tests and single-machine runs work without configuration; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and a UTC session clock."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` from the session, or the folder already registered with
    ``setCheckpointDir``. When neither exists and the master is local, a new folder is made and
    registered as the checkpoint folder; a cluster must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext._jsc.sc().getCheckpointDir()
    if root:
        if not registered.isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if registered.isDefined():
        return registered.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can list a local folder."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_dir(path: str) -> bool:
    """Whether ``path`` is a folder on this machine."""
    return os.path.isdir(local_path(path))


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file on whatever file system the path names."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file on whatever file system the path names."""
    fs, jpath = _fs(spark, path)
    source = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    """(number, committed) for every ``v<number>`` folder under ``table_dir``."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/_COMMITTED")
            out.append((int(name[1:]), bool(fs.exists(marker))))
    return sorted(out)


def run_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The folder one run of a job writes into; always a folder that does not exist yet.

    Without ``out_dir`` it is a new folder under the shared root. With ``out_dir`` it is the next
    version ``out_dir/v<n>``: a rerun never deletes or rewrites earlier output, it publishes a
    new version that replaces the old one for readers of :func:`latest_run`.
    """
    if out_dir is None:
        return work_dir(spark, name)
    taken = [n for n, _ in _versions(spark, out_dir)]
    return f"{out_dir.rstrip('/')}/v{(max(taken) + 1) if taken else 1}"


def commit_run(spark: SparkSession, run: str) -> str:
    """Mark a run folder complete; readers only see committed runs."""
    fs, _ = _fs(spark, run)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(f"{run}/_COMMITTED"), False).close()
    return run


def committed_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """All committed versions under ``out_dir``, the oldest first."""
    return [f"{out_dir.rstrip('/')}/v{n}" for n, ok in _versions(spark, out_dir) if ok]


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """The newest committed version under ``out_dir``."""
    done = [n for n, ok in _versions(spark, out_dir) if ok]
    if not done:
        raise FileNotFoundError(f"no committed run under {out_dir}")
    return f"{out_dir.rstrip('/')}/v{done[-1]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Jobs that run Python functions on executors need the package there. It is zipped into a new
    temporary folder of the driver process; ``addPyFile`` sends it to every executor, as
    ``--py-files`` would at submit time, whatever file system the shared folder is on.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.abspath(tempfile.mkdtemp(prefix="tessera-package-")), "tessera_package.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
