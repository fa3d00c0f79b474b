"""Session-level helpers: where staged tables and checkpoints live, and
size-checked broadcasts.

Jobs write staged tables, checkpoints and outputs under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent
(a local session, as in tests) is a fresh private folder created for it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CONFIGURED: dict[str, str] = {}

# Raise this when a staged table's rows or columns change for the same input.
STAGED_FORMAT = 3

# Size up to which a derived table may be broadcast to every executor.
BROADCAST_BYTES = 128 << 20


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` from the session; when it is unset a fresh
    temporary folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _CONFIGURED:
        return _CONFIGURED[key]
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="lexspark-")
    d = d.rstrip("/")
    sc.setCheckpointDir(d + "/rdd")
    _CONFIGURED[key] = d
    return d


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, named by the given parts."""
    return "/".join([shared_dir(spark), *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one run of a job."""
    return job_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def input_tag(path: str) -> str:
    """Short stable tag of an input location, to keep per-input tables apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def broadcast_if_small(df: DataFrame, row_bytes: int | Column, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the table is proven small.

    ``row_bytes`` is the size of a row: a number where all rows are alike, else
    an expression that is summed over the table. ``n_rows`` may pass a count
    that is already known. Beyond BROADCAST_BYTES the table is returned
    unhinted and the join falls back to a shuffle join.
    """
    if isinstance(row_bytes, int):
        size = row_bytes * (df.count() if n_rows is None else n_rows)
    else:
        size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Zips the installed package into the shared folder and registers it with
    ``addPyFile``, once per SparkContext, as ``--py-files`` would. When the
    shared folder is not a local path, the package is expected to be
    installed on the executors already.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    base = shared_dir(spark)
    local = base.startswith("file:") or "://" not in base
    if local:
        root = os.path.dirname(os.path.abspath(__file__))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for dirpath, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(dirpath, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        data = buf.getvalue()
        folder = os.path.join(base.removeprefix("file:"), "pyfiles")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"lexspark-{hashlib.sha1(data).hexdigest()[:12]}.zip")
        if not os.path.exists(path):
            with open(path, "wb") as fh:
                fh.write(data)
        sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def input_files(spark: SparkSession, *paths: str) -> list[str]:
    """The files at the paths, each with its size and modification time; a
    missing path is an error."""
    found = []
    for path in paths:
        fs, p = _hadoop_path(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            found.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return sorted(found)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short tag of the current content of input files. A changed input gets a
    new tag, and so does a new STAGED_FORMAT, so tables staged by older code are
    not read."""
    parts = [f"format {STAGED_FORMAT}", *input_files(spark, *paths)]
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def publish(spark: SparkSession, write, path: str) -> bool:
    """Write a table once: ``write(tmp)`` fills a private folder, which is then
    renamed to ``path``. Returns False when another run published first (its
    copy is kept and ours is removed; we made it in this run)."""
    tmp = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
    write(tmp)
    fs, src = _hadoop_path(spark, tmp)
    _, dst = _hadoop_path(spark, path)
    parent = dst.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if fs.exists(dst) or not fs.rename(src, dst):
        fs.delete(src, True)
        return False
    return True


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
