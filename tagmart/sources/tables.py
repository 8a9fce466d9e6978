"""Reading the project's tables and storing keyed and derived tables on plain Parquet.

Without a transactional table format, replacement is made all-or-nothing by writing every new state of a table to
its own version folder. A version is committed once Spark's output committer has written its ``_SUCCESS`` marker,
and readers only ever see the newest committed version, so a partly written state is never visible. Nothing is
overwritten in place and nothing is deleted: a stopped write leaves an uncommitted folder that later writes skip.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

VERSION_DIR = re.compile(r"^v=(\d{6,})(?:_(.*))?$")
SUCCESS_MARKER = "_SUCCESS"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the project's Parquet tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``, or the SparkContext's checkpoint folder). Only a local-mode
    session without one gets a fresh private folder; on a cluster a machine-local folder would be wrong, so the
    setting is required there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        # A single-machine session has no shared storage to name; give it a private folder of its own.
        path = tempfile.mkdtemp(prefix="tagmart-work-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tagmart/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so a lost executor loses nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


class _Fs:
    """Minimal Hadoop FileSystem access through the session, so paths work on any Hadoop-compatible store."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.root = self._path_cls(path)
        self.fs = self.root.getFileSystem(conf)

    def children(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root) if s.isDirectory()]

    def exists(self, *parts: str) -> bool:
        p = self.root
        for part in parts:
            p = self._path_cls(p, part)
        return bool(self.fs.exists(p))


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    path: str


class VersionedTable:
    """A table stored as numbered, immutable version folders ``v=NNNNNN_<label>``; the newest committed one is current.

    ``label`` records what a version applied (for example the ingest dates of a Bronze load), which lets a stopped
    job resume exactly where the last committed version ends.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = _Fs(spark, self.path)

    def _all(self) -> list[Version]:
        found = []
        for name in self._fs.children():
            m = VERSION_DIR.match(name)
            if m:
                found.append(Version(int(m.group(1)), m.group(2) or "", f"{self.path}/{name}"))
        return sorted(found, key=lambda v: v.number)

    def committed(self) -> list[Version]:
        return [v for v in self._all() if self._fs.exists(v.path.rsplit("/", 1)[1], SUCCESS_MARKER)]

    def current(self) -> Version | None:
        done = self.committed()
        return done[-1] if done else None

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(cur.path)

    def commit(self, df: DataFrame, label: str = "") -> Version:
        """Write ``df`` as the next version; it becomes current only once completely written."""
        if label and not re.fullmatch(r"[0-9A-Za-z.,=-]*", label):
            raise ValueError(f"unsafe version label {label!r}")
        existing = self._all()
        number = (existing[-1].number + 1) if existing else 0
        name = f"v={number:06d}" + (f"_{label}" if label else "")
        target = f"{self.path}/{name}"
        df.write.mode("errorifexists").parquet(target)
        return Version(number, label, target)


def overwrite_table(df: DataFrame, path: str, label: str = "") -> DataFrame:
    """Replace a derived table with ``df`` as one new committed version and return the stored result."""
    table = VersionedTable(df.sparkSession, path)
    version = table.commit(df, label)
    return df.sparkSession.read.parquet(version.path)
