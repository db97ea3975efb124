"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for folders read only after the write completes.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_application_folders: dict[tuple[str, str], str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the paths of the folders exactly ``depth`` levels below ``path``."""
    if not depth:
        return [path]
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    names = [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return [
        subfolder
        for name in names
        for subfolder in list_subfolders(spark, f"{path}/{name}", depth - 1)
    ]


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, valid until the scratch scope or application ends.

    The path is under ``spark.checkpoint.dir``, so it is accessible to all executors and its data
    survives executor loss.
    """
    return f"{_scratch_scope.get() or _get_application_folder(spark)}/{uuid4().hex}"


class ScratchFolder:
    """A new scratch folder that the caller can delete before the scope or application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_scratch_path(spark)

    def free(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created within the context on exit. Required for long-running jobs."""
    scratch = ScratchFolder(spark)
    reset_token = _scratch_scope.set(scratch.path)
    try:
        yield
    finally:
        _scratch_scope.reset(reset_token)
        scratch.free()


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_checkpoint_root(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = f"{root}/chaintally-{uuid4().hex}"
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chaintally-"))
    return sc.getCheckpointDir()
