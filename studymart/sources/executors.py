"""Support for Python code on executors: package distribution and file system access."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyarrow import fs
from pyspark.sql import SparkSession

import studymart
from studymart.sources.folders import output_folder, unique_suffix

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems Arrow supports.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_ship_lock = threading.Lock()
_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(studymart.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = output_folder(spark)
        archive_name = f"studymart-{unique_suffix()}.zip"
        folder.create_file(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / archive_name).qualified())
        _contexts_with_library.add(spark.sparkContext)


def arrow_can_open(uri: str) -> bool:
    return uri.partition(":")[0] in _ARROW_SCHEMES


def resolve_arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")
