"""Spark session setup and distribution of code and models to the executors' Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

import setwright
from setwright.storage.files import FileSystem
from setwright.storage.scratch import get_application_folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def create_session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder for a command-line job, with the Spark UI disabled."""
    return SparkSession.builder.appName(f"setwright {name}").config(
        "spark.ui.enabled", "false"
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors without installing it there."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        path = f"{get_application_folder(spark)}/setwright-modules.zip"
        FileSystem(spark, path).write_bytes(path, _zip_package())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object. Its size must be bounded by parameters and must not grow with the data.

    Each worker reuses its copy across tasks, including any state that copy has loaded or cached.
    """
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def _zip_package() -> bytes:
    package_dir = Path(setwright.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
