"""Distribute this package to the executors so that their Python workers can import it."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from dugout.storage import create_scratch_dir, write_bytes

_shipped_contexts = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        # A package imported from an archive has already been shipped by spark-submit.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_dir(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)
