"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from adtally.storage.folders import write_bytes
from adtally.storage.scratch import make_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to executors, once per SparkContext.

    Does nothing if the package was loaded from a ``--py-files`` archive.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    zip_path = (
        f"{make_scratch_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    )
    sc.addPyFile(write_bytes(spark, zip_path, buffer.getvalue()))
    _shipped_contexts.add(sc)
