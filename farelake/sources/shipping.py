"""Make the library importable in Python workers, regardless of how the application was launched."""

import functools
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from farelake.sources.files import FileSystem
from farelake.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent.parent


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to the executors via shared scratch space."""
    if not _PACKAGE_DIR.is_dir():
        return  # Imported from an archive that `--py-files` has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
