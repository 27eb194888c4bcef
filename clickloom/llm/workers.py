"""Distribute code and vocabulary files to the Python workers on any cluster."""

import io
import os
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import Broadcast
from pyspark.sql import SparkSession

from clickloom.sources.files import Location
from clickloom.sources.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_to: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed on them."""
    if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    target = Location(spark, f"{new_scratch_folder(spark, 'code')}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(target))
    _shipped_to.add(spark.sparkContext)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the bytes of the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {default_name}"
            )
        path = f"file:{Path(os.environ['TOKENIZER_DIR'], default_name).resolve()}"
    return spark.sparkContext.broadcast(Location(spark, path).read_bytes())
