"""Make this package importable in Python workers, wherever the driver runs from."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from vidlake.sinks.files import HadoopFs
from vidlake.sinks.workspace import work_dir

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package once per application and add it to the workers' path.

    The archive is written to the shared work folder, not a machine-local one.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    target = f"{work_dir(spark, 'package')}/vidlake.zip"
    HadoopFs(spark, target).write_bytes(target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
