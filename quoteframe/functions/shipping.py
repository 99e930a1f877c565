"""Make this package importable by Python workers.

Pandas UDFs run in executor Python processes, which only see the driver's
code if it is installed there. :func:`ship_package` zips the package once per
SparkContext and hands it to ``addPyFile``, which distributes it.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    token = sc.applicationId
    if token in _shipped:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    parent = os.path.dirname(root)
    zip_dir = tempfile.mkdtemp(prefix="quoteframe-pkg-")
    zip_path = os.path.join(zip_dir, "quoteframe.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zip_path)
    _shipped.add(token)
