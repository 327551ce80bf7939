"""Session helpers: a configured local session and shipping this package to executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC session time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("hexfleet")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make ``hexfleet`` importable in executor Python workers (once per application).

    Stages that run pandas code on executors (the isolation forest, stateful
    stream alerts) pickle functions from this package by reference.  On a
    cluster the package is part of the deployment (``spark-submit --py-files``
    or an installed wheel); a local session gets it zipped and distributed with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    import hexfleet

    root = os.path.dirname(os.path.dirname(os.path.abspath(hexfleet.__file__)))
    staging = tempfile.mkdtemp(prefix="hexfleet-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "hexfleet"), "zip", root_dir=root, base_dir="hexfleet")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
