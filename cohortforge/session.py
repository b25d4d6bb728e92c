"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile
import threading

from pyspark.sql import SparkSession

# Settings the study jobs rely on. AQE re-plans joins from measured sizes (a side
# becomes a broadcast only below spark.sql.autoBroadcastJoinThreshold), coalesces
# small shuffle partitions and splits skewed join partitions at run time.
STUDY_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.maxFields": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cohortforge", extra: dict | None = None) -> SparkSession:
    """A session with the study settings; cluster jobs pass their own master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(STUDY_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    ``spark.checkpoint.dir`` names it on a cluster. Only a local-mode session
    without that setting gets a fresh folder of its own under the system
    temporary directory, since a machine-local folder is unreachable from other
    executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf_dir = tempfile.mkdtemp(prefix="cohortforge-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Python UDFs defined in the package are pickled by reference, so workers
    must import it. The package is zipped once per SparkContext from its
    installed location and added with ``addPyFile``, which copies it to every
    executor. Threads that fit models concurrently share one shipped copy.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(sc.applicationId)


def _ship(sc) -> None:
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    name = os.path.basename(root)
    out_dir = tempfile.mkdtemp(prefix="cohortforge-pkg-")
    path = os.path.join(out_dir, f"{name}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)


OUTPUT_DIR_CONF = "spark.cohortforge.outputDir"


def folder_tag(path: str) -> str:
    """A short name for the outputs that belong to one input folder."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written study tables, shared by all executors.

    ``spark.cohortforge.outputDir`` names the root; without it the tables go
    under the folder that ``spark.checkpoint.dir`` names, outside the subfolder
    that Spark makes there for each application, so that a later application
    finds them. Writers overwrite, so a rerun replaces earlier output instead of
    adding to it.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        root = shared.rstrip("/") + "/study-output"
    return "/".join([root.rstrip("/"), *parts])
