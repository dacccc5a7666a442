"""Session settings and the shared scratch folder.

Jobs run on whatever session the caller supplies. ``local_session`` is a
convenience for command-line runs and tests; ``scratch_dir`` resolves the
shared folder the cluster names in ``spark.checkpoint.dir``, which jobs use to
cut lineage and to stage files they write and read back.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime join
# strategy, partition coalescing, skew splitting) and UTC as session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per task for scans and shuffles on a cluster: large enough to
# amortise task overhead, small enough to sort and aggregate without heavy
# spilling on a typical executor core.
TARGET_PARTITION_BYTES = 256 << 20


def cluster_conf(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of stored data.

    The initial shuffle partition count is sized so that a shuffle of the
    whole input lands near ``target_bytes`` per partition; adaptive execution
    then coalesces small partitions and splits skewed ones at run time.
    """
    partitions = max(200, -(-input_bytes * 3 // target_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
    }


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "kontor") -> SparkSession:
    """A local session with the recommended settings (for tests and small runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("KONTOR_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). It
    is only invented when unset on a local master, as in tests; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="kontor-ckpt-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/kontor-{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet into a fresh scratch folder and read it back.

    For plans that pass over the same intermediate result several times (a
    sample, per-bucket counts, the final pass): each pass then scans stored
    columns instead of recomputing the upstream joins and shuffles, and the
    lineage stops here, so a lost executor costs a re-read, not a rerun.
    """
    path = scratch_dir(df.sparkSession, purpose) + "/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``kontor`` importable on executors (once per SparkContext).

    Operators that run Python on executors (Arrow batch walkers, vectorised
    UDFs, file writers) import this package there. The archive is built in the
    driver's own temporary folder; ``addPyFile`` then hands it to every
    executor, so it works whatever file system the cluster shares.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="kontor-pyfiles-"), "kontor.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("kontor", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
