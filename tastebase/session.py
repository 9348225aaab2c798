"""Session settings and durable scratch locations.

Jobs never pick a machine-local temporary folder on a cluster: durable
intermediate data goes below the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage.  Only a local-mode session with no
such setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Runtime settings every job relies on.  JSON documents with repeated keys are
# legal input (the last value wins, as in most JSON readers); AQE re-plans
# joins and splits skewed partitions at run time.
# Column names are compared exactly: a feed may carry both ``name`` and ``Name``.
# Python workers get rows in small batches, whatever the size of the stored pages.
RUNTIME_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def _ship_package_code() -> None:
    """Pickle this package's functions by value for Python workers.

    Workers then run the job's pandas functions even where the package is
    only on the driver's path (a notebook, a submitted script).
    """
    import tastebase
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(tastebase)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    _ship_package_code()
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tastebase",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local-mode session gets a new temporary folder; a cluster session must
    name shared storage and gets an error instead of a node-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="tastebase-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tastebase/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used where a plan is reused (ids assigned from a sorted layout, merge
    passes) so that recomputation after a lost executor reads the saved
    copy instead of re-running a non-deterministic upstream.
    """
    checkpoint_root(df.sparkSession)
    # Writing a reliable checkpoint runs the plan a second time unless it is
    # persisted; keep it only until the checkpoint files exist.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
