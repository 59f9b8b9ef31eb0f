"""Session settings the jobs are written for."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the plans rely on: UTC days, adaptive execution with skew-join
# splitting and partition coalescing, no web UI, and JSON parsing that
# accepts repeated keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A payload that repeats a key is still valid JSON; without this, parsing
    # it fails and the event would be quarantined as corrupt.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "twinflow",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_broadcasts(*sessions: SparkSession, limit: int = -1) -> Iterator[None]:
    """Meanwhile, joins only broadcast tables of up to ``limit`` bytes; -1: none.

    Every broadcast goes through the driver, and a sync batch has dozens of joins. A limit
    above 0 holds for compressed files, so the rows of stored tables can be many times larger.
    """
    name, before = "spark.sql.autoBroadcastJoinThreshold", []
    try:
        for session in sessions:
            before.append((session, session.conf.get(name)))
            if session._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() > limit:
                session.conf.set(name, str(limit))
        yield
    finally:
        for session, value in reversed(before):
            session.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored intermediate tables, outputs, streaming checkpoints and state
    versions live below it. On a cluster it must be set by whoever runs the
    job. Only a local-mode session without the setting (a laptop or a test)
    gets a fresh scratch folder of its own, recorded in the session so that
    every job of the session uses the same one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc.sc()
        opt = jsc.getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="twinflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root


def stage(df, folder: str):
    """Write ``df`` as Parquet to ``folder`` and continue from the stored rows.

    Used where many branches of one plan read the same derived table: they
    then scan the stored columns they need instead of re-running the
    derivation, the plans that follow stay small, and a lost executor
    recomputes from the stored rows, not from the raw log. ``folder`` must
    lie below :func:`checkpoint_root` (see :func:`stage_folder`).
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this library created, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage_folder(spark: SparkSession, run_id: str) -> str:
    """Folder of one run's intermediate tables, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/twinflow-stage/{run_id}"
