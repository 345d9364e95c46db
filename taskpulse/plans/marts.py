"""Building and testing the stored marts.

``quality_test_suite`` runs the model tests over stored marts and keeps the
failing rows of every test.  ``build_all_marts`` is the entry point a
scheduler calls: it checks that event ids can be trusted, exposes the
staging models as views, stores both facts and the worker dimension, then
runs the tests.  A model whose build fails stops only the models that depend
on it; every test runs even when an earlier one fails.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators import quality, sinks
from taskpulse.plans import models
from taskpulse.plans.checks import id_integrity_gate
from taskpulse.session import default_output_root

log = logging.getLogger(__name__)

#: Models in build order, with the models each one needs.
MODEL_DEPENDENCIES = {
    "stg_tasks": (),
    "stg_task_events": (),
    "stg_workers": (),
    "fct_tasks": ("stg_tasks", "stg_task_events"),
    "fct_task_events": ("stg_task_events", "stg_tasks"),
    "dim_workers": ("stg_workers",),
}

#: Stored models; none is built when the id check fails.
MARTS = ("fct_tasks", "fct_task_events", "dim_workers")


class MartBuildError(RuntimeError):
    """Raised after a build in which some models failed or were blocked."""


def _root(spark: SparkSession, output_root: str | None) -> str:
    return (output_root or default_output_root(spark)).rstrip("/")


def ids_trusted(spark: SparkSession, source_dir: str) -> bool:
    """Whether the id check lets the marts be built."""
    gate = id_integrity_gate(spark, source_dir).first()
    if gate is not None and not gate["proceed"]:
        log.warning("event ids failed the integrity check: %s", gate.asDict())
        return False
    return True


def run_quality_suite(
    spark: SparkSession,
    fct: DataFrame,
    dim: DataFrame,
    workers: DataFrame,
    events: DataFrame,
    output_root: str,
) -> DataFrame:
    """Run every model test, store each test's failing rows as a new version
    under ``<output_root>/quality/<test>``, and return one row per test with
    its failure count and verdict."""
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = []
    for name, failing in quality.data_tests(fct, dim, workers, events, slices).items():
        try:
            path = sinks.write_version(failing(), f"{output_root}/quality/{name}")
            failures = spark.read.parquet(path).count()
        except Exception:  # a broken test is reported as failed; the others still run
            log.exception("data test %s could not run", name)
            failures = None
        rows.append((name, failures, failures == 0))
    result = spark.createDataFrame(rows, "test_name string, failures bigint, passed boolean")
    path = sinks.write_version(result, f"{output_root}/quality/_results")
    return spark.read.parquet(path)


def quality_test_suite(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Build and store the marts from a source folder, then run the tests
    over the stored tables.  Raises when the id check fails, as no mart can be
    trusted then."""
    root = _root(spark, output_root)
    if not ids_trusted(spark, source_dir):
        raise MartBuildError("event ids failed the integrity check; no mart was built")
    fct = models.build_fct_tasks(spark, source_dir, root)
    dim = models.build_dim_workers(spark, source_dir, root)
    return run_quality_suite(
        spark,
        fct,
        dim,
        models.staged_workers(spark, source_dir),
        models.staged_task_events(spark, source_dir),
        root,
    )


def build_all_marts(
    spark: SparkSession,
    source_dir: str,
    output_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage, build, store and test every mart; return rows per model.

    Staging models are temporary views.  The facts are stored partitioned by
    ``task_date`` and the worker dimension is rebuilt in full.  No mart is
    built when the id check says event ids cannot be trusted; if the check
    cannot run, only the facts, which need those ids, are skipped.  Models that
    fail or are skipped report NULL rows; with ``strict`` the job raises
    after everything that could run has run.
    """
    root = _root(spark, output_root)
    try:
        failed = set() if ids_trusted(spark, source_dir) else set(MARTS)
    except Exception:  # such as a missing source
        log.exception("the id check could not run")
        failed = {"fct_tasks", "fct_task_events"}

    builders = {
        "stg_tasks": lambda: sinks.materialize_view(models.staged_tasks(spark, source_dir), "stg_tasks"),
        "stg_task_events": lambda: sinks.materialize_view(models.staged_task_events(spark, source_dir), "stg_task_events"),
        "stg_workers": lambda: sinks.materialize_view(models.staged_workers(spark, source_dir), "stg_workers"),
        "fct_tasks": lambda: models.build_fct_tasks(spark, source_dir, root),
        "fct_task_events": lambda: models.build_fct_task_events(spark, source_dir, root),
        "dim_workers": lambda: models.build_dim_workers(spark, source_dir, root),
    }
    built: dict[str, DataFrame] = {}
    for name, needs in MODEL_DEPENDENCIES.items():
        if name in failed or any(n in failed for n in needs):
            failed.add(name)
            continue
        try:
            built[name] = builders[name]()
        except Exception:  # stop only the dependents of a failed model
            log.exception("model %s failed", name)
            failed.add(name)

    if "fct_tasks" in built and "dim_workers" in built:
        run_quality_suite(spark, built["fct_tasks"], built["dim_workers"], built["stg_workers"], built["stg_task_events"], root)

    counts = []
    for name in MODEL_DEPENDENCIES:
        counts.append((name, built[name].count() if name in built else None))
    if strict and failed:
        raise MartBuildError(f"models not built: {sorted(failed)}")
    return spark.createDataFrame(counts, "model string, rows bigint").select(
        "model", F.col("rows").cast("bigint").alias("rows")
    )
