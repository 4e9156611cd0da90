"""Shared plumbing of the jobs: durable outputs written once and marked complete."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from reelrec import fs
from reelrec.operators.model import AlsParams, fit_als
from reelrec.session import job_dir
from reelrec.sources.tables import table_path

COMPLETE = "_COMPLETE"

_models: dict[tuple[str, str], ALSModel] = {}


def inputs_dir(spark: SparkSession, job: str, data_dir: str, tables: tuple[str, ...], *params: object) -> str:
    """Folder of one job's outputs for the current contents of ``tables`` and ``params``."""
    parts = [fs.fingerprint(spark, table_path(data_dir, t)) for t in tables]
    parts += [repr(p) for p in params]
    digest = hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{job_dir(spark, job, data_dir)}/{digest}"


def is_complete(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/{COMPLETE}")


def mark_complete(spark: SparkSession, path: str) -> None:
    fs.write_text(spark, f"{path}/{COMPLETE}", "")


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: dict[str, str] | None = None) -> DataFrame:
    """Write ``build()`` to ``path`` once, mark it complete, and read it back.

    Reading back cuts the lineage: later jobs start from files rather than
    recomputing, and a lost executor only costs a re-read.  A folder without
    its marker (an interrupted write) is written again.  ``partition_by`` maps
    partition columns to their types, restored on reading.
    """
    if not is_complete(spark, path):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/data")
        mark_complete(spark, path)
    stored = spark.read.parquet(f"{path}/data")
    for name, dtype in (partition_by or {}).items():
        stored = stored.withColumn(name, stored[name].cast(dtype))
    return stored


def stored_model(spark: SparkSession, path: str, train: Callable[[], DataFrame], params: AlsParams) -> ALSModel:
    """The model fitted on ``train()`` with ``params``, fitted once and saved at ``path``.

    The saved model is loaded back before use, so scoring reads factors from
    files instead of depending on the cached blocks of the fit.  Jobs in the
    same application share the loaded model.
    """
    key = (spark.sparkContext.applicationId, path)
    if key in _models:
        return _models[key]
    if not is_complete(spark, path):
        model = fit_als(train(), params)
        model.write().overwrite().save(f"{path}/model")
        mark_complete(spark, path)
    loaded = ALSModel.load(f"{path}/model")
    _models[key] = loaded
    return loaded


def one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    """A one-row result with an explicit schema."""
    return spark.createDataFrame([values], schema)
