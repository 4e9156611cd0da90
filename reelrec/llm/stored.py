"""Intermediate tables written once to the shared checkpoint folder."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelrec.session import work_dir


def new_folder(spark, name: str) -> str:
    """A path in the shared work folder that no other run uses."""
    return f"{work_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again.

    Cuts the lineage, so a lost executor costs a read and not a recomputation,
    and lets adaptive execution split skewed joins against the table.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over a task's batches, after which the worker gives free memory back.

    Arrow keeps what it has freed for later use.  Workers wait for the next stage
    between tasks, and there are more of them than run at a time.
    """

    @functools.wraps(function)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run
