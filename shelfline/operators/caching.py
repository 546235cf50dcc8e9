"""Intermediate tables that a job caches, and their release once its result is written."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

_held: ContextVar[list[DataFrame] | None] = ContextVar("held", default=None)


def cached(df: DataFrame) -> DataFrame:
    """Persist ``df``, until the end of the surrounding :func:`released` block if there is one."""
    held = _held.get()
    if held is not None:
        held.append(df)
    return df.persist()


@contextmanager
def released() -> Iterator[None]:
    """Release what is cached inside the block at its end. Results have to be written by then."""
    token = _held.set([])
    try:
        yield
    finally:
        for df in _held.get():
            df.unpersist()
        _held.reset(token)
