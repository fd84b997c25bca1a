"""Arrow batching and broadcast helpers that limit memory use in Python workers."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Several copies of each batch are held off-heap, where executor memory is limited.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


class BroadcastValue(Generic[Value]):
    """A broadcast dataclass of bounded size. Its class is pickled with the closures that use it."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._type = type(value)
        self._fields = spark.sparkContext.broadcast(vars(value))

    @property
    def value(self) -> Value:
        return self._type(**self._fields.value)

    def release(self) -> None:
        self._fields.destroy()
