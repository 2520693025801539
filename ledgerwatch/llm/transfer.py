"""Broadcast models to tasks and run functions with large Arrow input and output.

Spark fills a Python worker's socket with input while the worker is busy writing output. Once the
worker's receive buffer overflows, some Linux kernels also drop the acknowledgements of that output,
and the two sides deadlock. Reading any input resolves the stall.
"""

import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from threading import Event, Lock

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]


class _CloudpickleWrapper:
    """Serialize with cloudpickle, like a task closure. Broadcasts pickle classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model. Workers load it once and don't need the library installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def prefetch_on_stall(
    batches: Batches, patience: float = 1.0
) -> Iterator[pa.RecordBatch]:
    """Yield the batches, prefetching one whenever none is requested for `patience` seconds.

    The timeout doubles with each buffered batch, which keeps the buffer small for slow consumers.
    """
    batches, buffer, read_lock, finished = iter(batches), deque(), Lock(), Event()
    request_count = 0

    def run_watchdog() -> None:
        last_request_count = None
        while not finished.wait(patience * 2 ** len(buffer)):
            with read_lock:
                if last_request_count == request_count:
                    buffer.extend(islice(batches, 1))
                last_request_count = request_count

    def next_batch() -> pa.RecordBatch | None:
        nonlocal request_count
        with read_lock:
            request_count += 1
            return buffer.popleft() if buffer else next(batches, None)

    with ThreadPoolExecutor(max_workers=1) as pool:
        watchdog = pool.submit(run_watchdog)
        try:
            while (batch := next_batch()) is not None:
                yield batch
        finally:
            finished.set()
    watchdog.result()


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `rows.mapInArrow(compute, schema)` with the input wrapped in `prefetch_on_stall`."""
    return rows.mapInArrow(lambda batches: compute(prefetch_on_stall(batches)), schema)
