"""What the streams remember: Spark's keyed state, kept on the executors' disks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The state lies on the executors' disks; after each batch only its changes are saved.
STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
         "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk instead of in memory."""
    before = {name: spark.conf.get(name, None) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def first_deliveries(activity: DataFrame) -> DataFrame:
    """Each event of the stream ``activity`` once, as first delivered, for a
    query in update mode.

    The state holds each event's first row and the time of the batch that brought it.
    All rows of a batch see the same current time, also when the batch is repeated
    after a failure, so an event is new exactly when the two times are equal.
    Copies may come at any time later, so no event leaves the state; pass only
    the columns that are needed.
    """
    timed = activity.select(F.struct(*activity.columns).alias("first"), F.current_timestamp().alias("since"))
    events = timed.groupBy("first.event_id").agg(F.min_by("first", "first.arrival_ts").alias("first"), F.min("since").alias("since"))
    return events.filter(F.col("since") == F.current_timestamp()).select("first.*")
