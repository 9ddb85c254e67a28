"""Replay stored tables as streams to backfill a streaming job or test it on historical data."""

from collections import deque
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.sequencing import with_service_period
from tillworks.scratch import new_scratch_path
from tillworks.sources.files import Folder
from tillworks.sources.store import Store
from tillworks.sources.topic import read_parquet_stream
from tillworks.streaming.batches import TRIGGER_NO_DELAY

DELIVERIES_SETTING = "spark.tillworks.replay.deliveries"


class Replay:
    """Replay a DataFrame as a file stream, delivering one ``period`` partition at a time to ``stream``."""

    def __init__(self, df: DataFrame, num_periods: int | None = None):
        spark = df.sparkSession
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        df.write.partitionBy("period").parquet(f"{self._folder.path}/waiting")
        self._folder.make_folder("delivered")
        self._waiting = deque(range(num_periods or _get_delivery_count(spark)))
        self._interludes: dict[int, Callable[[], None]] = {}
        self.topic = f"{self._folder.path}/delivered"
        self.stream = read_parquet_stream(spark, self.topic, df.drop("period").schema)

    @classmethod
    def in_any_order(cls, df: DataFrame) -> "Replay":
        return cls(
            df.selectExpr(
                "*", f"int(rand(0) * {_get_delivery_count(df.sparkSession)}) AS period"
            )
        )

    @classmethod
    def in_queue_order(cls, orders: DataFrame) -> "Replay":
        return cls.by_value(orders, "seq", compute_delivery_boundaries(orders, "seq"))

    @classmethod
    def by_value(
        cls, df: DataFrame, value_expr: str, boundaries: Sequence[int]
    ) -> "Replay":
        boundary_flags = [
            (F.expr(value_expr) >= boundary).cast("int") for boundary in boundaries
        ]
        return cls(df.withColumn("period", sum(boundary_flags, F.lit(0))))

    @classmethod
    def in_service_order(cls, messages: DataFrame) -> "Replay":
        return cls(
            with_service_period(
                messages,
                compute_delivery_boundaries(messages, "unix_micros(arrival_ts)"),
            )
        )

    @classmethod
    def with_interlude(
        cls, messages: DataFrame, cutoff_micros: int, callback: Callable[[], None]
    ) -> "Replay":
        """Replay in service order, calling ``callback`` once all rows due before ``cutoff_micros`` are processed."""
        boundaries = sorted(
            [
                *compute_delivery_boundaries(messages, "unix_micros(arrival_ts)"),
                cutoff_micros,
            ]
        )
        replay = cls(with_service_period(messages, boundaries), len(boundaries) + 1)
        replay._interludes[boundaries.index(cutoff_micros) + 1] = callback
        return replay

    def deliver(self) -> bool:
        """Publish the next period atomically by renaming its directory. Return False if none remain."""
        if not self._waiting:
            return False
        period = self._waiting.popleft()
        if period in self._interludes:
            self._interludes[period]()
        if self._folder.exists(f"waiting/period={period}"):
            self._folder.rename(
                f"waiting/period={period}", f"delivered/period={period}"
            )
        return True

    def delivered(self) -> DataFrame:
        """Return the rows delivered so far as a batch DataFrame."""
        reader = self.stream.sparkSession.read.schema(self.stream.schema)
        return reader.parquet(self.topic, recursiveFileLookup=True)


def run_replay(
    query: StreamingQuery, *replays: Replay, deliveries: int | None = None
) -> None:
    """Feed the next ``deliveries`` periods (all by default) to a running query, then stop it."""
    try:
        for _ in count() if deliveries is None else range(deliveries):
            if not any([replay.deliver() for replay in replays]):
                break
            query.processAllAvailable()
    finally:
        query.stop()


def replay_with_restart(
    start_query: Callable[..., StreamingQuery], store: Store, *replays: Replay
) -> Store:
    """Process one delivery, restart the query from persisted state only, and process the rest.

    ``start_query`` takes the replayed streams, a store and a ``trigger``. Returns the final store.
    """
    streams = [replay.stream for replay in replays]
    run_replay(
        start_query(*streams, store, trigger=TRIGGER_NO_DELAY), *replays, deliveries=1
    )
    reopened_store = Store(store.spark, store.folder.path)
    run_replay(
        start_query(*streams, reopened_store, trigger=TRIGGER_NO_DELAY), *replays
    )
    return reopened_store


def create_empty_store(spark: SparkSession, path: str | None) -> Store:
    """Create an empty store. A replay starts from the first row, so it cannot append to existing output."""
    store = Store(spark, path)
    if store.version:
        raise FileExistsError(f"{path} already holds the output of another run")
    return store


def _get_delivery_count(spark: SparkSession) -> int:
    return int(spark.conf.get(DELIVERIES_SETTING, "3"))


def compute_delivery_boundaries(df: DataFrame, value_expr: str) -> Sequence[int]:
    """Return the quantiles of ``value_expr`` that split the rows into deliveries of roughly equal size."""
    num_deliveries = _get_delivery_count(df.sparkSession)
    probabilities = [i / num_deliveries for i in range(num_deliveries)]
    quantiles = df.agg(
        F.percentile_approx(F.expr(value_expr), probabilities, 100 * num_deliveries)
    ).collect()[0][0]
    return (quantiles or [])[1:]
