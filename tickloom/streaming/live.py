"""Run the full streaming pipeline concurrently, each job on its own trigger.

    snapshots -> publisher -> topic -> Bronze -> Silver -> Gold -> recent bars, notices
    recent bars -> alert worker -> statuses, outbox, alert log -> recent alerts
    recent bars, recent alerts -> dashboard -> candles, cards

The worker and the dashboard read only the small tables of recent rows, so their cost does not grow
with the history. They run on a timer rather than on new bars, because a coin's status also changes
when its data stops arriving. Small tables are overwritten in place, so their storage stays bounded.
"""

import math
import threading
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.defaults import CHECK_INTERVAL, PUBLISH_INTERVAL, REFRESH_INTERVAL
from tickloom.plans.alerts.worker import Clock, next_check_time, run_cycle
from tickloom.plans.serving.dashboard import alert_cards, build_chart_candles
from tickloom.plans.serving.records import newest_alerts, newest_bars
from tickloom.sources import schemas
from tickloom.sources.publish import BatchId, Table
from tickloom.sources.streams import StreamJob
from tickloom.sources.tables import (
    load_bars,
    load_coins,
    load_snapshots,
    load_watchlists,
    table_path,
)
from tickloom.sources.workspace import new_run_dir
from tickloom.streaming.chain import GOLD, Warehouse
from tickloom.streaming.layers import start_publisher
from tickloom.streaming.notices import start_notices
from tickloom.streaming.replay import write_replay_batches, bucket_by_time

TABLES = (
    "recent_bars",
    "statuses",
    "outbox",
    "alert_log",
    "recent_alerts",
    "candles",
    "cards",
)


@dataclass(frozen=True)
class Cadence:
    """Trigger interval of each job, in seconds."""

    publish: float = PUBLISH_INTERVAL
    layers: float = 5
    check: float = CHECK_INTERVAL
    refresh: float = REFRESH_INTERVAL

    def faster(self, factor: float) -> "Cadence":
        return Cadence(**{job: seconds / factor for job, seconds in vars(self).items()})


def wall_clock(_bars: DataFrame) -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


class LiveSystem:
    """Context manager that runs all jobs; re-entering it resumes them from their checkpoints.

    `data_dir` holds the coins, the watchlists and, unless `snapshots` specifies another directory,
    the incoming snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse,
        cadence: Cadence = Cadence(),
        clock: Clock = wall_clock,
        topic: str | None = None,
        snapshots: str | None = None,
    ):
        self.queries: dict[str, StreamingQuery] = {}
        self._spark = spark
        self._data_dir = data_dir
        self._warehouse = warehouse
        self._cadence, self._clock = cadence, clock
        self._topic = topic or warehouse.path("topic_records")
        self._snapshots = snapshots or table_path(data_dir, "market_snapshots")
        self._tables = {name: warehouse.table(spark, name) for name in TABLES}
        self._tasks = {
            "alert_worker": self._check_alerts,
            "dashboard": self._refresh_dashboard,
        }
        # Serializes reads and overwrites of the small tables.
        self._turn = threading.Lock()
        self._stopping = threading.Event()
        self._updates: Counter[str] = Counter()
        self._last_inputs: dict[str, tuple] = {}

    def table(self, name: str) -> Table:
        """Return the table called `name`, which must be one of TABLES."""
        return self._tables[name]

    def __enter__(self) -> "LiveSystem":
        self._stopping.clear()
        try:
            self._start_layers()
            self._start_followers()
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_exc_info) -> None:
        self._stopping.set()
        for name in self._tasks:
            self._take_turn(name)
        while self.queries:
            self.queries.popitem()[1].stop()

    def catch_up(self) -> None:
        """Block until the alert log and the dashboard reflect all available snapshots."""
        for name, query in self.queries.items():
            if name in self._tasks:
                self._take_turn(name)
            else:
                query.processAllAvailable()
        self._raise_failures()

    def watch(self, seconds: float | None = None) -> None:
        """Monitor the jobs for `seconds`, or indefinitely if None, and raise any job failure."""
        deadline = math.inf if seconds is None else time.monotonic() + seconds
        while time.monotonic() < deadline:
            time.sleep(1)
            self._raise_failures()

    def _raise_failures(self) -> None:
        for query in self.queries.values():
            if failure := query.exception():
                raise failure

    def _job(self, source: str, table: str) -> StreamJob:
        return self._warehouse.job(source, table, self._cadence.layers)

    def _start_layers(self) -> None:
        job = self._warehouse.job(
            self._snapshots, "topic_records", self._cadence.publish
        )
        self.queries["publisher"] = start_publisher(
            self._spark, replace(job, target=self._topic)
        )
        source = self._topic
        for table, start_query in self._warehouse.layers.items():
            self.queries[table] = start_query(self._spark, self._job(source, table))
            source = self._warehouse.path(table)

    def _start_followers(self) -> None:
        spark = self._spark
        gold_path = self._warehouse.path(GOLD)
        coins_path = table_path(self._data_dir, "coins")
        self.queries["notices"] = start_notices(
            spark, self._job(gold_path, "notices"), coins_path
        )
        job = self._job(gold_path, "recent_bars")
        self._keep_newest("recent_bars", job, job.read_bars(spark), newest_bars)
        self._start_timer("alert_worker", self._cadence.check)

        self._job(gold_path, "alert_log").create_target(
            spark, StructType.fromDDL(schemas.ALERT_LOG)
        )
        job = self._job(self.table("alert_log").path, "recent_alerts")
        self._keep_newest(
            "recent_alerts", job, job.read(spark, schemas.ALERT_LOG), newest_alerts
        )
        self._start_timer("dashboard", self._cadence.refresh)

    def _keep_newest(
        self,
        name: str,
        job: StreamJob,
        df: DataFrame,
        get_latest: Callable[[DataFrame], DataFrame],
    ) -> None:
        table = self.table(name)

        def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            with self._turn:
                combined = (
                    batch_df.unionByName(table.read()) if table.exists else batch_df
                )
                table.replace(get_latest(combined).select(*batch_df.columns), batch_id)
                self._updates[name] += 1

        self.queries[name] = job.for_each_batch(df, merge_batch)

    def _start_timer(self, name: str, seconds: float) -> None:
        timer_df = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        job = self._warehouse.job("clock", name, seconds)
        self.queries[name] = job.for_each_batch(
            timer_df, lambda _df, _batch: self._take_turn(name)
        )

    def _take_turn(self, name: str) -> None:
        """Acquire the table lock, then run the task unless the system is stopping."""
        with self._turn:
            if not self._stopping.is_set():
                self._tasks[name]()

    def _check_alerts(self) -> None:
        def run_alert_cycle(bars: DataFrame, check_time: datetime | None) -> DataFrame:
            watchlists = load_watchlists(self._spark, self._data_dir)
            outputs = self.table("outbox"), self.table("alert_log")
            return run_cycle(
                watchlists, bars, lambda _: check_time, *outputs, self._coins()
            )

        if (recent_bars := self.table("recent_bars")).exists:
            self._redraw(
                "statuses",
                "recent_bars",
                run_alert_cycle,
                self._clock(recent_bars.read()),
            )

    def _refresh_dashboard(self) -> None:
        self._redraw(
            "candles",
            "recent_bars",
            lambda bars: build_chart_candles(bars, self._coins()),
        )
        self._redraw("cards", "recent_alerts", alert_cards)

    def _redraw(
        self, name: str, source: str, transform: Callable[..., DataFrame], *args
    ) -> None:
        """Recompute and overwrite a table, unless its source and `args` are unchanged."""
        inputs = (self._updates[source], *args)
        if self._last_inputs.get(name) != inputs and self.table(source).exists:
            self.table(name).replace(transform(self.table(source).read(), *args))
            self._last_inputs[name] = inputs

    def _coins(self) -> DataFrame:
        return load_coins(self._spark, self._data_dir)


def live_cadence_run(
    spark: SparkSession, data_dir: str, speed: float = 30, landings: int = 3
) -> DataFrame:
    """Replay stored snapshots through all jobs in batches and return the dashboard data.

    The result is every listed coin's candles, with the number of alerts logged for the coin. As
    the snapshots are historical, triggers fire `speed` times faster and alert checks use the bars'
    event time.
    """
    warehouse = Warehouse(new_run_dir(spark, "live"))
    snapshots = load_snapshots(spark, data_dir)
    input_dir = warehouse.path("market_snapshots")
    cadence = Cadence().faster(speed)
    batches = write_replay_batches(
        snapshots, bucket_by_time(snapshots, "polled_at", landings), input_dir
    )
    with LiveSystem(
        spark, data_dir, warehouse, cadence, next_check_time, None, input_dir
    ) as system:
        for _ in batches:
            system.catch_up()
    alert_log = system.table("alert_log").read(schemas.ALERT_LOG)
    alert_counts = alert_log.groupBy("coin_id").agg(count("*").alias("alert_count"))
    if system.table("candles").exists:
        candles = system.table("candles").read()
    else:
        candles = build_chart_candles(
            load_bars(spark, warehouse.root), load_coins(spark, data_dir)
        )
    return candles.join(alert_counts, "coin_id", "left").fillna({"alert_count": 0})
