"""Monitor the gauge feed and raise an alert when a gauge stops reporting water levels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.functions.dates import utc_date
from spatecast.operators import silences
from spatecast.operators.joins import union_tables
from spatecast.operators.silences import SESSION_COLUMNS
from spatecast.runtime import materialize, short_lived_copies
from spatecast.settings import DEFAULT_RUN_AT
from spatecast.sinks.output import Output
from spatecast.sources.tables import stream_table
from spatecast.streaming.batches import FILES_PER_BATCH, consume_stream

# The slowest gauges report weekly, so allow one week plus a one-day grace period.
SILENCE_TIMEOUT = timedelta(hours=192)

_ALERT_KEYS = ["watershed_id", "date", "last_delivery"]
_ALERT_SCHEMA = """watershed_id bigint, first_delivery timestamp_ltz, last_delivery timestamp_ltz, last_observed date,
    resumed_at timestamp_ltz, status string, date date"""


class StaleGaugeMonitor:
    """Maintain the ``alerts`` table and the ``state`` used to update it, based on event time rather than the clock.

    The state has three kinds of rows: each watershed's ``latest`` session, deliveries ``held`` because they are later
    than ``run_at``, and the alert updates from the last step (``news``). The state is written first, so the next step
    publishes the updates of an interrupted one. An alert is ``withdrawn`` if an out-of-order file invalidates it.
    """

    def __init__(self, output: Output, timeout: timedelta, run_at: datetime):
        if timeout <= timedelta(0):
            raise ValueError("The patience must be positive.")
        self.patience = timeout
        self.run_at = F.lit(run_at)
        self.alerts = output.table("gauge_silences", _ALERT_KEYS, _ALERT_SCHEMA)
        self.state = output.table(
            "gauge_silences_state",
            schema=f"{_ALERT_SCHEMA}, kind string, as_of timestamp_ltz",
        )

    def take(self, readings: DataFrame) -> None:
        """Process ``readings`` and advance event time to their latest timestamp. This operation is idempotent."""
        timestamps = readings.select("landed_at").union(
            self.state.read().select("as_of")
        )
        (latest_micros,) = timestamps.agg(F.unix_micros(F.max("landed_at"))).first()
        if latest_micros is not None:
            self._step(
                silences.deliveries(readings),
                F.least(F.timestamp_micros(F.lit(latest_micros)), self.run_at),
            )

    def finish(self) -> None:
        """Advance event time to ``run_at``, so alerts are raised even if the entire feed has stopped."""
        self._step(self.state.read().select(*SESSION_COLUMNS).limit(0), self.run_at)

    def _publish(self) -> None:
        if (label := self.state.label) != self.alerts.label:
            self.alerts.upsert(
                self.state.read().filter("kind = 'news'").drop("kind", "as_of"), label
            )

    def _step(self, new_deliveries: DataFrame, as_of: Column) -> None:
        self._publish()
        state = self.state.read()
        latest, deferred = (
            state.filter(F.col("kind") == kind).drop("kind", "as_of")
            for kind in ("latest", "held")
        )
        is_due = F.col("first_delivery") <= self.run_at
        with short_lived_copies():
            pending_deliveries = new_deliveries.unionByName(
                deferred.select(*SESSION_COLUMNS)
            )
            new_sessions = materialize(
                silences.merge_sessions(
                    pending_deliveries.filter(is_due), self.patience
                )
            )
            stored_sessions = latest.unionByName(self._reopened(new_sessions, latest))
            sessions = silences.merge_sessions(
                union_tables([new_sessions, stored_sessions]), self.patience
            )
            alert_cols = {
                "status": silences.alert_status(as_of, self.patience),
                "date": utc_date("last_delivery"),
            }
            sessions = materialize(sessions.withColumns(alert_cols))
            old_alerts, new_alerts = (
                df.filter("status IS NOT NULL") for df in (stored_sessions, sessions)
            )
            withdrawn = old_alerts.join(
                new_alerts, _ALERT_KEYS, "left_anti"
            ).withColumn("status", F.lit("withdrawn"))
            rows_by_kind = {
                "latest": sessions.filter("resumed_at IS NULL"),
                "held": pending_deliveries.filter(~is_due).distinct(),
                "news": new_alerts.subtract(old_alerts).unionByName(withdrawn),
            }
            new_state = union_tables(
                df.withColumns({"kind": F.lit(kind), "as_of": as_of})
                for kind, df in rows_by_kind.items()
            )
            self.state.replace(new_state, str(int(self.state.label or 0) + 1))
        self._publish()

    def _reopened(
        self, new_sessions: DataFrame, latest_sessions: DataFrame
    ) -> DataFrame:
        """Return the closed alerts of watersheds with an out-of-order delivery that predates their latest session."""
        starts = latest_sessions.select(
            "watershed_id", F.col("first_delivery").alias("latest_start")
        )
        out_of_order_ids = (
            new_sessions.join(starts, "watershed_id")
            .filter("first_delivery < latest_start")
            .select("watershed_id")
        )
        return self.alerts.read(out_of_order_ids).filter("status = 'closed'")


def stream_gauge_silences(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout: timedelta = SILENCE_TIMEOUT,
    run_at: datetime = DEFAULT_RUN_AT,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise an alert when a gauge reports no level for longer than ``timeout``, and close it when reporting resumes.

    Readings that arrived after ``run_at`` are deferred to a later run. Do not change ``timeout`` for an ``out_dir``.
    """
    output = Output(spark, out_dir)
    monitor = StaleGaugeMonitor(output, timeout, run_at)
    readings = stream_table(spark, data_dir, "gauge_readings", files_per_batch)
    consume_stream(
        readings, output, "gauge_silences", lambda batch, _: monitor.take(batch)
    )
    monitor.finish()
    return silences.silence_report(monitor.alerts.read(), run_at)
