"""Jobs that maintain the version history (SCD Type 2) of each gauge day for point-in-time queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.functions.dates import get_day_start, get_run_date, run_zone_date
from spatecast.operators import revisions
from spatecast.operators.merging import DAY_KEYS
from spatecast.plans.inputs import Inputs
from spatecast.plans.intake import ingest_new_readings
from spatecast.runtime import materialize, short_lived_copies
from spatecast.settings import DEFAULT_CUTOFF, DEFAULT_RUN_AT
from spatecast.sinks.output import Output
from spatecast.sinks.tables import StoredTable

_LEDGER = "revision_files_taken"


def _revisions_table(output: Output) -> StoredTable:
    return output.table("gauge_revisions", DAY_KEYS)


class RevisionHistory:
    """Persisted version history of the daily values derived from the gauge readings in ``data``."""

    def __init__(self, data: Inputs, output: Output):
        self.data = data
        self.table = _revisions_table(output)

    @property
    def label(self) -> str | None:
        return self.table.label

    def start(self, readings: DataFrame, label: str) -> None:
        """Overwrite the history with the versions built from ``readings``."""
        self.table.replace(
            revisions.versions(revisions.sums_by_landing_date(readings)), label
        )

    def enter(self, sums: DataFrame, label: str = "") -> None:
        """Upsert the versions built from one landing date's ``sums`` and close the versions they supersede.

        Only storage periods containing a changed date are read or written. The update is atomic and
        idempotent: replaying a landing date at any later time does not duplicate data.
        """
        self.table.upsert(
            revisions.apply_revisions(self.table.read(sums.select(*DAY_KEYS)), sums),
            label,
        )

    def update(self, readings: DataFrame, label: str) -> None:
        """Apply each landing date in ``readings`` in order, including all other readings that landed on that date."""
        landing_date = run_zone_date("landed_at")
        if not (
            days := sorted(
                day
                for (day,) in readings.select(landing_date)
                .dropna()
                .distinct()
                .collect()
            )
        ):
            return
        recent = self.data.table("gauge_readings").filter(
            F.col("landed_at") >= F.lit(get_day_start(days[0]))
        )
        with short_lived_copies():
            sums = materialize(
                revisions.sums_by_landing_date(recent.filter(landing_date.isin(days))),
                "valid_from",
            )
            for day in days:
                self.enter(
                    sums.filter(F.col("valid_from") == F.lit(day)),
                    label if day == days[-1] else "",
                )


def gauge_revision_history(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF.date(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write every version of each gauge day with its validity interval.

    A new history is initialized from the readings that landed before ``cutoff``. Each later landing date is applied
    as one update. Daily runs with the same ``out_dir`` process only the landing dates found in new files.
    """
    data = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    history = RevisionHistory(data, output)
    if history.label is None:
        ingest_new_readings(
            data, output, _LEDGER, history, landed_before=get_day_start(cutoff)
        )
    ingest_new_readings(data, output, _LEDGER, history, landed_before=None)
    return history.table.read().drop("landed")


def gauge_revision_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date.min,
    last: date = date.max,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize how often late-arriving readings changed a day's level or flood stage, per watershed and year.

    This indicates the reliability of a gauge's latest levels, which every forecast starts from. The revision history
    in ``out_dir`` is updated, then only the storage periods covering ``first`` to ``last`` are read.
    """
    data = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    history = RevisionHistory(data, output)
    ingest_new_readings(data, output, _LEDGER, history, landed_before=None)
    return revisions.compare_first_to_latest(
        history.table.read_between(first, last), data.watersheds
    )


def gauge_days_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    first: date = date.min,
) -> DataFrame:
    """Return the daily values as of the date of ``run_at``, from the revision history in ``out_dir``.

    Dates before ``first`` are excluded, and their storage periods are pruned.
    """
    return revisions.as_of(
        _revisions_table(Output(spark, out_dir)).read_between(first),
        get_run_date(run_at),
    )
