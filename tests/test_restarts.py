"""Tests that incremental jobs produce the same table regardless of batching, reruns or interruptions."""

from datetime import timedelta

import pyarrow.parquet as pq

from spatecast.operators.merging import DAY_KEYS
from spatecast.plans import uploads, weather
from spatecast.plans.inputs import Inputs
from spatecast.plans.resume import forecast_run_resume
from spatecast.sinks.output import Output
from tests import awkward_network as net
from tests.builders import NOON
from tests.compare import assert_same_rows, run_reference_sql


def read_latest_output(out_dir, table_name: str):
    return pq.read_table(max((out_dir / "tables" / table_name).iterdir()))


def test_merge_uploads_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    uploads.gauge_upload_upsert(
        spark, net.write(tmp_path / "data", gauge_uploads=[]), out_dir=tmp_path
    )
    table = Output(spark, tmp_path).table("gauge_corrected", DAY_KEYS)
    uploads_df = Inputs(spark, awkward_dir).table("gauge_uploads")
    is_newer = uploads_df["landed_at"] > NOON + timedelta(minutes=1)
    for batch in (
        uploads_df.filter(is_newer),
        uploads_df.filter(~is_newer),
        uploads_df,
    ):
        uploads.merge_uploads(table, batch)
    assert read_latest_output(tmp_path, "gauge_corrected").num_rows == 0
    assert_same_rows(
        table.read().drop("landed_at"),
        run_reference_sql("gauge_upload_upsert", awkward_dir),
    )


def test_daily_rerun_overwrite_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result_df = weather.daily_rerun_overwrite(spark, awkward_dir, out_dir=tmp_path)
    assert_same_rows(result_df, run_reference_sql("daily_rerun_overwrite", awkward_dir))
