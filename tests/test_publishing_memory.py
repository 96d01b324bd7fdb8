"""Tests that publishing sends files to Python workers in Arrow batches of a few megabytes."""

from pyspark.sql import functions as F

from spatecast.sinks import files
from spatecast.sinks.output import Output


def test_publish_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    original_store = files._store
    oversized_batches = spark.sparkContext.accumulator(0)

    def store_spy(folder, batches):
        return original_store(
            folder,
            (
                oversized_batches.add(batch.nbytes > 6 * 2**20) or batch
                for batch in batches
            ),
        )

    monkeypatch.setattr(files, "_store", store_spy)
    content = F.repeat(F.lit("é"), (2**19 + F.col("id")).cast("int")).alias("content")
    documents = spark.range(24, numPartitions=1).select(
        F.col("id").alias("watershed_id"), content
    )
    output = Output(spark, tmp_path)
    result_df = output.read_back(output.publish("page.html", documents)).selectExpr(
        "watershed_id", "length(content)"
    )
    assert sorted(result_df.collect()) == [
        (watershed_id, 2**19 + watershed_id) for watershed_id in range(24)
    ]
    assert oversized_batches.value == 0
    assert (
        spark.sparkContext.getLocalProperty(
            "spark.sql.execution.arrow.maxBytesPerBatch"
        )
        is None
    )
