"""Tests that published files are read back in batches of a few megabytes."""

from dataclasses import dataclass

from pyarrow import fs

from spatecast.sinks.files import read_files
from spatecast.sinks.storage import SharedFolder


def test_read_files_limits_peak_task_memory(spark, tmp_path):
    @dataclass(frozen=True)
    class MemoryTrackingFolder(SharedFolder):
        def open(self, name: str):
            import tracemalloc

            # Start tracing after the first batch to exclude the module imports it triggers.
            if name == "4":
                tracemalloc.start()
            if name == "39":
                _, peak_bytes = tracemalloc.get_traced_memory()
                tracemalloc.stop()
                if not 0 < peak_bytes < 20 * 2**20:
                    raise MemoryError(f"The task held {peak_bytes} bytes.")
            return self.storage.open_input_file(f"{self.path}/{name}")

    for file_id in range(41):
        (tmp_path / str(file_id)).write_text("é" * (2**19 + file_id), encoding="utf-8")
    manifest_df = spark.range(41, numPartitions=1).selectExpr(
        "id", "string(id) AS stored_name"
    )
    result_df = read_files(
        manifest_df, MemoryTrackingFolder(fs.LocalFileSystem(), str(tmp_path))
    )
    expected = [(file_id, str(file_id), 2**19 + file_id) for file_id in range(41)]
    assert (
        result_df.selectExpr("id", "stored_name", "length(content)").collect()
        == expected
    )
