"""Tests that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from spatecast.catalog import jobs
from spatecast.definitions import list_definition_names
from tests.builders import write_raw_tables
from tests.compare import assert_same_rows

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in jobs().items() if name in list_definition_names()
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def running_jobs(request, spark):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "running_jobs" in item.fixturenames
    )
    job_names = [
        case["name"] for case in cases if case["running_jobs"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        name: pool.submit(
            lambda job: job(spark, data_dir).toArrow(), JOBS_WITH_REFERENCE_SQL[name]
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other", [[[1.0], [2.000001]], [[1.0], [None]], [[1.0, 2.0], []], [[2.0], [1.0]]]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"id": [1, 2], "values": [[1.0], [2.0]]}),
            pa.table({"id": [1, 2], "values": other}),
        )
