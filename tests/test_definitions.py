"""Test each job against its SQL definition on sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from earnwatch.catalog import get_jobs, get_sql_definition
from tests.support import assert_matches_definition, create_scale_test_session

JOBS = get_jobs()
DATASETS = [
    "sample",
    *(
        pytest.param(dataset, marks=pytest.mark.slow)
        for dataset in ("awkward", "empty")
    ),
]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def validate_job(name: str, data: str) -> None:
        session = (
            create_scale_test_session(spark)
            if data == "awkward"
            else spark.newSession()
        )
        result_df = JOBS[name](session, data_dirs[data])
        if get_sql_definition(name):
            assert_matches_definition(result_df, name, data_dirs[data])
        else:
            assert (result_df.toArrow().num_rows == 0) == (data == "empty")

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(validate_job, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", DATASETS)
def test_job_matches_sql_definition(request, outcomes, name, data):
    outcomes[request.node.name].result()
