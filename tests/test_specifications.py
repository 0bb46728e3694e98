"""Run every job on realistic, adversarial and empty input, and compare the result with its SQL specification, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from studymart.catalog import JOBS
from studymart.specifications import load_specifications
from tests.support import assert_matches_sql, get_physical_plan

SQL_SPECIFICATIONS = load_specifications()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_folders):
    """Yield futures for the selected jobs, run concurrently because inputs this small leave most cores idle."""

    def run_job(name: str, data: str):
        result_df = JOBS[name](spark, data_folders[data])
        return result_df.columns, result_df.collect(), get_physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job(name, data, outcomes, data_folders):
    columns, rows, final_plan = outcomes[name, data].result()
    if name in SQL_SPECIFICATIONS:
        assert_matches_sql(columns, rows, SQL_SPECIFICATIONS[name], data_folders[data])
    if data == "sample":
        assert rows
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in final_plan


def test_every_sql_specification_has_matching_job():
    assert set(SQL_SPECIFICATIONS) <= set(JOBS)
