"""Check that every job expressible in SQL matches its reference query on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from logitloom.jobs.catalog import JOBS
from tests.support.compare import assert_same_table, run_sql
from tests.support.session import (
    CONF_BY_DATASET,
    assert_no_python_or_cross_join,
    settings,
)

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def outcomes(request, spark):
    """Run each selected job and its reference SQL on one dataset, returning futures keyed by job name.

    The jobs run concurrently, which saves minutes and verifies that they can share a SparkSession.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }

    def run_job_and_sql(name):
        result_df = JOBS[name](spark, data_dir)
        assert_no_python_or_cross_join(result_df)
        return result_df.toArrow(), run_sql(SQL_BY_JOB[name], data_dir)

    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job_and_sql, name)
            for name in SQL_BY_JOB
            if name in selected_jobs
        }


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(outcomes, name):
    assert_same_table(*outcomes[name].result())


def test_only_random_approximate_or_implementation_defined_jobs_lack_sql():
    assert set(JOBS) - set(SQL_BY_JOB) == {
        "adadelta_round_admission",
        "approx_score_quantiles",
        "approx_truncate_to_budget",
        "approx_vocabulary_growth",
        "calibrated_predictions",
        "example_rebalance",
        "feature_admission",
        "ftrl_fit_admission",
        "model_export",
        "price_quantile_buckets",
        "tuned_model_predictions",
    }
