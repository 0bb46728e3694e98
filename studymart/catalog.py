"""Catalog of all jobs, keyed by name. A job takes a SparkSession and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from studymart.analytics import jobs as analytics
from studymart.ingest import jobs as ingest
from studymart.learning import jobs as learning
from studymart.marts import jobs as marts
from studymart.matching import jobs as matching
from studymart.plans import nightly
from studymart.quality import jobs as quality
from studymart.staging import jobs as staging
from studymart.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def _discover_jobs(module) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS: dict[str, Job] = {
    name: job
    for module in (
        nightly,
        ingest,
        staging,
        marts,
        quality,
        streaming,
        analytics,
        matching,
        learning,
    )
    for name, job in _discover_jobs(module).items()
}
