"""Train/test split and result type shared by the supervised models."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TRAIN = "split = 'train'"
TEST = "split = 'test'"


def split(key: str, is_labelled: Column) -> Column:
    """Hold out a quarter of the labelled rows by the first digit of their hash key, so the split is deterministic."""
    is_test = F.substring(key, 1, 1).isin(*"0123")
    return (
        F.when(~is_labelled, "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
        .alias("split")
    )


@dataclass(frozen=True)
class Predictions:
    """All rows scored by one ``model``, with the name (``measure``) and ``value`` of its test metric.

    ``model`` is None if the training set was empty, and ``value`` is None if there was nothing to evaluate.
    """

    rows: DataFrame
    measure: str
    value: float | None = None
    model: PipelineModel | None = None

    def reported(self) -> DataFrame:
        """Log the test metric and return the rows with it attached as metadata on the last (prediction) column."""
        log.info("Held-out %s: %s", self.measure, self.value)
        return self.rows.withMetadata(
            self.rows.columns[-1],
            {"test_measure": self.measure, "test_value": self.value},
        )
