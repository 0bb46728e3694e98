"""Classify an intervention's type from its name and description."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.functions.columns import is_present
from studymart.learning.evaluation import TEST, TRAIN, Predictions, split
from studymart.sources.scratch import materialize

_NUM_HASHED_FEATURES = 2**15


def predict_intervention_types(interventions: DataFrame) -> Predictions:
    """Predict each intervention's type with naive Bayes, which trains in a single pass.

    Predictions are null if the training split has no labelled interventions.
    """
    columns = ("intervention_key", "split", "intervention_type")
    with_split = interventions.withColumn(
        "split", split("intervention_key", is_present("intervention_type"))
    )
    examples = materialize(with_split.select(*columns, _extract_terms().alias("terms")))
    if examples.filter(TRAIN).isEmpty():
        return Predictions(
            examples.selectExpr(*columns, "string(NULL) AS predicted_type"), "accuracy"
        )

    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    train_df = examples.filter(TRAIN)
    label_indexer = StringIndexer(inputCol="intervention_type", outputCol="label").fit(
        train_df
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    model = Pipeline(
        stages=[hashing_tf, NaiveBayes(smoothing=0.1), label_converter]
    ).fit(label_indexer.transform(train_df))
    predictions = model.transform(examples).select(*columns, "predicted_type")
    accuracy = (
        predictions.filter(TEST)
        .selectExpr("avg(int(predicted_type = intervention_type))")
        .first()[0]
    )
    return Predictions(predictions, "accuracy", accuracy, model)


def _extract_terms() -> Column:
    """Tokenize the name and description, adding name token suffixes since they indicate a drug's class."""

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(
            F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0
        )

    name_tokens = tokenize("intervention_name")
    return F.concat(
        F.transform(name_tokens, lambda token: F.concat(F.lit("name:"), token)),
        F.transform(
            name_tokens,
            lambda token: F.concat(F.lit("ending:"), F.substring(token, -3, 3)),
        ),
        tokenize("intervention_description"),
    )
