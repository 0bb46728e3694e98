"""Predict study outcomes from features available at registration."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studymart.functions.ages import age_group
from studymart.functions.studies import (
    duration_months,
    has_status,
    known_enrollment,
    is_stopped_early,
)
from studymart.learning.evaluation import TEST, TRAIN, Predictions, split
from studymart.operators.joins import skew_join
from studymart.sources.scratch import materialize

# Design, eligibility and oversight columns. Status, dates and enrollment are excluded to avoid target leakage.
CATEGORICAL_FEATURES = (
    "study_type",
    "allocation",
    "intervention_model",
    "primary_purpose",
    "masking",
    "patient_registry",
    "healthy_volunteers",
    "sex",
    "has_dmc",
    "is_fda_regulated_drug",
    "is_fda_regulated_device",
)

# Durations outside this range are treated as data errors.
SHORTEST_MONTHS, LONGEST_MONTHS = 1, 240

# Feature hashing needs no vocabulary, so the model size stays fixed even if the registry sends unexpected values.
_NUM_HASHED_FEATURES = 2**12

_NON_FEATURE_COLUMNS = ("study_key", "split", "label")


def build_context_features(
    sponsors: DataFrame, study_sponsors: DataFrame, study_sites: DataFrame
) -> DataFrame:
    """Return each study's lead sponsor class, collaborator count and site count."""
    with_sponsor_class = skew_join(
        study_sponsors,
        sponsors.select("sponsor_key", "sponsor_class"),
        "sponsor_key",
        "left",
    )
    return (
        with_sponsor_class.unionByName(
            study_sites.select("study_key", "site_key"), allowMissingColumns=True
        )
        .groupBy("study_key")
        .agg(
            F.expr("min(if(is_lead, sponsor_class, NULL)) AS lead_class"),
            F.count_if("is_collaborator").alias("collaborators"),
            F.count("site_key").alias("sites"),
        )
    )


def predict_early_stop_risks(studies: DataFrame, context: DataFrame) -> Predictions:
    """Predict the probability that a study is terminated or withdrawn rather than completed, using logistic regression.

    If the training set is empty, every risk defaults to 0.5.
    """
    metric_name = "area under ROC"
    examples = _build_examples(
        studies,
        context,
        label=F.when(is_stopped_early(), 1).when(has_status("COMPLETED"), 0),
    )
    model = _fit_pipeline(
        examples,
        LogisticRegression(family="binomial", regParam=0.01, maxIter=50, tol=1e-4),
    )
    if model is None:
        return Predictions(
            examples.select(*_NON_FEATURE_COLUMNS, F.lit(0.5).alias("risk")),
            metric_name,
        )

    predictions = model.transform(examples).select(
        *_NON_FEATURE_COLUMNS, vector_to_array(F.col("probability"))[1].alias("risk")
    )
    test_df = predictions.filter(TEST)
    auc = (
        None
        if test_df.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
    )
    return Predictions(predictions, metric_name, auc, model)


def predict_durations(studies: DataFrame, context: DataFrame) -> Predictions:
    """Predict study duration in months, training on completed studies with enrollment as an additional feature.

    The target is log-transformed, so feature effects are multiplicative and the prediction is a median, which is
    robust to a few very long studies. If the training set is empty, every prediction defaults to 12 months.
    """
    months = duration_months()
    enrollment = known_enrollment()
    examples = _build_examples(
        studies,
        context,
        label=F.when(
            has_status("COMPLETED") & months.between(SHORTEST_MONTHS, LONGEST_MONTHS),
            months,
        ),
        log_enrollment=F.coalesce(F.log(enrollment), F.lit(0.0)),
        enrollment_known=enrollment.isNotNull(),
    )
    estimator = LinearRegression(solver="l-bfgs", regParam=0.001, maxIter=50, tol=1e-4)
    model = _fit_pipeline(examples.withColumn("label", F.log("label")), estimator)
    if model is None:
        scored = examples.withColumn("predicted_months", F.lit(12.0))
    else:
        clipped_months = F.expr(
            f"least(greatest(exp(prediction), {SHORTEST_MONTHS}), {LONGEST_MONTHS})"
        )
        scored = model.transform(examples).withColumn(
            "predicted_months", clipped_months
        )

    predictions = scored.select(
        *_NON_FEATURE_COLUMNS, "predicted_months"
    ).withColumnRenamed("label", "actual_months")
    mae = (
        predictions.filter(TEST)
        .selectExpr("avg(abs(predicted_months - actual_months))")
        .first()[0]
    )
    return Predictions(predictions, "mean absolute error", mae, model)


def _build_examples(
    studies: DataFrame, context: DataFrame, label: Column, **extra_features: Column
) -> DataFrame:
    """Build one example per study with its key, split and label. All other columns are features."""
    features = {
        **{
            name: F.expr(f"coalesce(string({name}), 'missing')")
            for name in (*CATEGORICAL_FEATURES, "lead_class")
        },
        "age_group": age_group("minimum_age_years", "maximum_age_years"),
        "log_sites": F.expr("log1p(coalesce(sites, 0))"),
        "site_band": F.expr("string(floor(log2(coalesce(sites, 0) + 1)))"),
        "log_collaborators": F.expr("log1p(coalesce(collaborators, 0))"),
        **extra_features,
    }
    return materialize(
        studies.join(context, "study_key", "left").select(
            "study_key",
            split("study_key", label.isNotNull()),
            label.alias("label"),
            *(column.alias(name) for name, column in features.items()),
        )
    )


def _fit_pipeline(examples: DataFrame, estimator: Estimator) -> PipelineModel | None:
    train_df = examples.filter(TRAIN)
    if train_df.isEmpty():
        return None
    feature_columns = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    hasher = FeatureHasher(
        inputCols=feature_columns,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)
