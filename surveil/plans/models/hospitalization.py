"""Predict the probability of hospitalization for reported cases."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnotnull

from surveil.functions.numbers import nullify_out_of_range
from surveil.operators.nulls import prevent_filter_pushdown
from surveil.plans.ingest.registry import read_cases
from surveil.plans.models.classifier import (
    fit_classifier,
    store_model,
    time_split,
    with_probability,
)
from surveil.sources.store import Store
from surveil.vocabulary import AGE_RANGE, UNKNOWN

FEATURES = ["condition", "age_band", "sex"]
AGE_BAND_YEARS = 5


def with_features(cases: DataFrame) -> DataFrame:
    age_band = floor(
        nullify_out_of_range(col("patient_age"), *AGE_RANGE) / AGE_BAND_YEARS
    ).cast("string")
    return cases.withColumns(
        {"condition": col("condition_name"), "age_band": age_band}
    ).fillna(UNKNOWN, FEATURES)


def score_cases(cases: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the hospitalization ``probability`` to cleaned cases, using a model from ``PipelineModel.load``."""
    return with_probability(with_features(cases), model).select(
        *cases.columns, "probability"
    )


def predict_hospitalization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a hospitalization classifier on condition, age and sex, save it and score every report."""
    cases = read_cases(spark, data_dir).withColumn(
        "split", time_split(isnotnull("hospitalized_bin"), "report_year")
    )
    examples = prevent_filter_pushdown(
        with_features(cases).select(*FEATURES, "hospitalized_bin", "split")
    )
    model = fit_classifier(
        examples.filter("split = 'train'"), FEATURES, "hospitalized_bin"
    )
    model = store_model(Store(spark, output_dir), "hospitalization_model", model)
    return score_cases(cases, model).select(
        "row_no", "split", "hospitalized_bin", "probability"
    )
