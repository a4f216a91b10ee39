"""Logistic regression on categorical features, shared by the binary classification jobs."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from surveil.sources.literals import create_literal_df
from surveil.sources.scratch import checkpoint_with_metrics
from surveil.sources.store import Store

# Models are trained on earlier years and tested from this year onward.
FIRST_TEST_YEAR = 2023
HASHED_FEATURES = 1 << 14


def time_split(is_labeled: Column, year_col: str) -> Column:
    """Assign labeled rows to ``train`` or ``test`` by year, and all other rows to ``unlabeled``."""
    split = when(col(year_col) < FIRST_TEST_YEAR, "train").otherwise("test")
    return when(is_labeled, split).otherwise("unlabeled")


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on the string columns ``feature_cols``.

    Feature hashing handles unseen and high-cardinality categories without a vocabulary. Identical rows are
    aggregated into one weighted row, so each iteration scans only the distinct combinations. A unit Gaussian
    prior regularizes rare categories, and one dummy row with null features per class keeps the fit defined
    when a class is absent.
    """
    weighted_rows = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    dummy_rows = [(*[None] * len(feature_cols), label, 1) for label in (0.0, 1.0)]
    schema = weighted_rows.schema.toNullable()
    weighted_rows = weighted_rows.union(
        create_literal_df(train_df.sparkSession, dummy_rows, schema)
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    weighted_rows, metrics = checkpoint_with_metrics(weighted_rows, rows=F.sum("count"))
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / metrics["rows"],
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(weighted_rows))])


def store_model(store: Store, name: str, model: PipelineModel) -> PipelineModel:
    """Overwrite the saved model and return a reloaded copy.

    A freshly fitted model references the session through its training summary, and Spark can't serialize it
    for executors once the session has observed metrics.
    """
    model.write().overwrite().save(store.path(name))
    return PipelineModel.load(store.path(name))


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
