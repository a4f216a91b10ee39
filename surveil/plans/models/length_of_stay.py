"""Model expected length of stay as the overall mean times one multiplier per factor.

Factors are fitted sequentially, from coarse to fine. Each level's multiplier is the ratio of observed days to
the days predicted by earlier factors, shrunk toward 1 for small samples. A rare or unseen diagnosis code
therefore falls back to the estimate for its ICD-10 chapter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    substring,
    try_divide,
)

from surveil.functions.codes import diagnosis_key
from surveil.operators.code_table import CodeTable
from surveil.plans.ingest.discharges import read_stays
from surveil.plans.models.classifier import time_split
from surveil.schemas import DOUBLE, TEXT, schema_of
from surveil.sources.scratch import checkpoint
from surveil.sources.store import Store
from surveil.vocabulary import UNKNOWN

MODEL = "length_of_stay_model"
PLAUSIBLE_DAYS = (0, 365)
AGE_BAND_YEARS = 10

# Factors in fitting order, mapped to their prior strength: the stay count at which a level gets 50% weight.
FACTORS = {"all_stays": 0, "code_letter": 2, "code": 10, "age_band": 10, "sex": 10}


def with_factors(stays: DataFrame) -> DataFrame:
    code = diagnosis_key(col("primary_dx_icd10"))
    factor_exprs = {
        "all_stays": lit("all"),
        "code_letter": substring(code, 1, 1),
        "code": code,
        "age_band": floor(col("patient_age") / AGE_BAND_YEARS).cast("string"),
    }
    return stays.withColumns(factor_exprs).fillna(UNKNOWN, list(FACTORS))


def _read_multipliers(store: Store, factor: str) -> CodeTable:
    return CodeTable(
        store.read(f"{MODEL}/{factor}", schema_of(**{factor: TEXT}, multiplier=DOUBLE))
    )


def load_model(store: Store) -> dict[str, CodeTable]:
    return {factor: _read_multipliers(store, factor) for factor in FACTORS}


def with_expected_days(
    stays: DataFrame, model: dict[str, CodeTable], spread_by: str = "row_no"
) -> DataFrame:
    """Add ``expected_days`` to the output of ``with_factors``."""
    scored = stays.withColumn("expected_days", lit(1.0))
    for factor, multipliers in model.items():
        scored = multipliers.translate(scored, col(factor), "multiplier", spread_by)
        expected = col("expected_days") * coalesce("multiplier", lit(1.0))
        scored = scored.withColumn("expected_days", expected).drop("multiplier")
    return scored


def fit_length_of_stay(train_df: DataFrame, store: Store) -> dict[str, CodeTable]:
    """Fit and save one multiplier table per factor. The input, from ``with_factors``, is aggregated in one pass."""
    totals = train_df.groupBy(*FACTORS).agg(
        count("*").alias("stays"), F.sum("los_days_calculated").alias("days")
    )
    strata, model = checkpoint(totals), {}
    for factor, prior_strength in FACTORS.items():
        weight = F.sum("stays") / (F.sum("stays") + prior_strength)
        ratio = try_divide(F.sum("days"), F.sum(col("stays") * col("expected_days")))
        by_level = with_expected_days(strata, model, spread_by="age_band").groupBy(
            factor
        )
        store.write(
            f"{MODEL}/{factor}",
            by_level.agg((1 + weight * (ratio - 1)).alias("multiplier")),
        )
        model[factor] = _read_multipliers(store, factor)
    return model


def expected_length_of_stay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a length-of-stay model on diagnosis, age and sex, save it and score every stay."""
    store = Store(spark, output_dir)
    output_cols = ["row_no", "split", "los_days_calculated"]
    split = time_split(
        col("los_days_calculated").between(*PLAUSIBLE_DAYS), "admit_year"
    )
    stays = checkpoint(
        with_factors(read_stays(spark, data_dir))
        .withColumn("split", split)
        .select(*output_cols, *FACTORS)
    )
    model = fit_length_of_stay(stays.filter("split = 'train'"), store)
    return with_expected_days(stays, model).select(*output_cols, "expected_days")
