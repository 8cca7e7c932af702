"""Screening-queue model: predict the manual screening verdict of trials not yet screened.

Trials screened by hand carry a verdict (a COVID-19 clinical trial, not withdrawn). A logistic
regression over platform and registry fields, trained with Spark MLlib on the screened
trials, scores the unscreened ones so the manual queue can start with the likeliest includes.
Training and scoring are distributed; only model coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubtrace.functions.values import parse_decimal
from pubtrace.operators.sequence import number_rows

CATEGORICAL = ("study_type", "source_register", "phase", "recruitment_status", "trial_status")
FLAGS = ("is_intervention", "is_reg_2020", "is_not_withdrawn", "is_rcd_cutoff_1", "registry_scraped",
         "retrospective_registration", "has_auto_reg_results_cutoff_1")


def verdict(trials: DataFrame) -> F.Column:
    """1.0 when judged a COVID-19 clinical trial that is not withdrawn, 0.0 when judged otherwise, NULL if unjudged."""
    judged = F.col("clinical_trial").isNotNull() & F.col("covid").isNotNull() & F.col("withdrawn").isNotNull()
    include = F.col("clinical_trial") & F.col("covid") & ~F.col("withdrawn")
    return F.when(judged, include.cast("double"))


def features(trials: DataFrame) -> DataFrame:
    """Model inputs derived with built-in expressions (no Python per row)."""
    enrollment = parse_decimal(F.col("target_enrollment"))
    numeric = {
        "log_enrollment": F.coalesce(F.log1p(F.greatest(enrollment, F.lit(0.0))), F.lit(0.0)),
        "enrollment_missing": enrollment.isNull().cast("double"),
        "registered_day": F.coalesce(F.datediff(F.col("date_registration"), F.lit("2020-01-01")), F.lit(0)).cast("double"),
        "title_words": F.coalesce(F.size(F.split(F.trim(F.col("public_title")), r"\s+")), F.lit(0)).cast("double"),
        "n_countries": F.coalesce(F.size(F.split(F.col("countries"), ",")), F.lit(0)).cast("double"),
        "has_cross_registration": F.coalesce(F.col("cross_registrations") != "None", F.lit(False)).cast("double"),
    }
    numeric.update({f"f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in FLAGS})
    cats = {f"c_{c}": F.coalesce(F.col(c), F.lit("(missing)")) for c in CATEGORICAL}
    return trials.select("id", "trialid", verdict(trials).alias("label"), *[e.alias(n) for n, e in numeric.items()],
                         *[e.alias(n) for n, e in cats.items()])


def _pipeline(numeric_cols: list[str]) -> Pipeline:
    cat_cols = [f"c_{c}" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=cat_cols, outputCols=[f"{c}_i" for c in cat_cols], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cat_cols], outputCols=[f"{c}_v" for c in cat_cols],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric_cols + [f"{c}_v" for c in cat_cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0,
                            maxIter=50, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit(train: DataFrame) -> PipelineModel:
    """Fit the feature pipeline and logistic regression on labelled rows of ``features``."""
    numeric_cols = [c for c in train.columns if c not in ("id", "trialid", "label") and not c.startswith("c_")]
    return _pipeline(numeric_cols).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(id, trialid, p_include)`` for every row."""
    scored = model.transform(rows)
    return scored.select("id", "trialid", vector_to_array("probability")[1].alias("p_include"))


def screening_queue(trials: DataFrame) -> DataFrame:
    """Trials without a full verdict, also partly judged ones, with predicted inclusion probability and their place in the screening queue."""
    feats = features(trials)
    model = fit(feats.where(F.col("label").isNotNull()))
    scored = score(model, feats.where(F.col("label").isNull()))
    queued = number_rows(scored, [F.col("p_include").desc(), F.col("id")], name="queue_rank")
    return queued.select("id", "trialid", "p_include", F.col("queue_rank").cast("long"))
