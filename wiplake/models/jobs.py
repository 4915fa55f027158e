"""Models of production jobs known at release: scrap risk and lead time.

Features are columns of the job's current snapshot that are known when the
job is released (size, panel layout, organisation, item, release calendar)
and, for lead time, the number of routing steps. Jobs released before the
split date train the model; later jobs are scored. Training and scoring are
Spark ML pipelines, so both scale with the cluster; gradient-boosted trees
need no scaling or one-hot encoding of the small integer codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiplake.functions.dates import moment
from wiplake.functions.codes import COMPLETE_STATUSES
from wiplake.operators.current import current_jobs
from wiplake.plans.common import load, ts
from wiplake.plans.jobs_reports import job_lead_time

SPLIT = dt.datetime(2024, 7, 1)
# Snapshot columns known at release, used as model features.
RELEASE_FEATURES = (
    "org_id", "mm_uom_factor", "pnl_uom_factor", "sheet_uom_factor", "array_uom_factor",
    "pcs_pnl", "pcs_mm", "assemble_set_pnl", "release_qty", "work_width", "week_num",
)


def release_features(jobs: DataFrame) -> DataFrame:
    """Numeric features of current job snapshots, plus ``release_ts``."""
    release = ts(jobs, "job_release_date")
    return jobs.select(
        "job_id",
        release.alias("release_ts"),
        *[F.col(c).cast("double").alias(c) for c in RELEASE_FEATURES],
        F.month(release).cast("double").alias("release_month"),
        F.dayofweek(release).cast("double").alias("release_dow"),
        F.col("bom_item_id").isNull().cast("double").alias("no_bill"),
    )


FEATURES = (*RELEASE_FEATURES, "release_month", "release_dow", "no_bill")


def _assembler(extra: tuple[str, ...] = ()) -> list:
    cols = list(FEATURES) + list(extra)
    imputed = [f"{c}__i" for c in cols]
    return [
        Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
    ]


def scrap_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed current jobs with a parseable release date, labelled by scrap above 5%."""
    jobs = current_jobs(load(spark, tables_dir, "wip_job_entities"))
    labelled = jobs.where(
        F.col("job_status_code").isin(*COMPLETE_STATUSES)
        & F.col("scrap_qty").isNotNull()
        & (F.col("release_qty") > 0)
    )
    feats = release_features(labelled).join(labelled.select("job_id", "scrap_qty", "release_qty").withColumnRenamed("release_qty", "_rq"), "job_id")
    return feats.where(F.col("release_ts").isNotNull()).withColumn(
        "label", (F.col("scrap_qty") / F.col("_rq") > 0.05).cast("double")
    ).drop("scrap_qty", "_rq")


def scrap_risk_model(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Probability that each job released on or after the split scraps over 5% of its pieces."""
    # Materialised once: the pipeline stages read the training rows several times.
    data = scrap_training_set(spark, tables_dir).checkpoint()
    train = data.where(F.col("release_ts") < moment(SPLIT))
    test = data.where(F.col("release_ts") >= moment(SPLIT))
    model = Pipeline(
        stages=[*_assembler(), GBTClassifier(maxIter=25, maxDepth=4, stepSize=0.2, seed=seed)]
    ).fit(train)
    scored = model.transform(test)
    return scored.select("job_id", vector_to_array("probability")[1].alias("p_high_scrap"))


def routing_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct routing steps per job."""
    ops = load(spark, tables_dir, "wip_operations")
    return ops.groupBy("job_id").agg(F.countDistinct("operation_seq_no").cast("double").alias("routing_steps"))


def lead_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed jobs with their lead hours and release features."""
    lead = job_lead_time(spark, tables_dir).select("job_id", "lead_hours")
    jobs = current_jobs(load(spark, tables_dir, "wip_job_entities"))
    feats = release_features(jobs).join(lead, "job_id").join(routing_lengths(spark, tables_dir), "job_id", "left")
    return feats.withColumn("routing_steps", F.coalesce("routing_steps", F.lit(0.0)))


def lead_time_model(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Predicted lead hours at release for jobs released on or after the split.

    Trained on absolute error, which the model is judged by.
    """
    data = lead_time_training_set(spark, tables_dir).checkpoint()
    train = data.where(F.col("release_ts") < moment(SPLIT))
    test = data.where(F.col("release_ts") >= moment(SPLIT))
    model = Pipeline(
        stages=[
            *_assembler(("routing_steps",)),
            GBTRegressor(labelCol="lead_hours", maxIter=30, maxDepth=4, stepSize=0.2, lossType="absolute", seed=seed),
        ]
    ).fit(train)
    return model.transform(test).select("job_id", F.col("prediction").alias("predicted_hours"))
