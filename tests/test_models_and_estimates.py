"""Held-out quality of the models and error bounds of the estimates."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wiplake.functions.dates import moment
from wiplake.models import jobs as job_models
from wiplake.operators.current import current_moves
from wiplake.plans import approx, moves
from wiplake.plans.common import load, ts


def test_scrap_risk_auc(spark, tables_dir):
    scored = job_models.scrap_risk_model(spark, tables_dir)
    data = job_models.scrap_training_set(spark, tables_dir)
    test = data.where(F.col("release_ts") >= moment(job_models.SPLIT)).select("job_id", "label")
    joined = scored.join(test, "job_id")
    assert joined.count() == test.count() == scored.count()
    assert scored.where((F.col("p_high_scrap") < 0) | (F.col("p_high_scrap") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_high_scrap", labelCol="label").evaluate(joined)
    assert auc >= 0.75


def test_lead_time_beats_median(spark, tables_dir):
    pred = job_models.lead_time_model(spark, tables_dir)
    data = job_models.lead_time_training_set(spark, tables_dir)
    train = data.where(F.col("release_ts") < moment(job_models.SPLIT))
    test = data.where(F.col("release_ts") >= moment(job_models.SPLIT))
    med = train.agg(F.percentile("lead_hours", 0.5)).first()[0]
    joined = pred.join(test.select("job_id", "lead_hours"), "job_id")
    assert joined.count() == test.count()
    mae = joined.agg(F.avg(F.abs(F.col("predicted_hours") - F.col("lead_hours")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("lead_hours") - F.lit(med)))).first()[0]
    assert mae <= 0.8 * base


def test_distinct_jobs_within_five_percent(spark, tables_dir):
    est = {r["month"]: r["approx_jobs"] for r in approx.distinct_jobs_per_month_approx(spark, tables_dir).collect()}
    m = load(spark, tables_dir, "wip_move_transactions")
    t = ts(m, "move_trx_date")
    exact = m.where(t.isNotNull()).groupBy(F.trunc(t.cast("date"), "month").alias("month")).agg(
        F.countDistinct("job_id").alias("n")
    )
    for r in exact.collect():
        assert abs(est[r["month"]] - r["n"]) <= 0.05 * r["n"]


def test_heavy_hitters(spark, tables_dir):
    m = load(spark, tables_dir, "wip_move_transactions").where(F.col("from_resource_id").isNotNull())
    n = m.count()
    exact = {r["from_resource_id"]: r["count"] for r in m.groupBy("from_resource_id").count().collect()}
    got = {r["from_resource_id"]: r for r in approx.heavy_hitter_resources_approx(spark, tables_dir).collect()}
    for res, c in exact.items():
        if c >= 0.02 * n:
            assert res in got and abs(got[res]["approx_moves"] - c) <= 0.001 * n
        if c < 0.019 * n:
            assert res not in got


def test_sample_is_reproducible_and_sized(spark, tables_dir):
    a = moves.sampled_move_audit(spark, tables_dir, seed=5)
    b = moves.sampled_move_audit(spark, tables_dir, seed=5)
    assert sorted(r[0] for r in a.select("move_trx_id").collect()) == sorted(r[0] for r in b.select("move_trx_id").collect())
    assert a.select("move_trx_id").distinct().count() == a.count()
    cur = current_moves(load(spark, tables_dir, "wip_move_transactions"))
    n_by_org = {r["org_id"]: r["count"] for r in cur.groupBy("org_id").count().collect()}
    s_by_org = {r["org_id"]: r["count"] for r in a.groupBy("org_id").count().collect()}
    for org, n in n_by_org.items():
        assert abs(s_by_org.get(org, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    assert a.exceptAll(cur.select(*a.columns)).count() == 0
