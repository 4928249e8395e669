"""Win-probability model: held-out accuracy and repeatable scores."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dealflow.operators.cleaning import normalize_deals
from dealflow.operators.model import win_probability_model
from dealflow.sources.landed import load_landed


def test_holdout_auc_and_roles(spark, sf001):
    deals = normalize_deals(load_landed(spark, sf001).deal_items)
    scores = win_probability_model(deals).cache()
    status = F.lower(F.trim("deal_status"))
    labels = deals.select("item_id", F.when(status == "won", 1.0).otherwise(0.0).alias("label"), status.alias("s"))
    holdout = scores.where("role = 'holdout'").join(labels, "item_id")
    assert holdout.where("s not in ('won', 'lost')").count() == 0
    assert holdout.where("substring(item_id, -1, 1) not in ('0', '1')").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="label").evaluate(holdout)
    assert auc >= 0.65
    open_rows = scores.where("role = 'open'").join(labels, "item_id")
    assert open_rows.where("s != 'open'").count() == 0
    assert scores.where("win_probability < 0 or win_probability > 1").count() == 0
    again = win_probability_model(deals)
    a = {r.item_id: r.win_probability for r in scores.collect()}
    b = {r.item_id: r.win_probability for r in again.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
