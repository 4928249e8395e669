"""Win-probability model: logistic regression on closed deals, scoring open and held-out deals.

Training and scoring are Spark ML stages, so features are built and the
model is fitted with distributed aggregates; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.dates import days_floor
from dealflow.functions.text import strip_whitespace

CATEGORICAL = ("closure_probability", "sector", "product_deal", "owner_code")


def _features(deals: DataFrame) -> DataFrame:
    status = F.lower(strip_whitespace("deal_status"))
    value = F.col("deal_value").cast("double")
    return deals.select(
        "item_id",
        # Blank labels share the unseen-label slot with nulls.
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL],
        F.when(status == "won", F.lit(1.0)).when(status == "lost", F.lit(0.0)).alias("label"),
        (status == "open").alias("is_open"),
        F.log1p(F.greatest(value, F.lit(0.0))).alias("log_value"),
        value.isNull().cast("double").alias("value_missing"),
        days_floor("created_date", "tentative_close_date").cast("double").alias("planned_days"),
    )


def win_probability_model(deals: DataFrame, holdout_digits: str = "01", reg_param: float = 0.01) -> DataFrame:
    """Fit on closed deals outside the holdout; score held-out closed deals and open deals.

    A deal is closed when its trimmed, lower-cased status is 'won' (label 1)
    or 'lost' (label 0).  Closed deals whose item id ends in one of
    ``holdout_digits`` never train.  Features: probability label, sector,
    product, owner, log deal value with a missing flag, and planned days from
    creation to the tentative close date.  Returns item_id, role ('holdout'
    or 'open') and win_probability.
    """
    rows = _features(deals)
    holdout = F.substring("item_id", -1, 1).isin(*list(holdout_digits))
    closed = rows.where(F.col("label").isNotNull())
    train = closed.where(~holdout)
    scored_rows = closed.where(holdout).withColumn("role", F.lit("holdout")).unionByName(
        rows.where(F.col("is_open")).withColumn("role", F.lit("open"))
    )
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    imputer = Imputer(inputCols=["log_value", "planned_days"], outputCols=["log_value_f", "planned_days_f"])
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["log_value_f", "value_missing", "planned_days_f"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    model = Pipeline(stages=[*indexers, encoder, imputer, assembler, lr]).fit(train)
    return model.transform(scored_rows).select(
        "item_id", "role", vector_to_array("probability")[1].alias("win_probability")
    )
