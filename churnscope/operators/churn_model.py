"""Churn-risk model: per-account features from usage, support and billing history,
a logistic regression trained with Spark ML, and a churn probability for every account.

Rows from after an account's churn, or after the report instant, are left out; otherwise
``churned_at`` serves as the label only. Ages and recent periods count back from the
account's last day of use, which is known for every account that is to be scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import as_datetime, utc_date, utc_instant
from churnscope.operators.subscriptions import latest_subscription_per_customer
from churnscope.session import cut_lineage

FEATURES = (
    "tenure_days", "usage_days", "usage_sessions", "usage_per_tenure_day",
    "sessions_last_30d", "sessions_prev_60d",
    "tickets", "tickets_last_30d", "urgent_tickets",
    "paid_invoices", "paid_total", "failed_invoices",
    "list_price", "subscriptions",
)


def churn_features(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                   invoices: DataFrame, tickets: DataFrame, engagement: DataFrame,
                   as_of) -> DataFrame:
    """One row per customer: ``customer_id``, ``label`` and the numeric ``FEATURES``.
    Every history table is aggregated per customer before it is joined."""
    cut = customers.select(
        "customer_id",
        F.col("churned_at").isNotNull().cast("double").alias("label"),
        F.coalesce("churned_at", utc_instant(as_datetime(as_of))).alias("_cut"),
        "created_at")
    used = (engagement.join(cut.select("customer_id", "_cut"), "customer_id")
            .where(F.col("date") < utc_date(F.col("_cut"))))
    last_use = used.groupBy("customer_id").agg(F.max("date").alias("_last"))
    cut = (cut.join(last_use, "customer_id", "left")
           .withColumn("_last", F.coalesce("_last", utc_date(F.col("created_at")))))
    usage = (used.join(last_use, "customer_id")
             .withColumn("_age", F.datediff(F.col("_last"), F.col("date")))
             .groupBy("customer_id")
             .agg(F.count_distinct("date").alias("usage_days"),
                  F.sum("sessions").alias("usage_sessions"),
                  F.sum(F.when(F.col("_age") <= 30, F.col("sessions"))).alias("sessions_last_30d"),
                  F.sum(F.when((F.col("_age") > 30) & (F.col("_age") <= 90), F.col("sessions")))
                  .alias("sessions_prev_60d")))
    support = (tickets.join(cut.select("customer_id", "_cut", "_last"), "customer_id")
               .where(F.col("created_at") < F.col("_cut"))
               .groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("tickets"),
                    F.count_if(utc_date(F.col("created_at")) >= F.date_sub("_last", 30))
                    .alias("tickets_last_30d"),
                    F.count_if(F.col("priority").isin("high", "urgent")).alias("urgent_tickets")))
    billing = (invoices.dropDuplicates(["invoice_id"])
               .join(cut.select("customer_id", "_cut"), "customer_id")
               .where(F.col("issued_at") < F.col("_cut"))
               .groupBy("customer_id")
               .agg(F.count_if(F.col("status") == "paid").alias("paid_invoices"),
                    F.sum(F.when(F.col("status") == "paid", F.col("total_usd")))
                    .cast("double").alias("paid_total"),
                    F.count_if(F.col("status").isin("uncollectible", "refunded"))
                    .alias("failed_invoices")))
    plan_price = (latest_subscription_per_customer(subscriptions)
                  .join(plans.select("plan_id", "monthly_price_usd"), "plan_id", "left")
                  .select("customer_id", F.col("monthly_price_usd").cast("double").alias("list_price")))
    sub_n = subscriptions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("subscriptions"))
    out = (cut.join(usage, "customer_id", "left").join(support, "customer_id", "left")
           .join(billing, "customer_id", "left").join(plan_price, "customer_id", "left")
           .join(sub_n, "customer_id", "left")
           .withColumn("tenure_days", F.greatest(F.datediff(F.col("_last"), utc_date(F.col("created_at"))),
                                                 F.lit(0))))
    out = out.withColumn("usage_per_tenure_day",
                         F.coalesce(F.col("usage_sessions"), F.lit(0))
                         / (F.col("tenure_days") + F.lit(1)))
    return out.select("customer_id", "label",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def _fitted(feats: DataFrame, holdout_modulus: int, reg_param: float) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=200, probabilityCol="_p"),
    ])
    return pipeline.fit(feats.where(F.col("customer_id") % holdout_modulus != 0))


def churn_risk_scores(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                      invoices: DataFrame, tickets: DataFrame, engagement: DataFrame,
                      as_of, holdout_modulus: int = 5, reg_param: float = 0.01) -> DataFrame:
    """Train on accounts with ``customer_id % holdout_modulus <> 0`` and score every
    account with ``churn_probability`` in [0, 1]. Training is deterministic."""
    feats = cut_lineage(churn_features(customers, subscriptions, plans, invoices, tickets, engagement, as_of))
    return _fitted(feats, holdout_modulus, reg_param).transform(feats).select(
        "customer_id", vector_to_array("_p")[1].cast("double").alias("churn_probability"))


def churn_risk_drivers(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                       invoices: DataFrame, tickets: DataFrame, engagement: DataFrame,
                       as_of, holdout_modulus: int = 5, reg_param: float = 0.01) -> DataFrame:
    """What drives ``churn_risk_scores``: per feature, how much one standard deviation more of it
    adds to the log-odds of churn (``coefficient``), strongest first.

    ``held_out_auc``, the same in every row, is the chance that the model ranks a churned account
    above a retained one, among accounts it was not trained on.
    """
    feats = cut_lineage(churn_features(customers, subscriptions, plans, invoices, tickets, engagement, as_of))
    model = _fitted(feats, holdout_modulus, reg_param)
    held_out = model.transform(feats.where(F.col("customer_id") % holdout_modulus == 0))
    auc = BinaryClassificationEvaluator(labelCol="label", numBins=0).evaluate(held_out)
    rows = [(name, float(c), auc) for name, c in zip(FEATURES, model.stages[-1].coefficients)]
    return (feats.sparkSession.createDataFrame(rows, "feature string, coefficient double, held_out_auc double")
            .orderBy(F.desc(F.abs("coefficient")), "feature"))
