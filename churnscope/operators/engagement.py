"""The churn study: engagement scores per customer, a churned-versus-retained t-test,
tercile segments, the wide analysis dataset and its summary tables.

The study's merged rows pair every subscription of a customer with every daily usage
row of that customer. Scores and the t-test are defined over those rows, but they are
computed from per-customer totals and multiplicities (k subscriptions times m usage
rows), which gives the same numbers without building the cross product. Only
``analysis_dataset`` itself, whose rows are the product, materialises it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import utc_instant
from churnscope.functions.numeric import pct_round, student_t_two_sided
from churnscope.operators.ranking import interpolated_quantiles

SEGMENT_LABELS = ("Low", "Medium", "High")


def account_subscription_extract(customers: DataFrame, subscriptions: DataFrame,
                                 plans: DataFrame) -> DataFrame:
    """One row per subscription of a known customer on a known plan, with account
    fields and the plan tier."""
    return (subscriptions.select("customer_id", "plan_id", "start_date", "end_date")
            .join(plans.select("plan_id", "plan_tier"), "plan_id")
            .join(customers.select("customer_id", "company_name", "is_active", "churned_at"),
                  "customer_id")
            .select("customer_id", "company_name", "is_active", "churned_at", "plan_tier",
                    "start_date", "end_date"))


def _usage_totals(engagement: DataFrame) -> DataFrame:
    return engagement.groupBy("customer_id").agg(
        F.sum("session_duration_sec").alias("_dur"),
        F.sum("sessions").alias("_ses"),
        F.count(F.lit(1)).alias("_m"))


def _scored(extract: DataFrame, engagement: DataFrame, correct_fanout: bool) -> DataFrame:
    subs = extract.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_k"))
    j = subs.join(_usage_totals(engagement), "customer_id")
    k = F.lit(1) if correct_fanout else F.col("_k")
    total_duration = (k * F.coalesce(F.col("_dur"), F.lit(0))).cast("long")
    total_sessions = (k * F.col("_ses")).cast("long")
    return j.select(
        "customer_id",
        total_duration.alias("total_duration"),
        total_sessions.alias("total_sessions"),
        (total_sessions + total_duration / 100).cast("double").alias("engagement_score"),
        (F.col("_k") * F.col("_m")).alias("_merged_rows"))


def customer_engagement(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                        engagement: DataFrame, correct_fanout: bool = False) -> DataFrame:
    """Per customer with a subscription and usage: total duration, total sessions and
    ``engagement_score = total_sessions + total_duration / 100``.

    By default the totals include the merge fan-out (k subscriptions count usage k
    times); ``correct_fanout=True`` counts each usage row once.
    """
    extract = account_subscription_extract(customers, subscriptions, plans)
    return _scored(extract, engagement, correct_fanout).drop("_merged_rows")


def two_sample_t(values: DataFrame, value: str = "value", flag: str = "flag",
                 weight: str | None = None) -> DataFrame:
    """Pooled-variance two-sided Student t-test of group ``flag = 1`` minus ``flag = 0``.

    ``weight`` repeats a row that many times (used for the merged-row test). NULL and
    NaN values are omitted. One output row: ``n_churned, n_retained, t_stat, df,
    p_value``; t, df and p are NULL for an empty group, df < 1 or zero pooled variance.
    """
    w = F.col(weight) if weight else F.lit(1)
    x = F.col(value).cast("double")
    v = (values.where(x.isNotNull() & ~F.isnan(x))
         .select(F.col(flag).cast("int").alias("_g"), x.alias("_x"), w.cast("long").alias("_w")))
    means = v.groupBy("_g").agg(F.sum("_w").alias("_n"),
                                (F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_mean"))
    dev = (v.join(F.broadcast(means), "_g")
           .groupBy("_g", "_n", "_mean")
           .agg(F.sum(F.col("_w") * (F.col("_x") - F.col("_mean")) ** 2).alias("_ss")))

    def pick(c: str, g: int):
        return F.max(F.when(F.col("_g") == g, F.col(c)))

    one = dev.agg(pick("_n", 1).alias("n1"), pick("_mean", 1).alias("m1"),
                  pick("_ss", 1).alias("ss1"), pick("_n", 0).alias("n2"),
                  pick("_mean", 0).alias("m2"), pick("_ss", 0).alias("ss2"))
    n1 = F.coalesce(F.col("n1"), F.lit(0))
    n2 = F.coalesce(F.col("n2"), F.lit(0))
    df = n1 + n2 - 2
    s2 = (F.col("ss1") + F.col("ss2")) / df
    valid = (n1 > 0) & (n2 > 0) & (df >= 1) & (s2 > 0)
    t = F.when(valid, (F.col("m1") - F.col("m2"))
               / F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    return (one.select(n1.cast("long").alias("n_churned"), n2.cast("long").alias("n_retained"),
                       t.alias("t_stat"), F.when(valid, df).cast("long").alias("df"))
            .withColumn("p_value", F.when(F.col("t_stat").isNotNull(),
                                          student_t_two_sided(F.col("t_stat"), F.col("df")))))


def churn_ttest(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                engagement: DataFrame, per_customer: bool = False) -> DataFrame:
    """Do churned and retained customers' engagement scores differ?

    By default the test runs over the merged rows (each customer's score repeated
    k * m times); ``per_customer=True`` tests one fan-out-free score per customer.
    """
    extract = account_subscription_extract(customers, subscriptions, plans)
    scored = _scored(extract, engagement, correct_fanout=per_customer)
    flagged = scored.join(customers.select("customer_id", "churned_at"), "customer_id").select(
        "engagement_score", F.col("churned_at").isNotNull().cast("int").alias("flag"),
        F.lit(1).alias("_one") if per_customer else F.col("_merged_rows").alias("_one"))
    return two_sample_t(flagged, "engagement_score", "flag", "_one")


def engagement_segment_edges(scores: DataFrame) -> DataFrame:
    """The exact 1/3 and 2/3 quantiles of ``engagement_score`` (linear interpolation at
    position (n-1)p), with the count and the extremes. One row."""
    q = interpolated_quantiles(scores, "engagement_score", [1 / 3, 2 / 3], ["q1", "q2"])
    return q.select(F.col("n").alias("n_customers"), F.col("min_value").alias("min_score"),
                    "q1", "q2", F.col("max_value").alias("max_score"))


def _assign(scores: DataFrame, edges: DataFrame, lo: str, hi: str,
            strict: bool, labels=SEGMENT_LABELS) -> DataFrame:
    s = F.col("engagement_score")
    segment = (F.when(s <= F.col(lo), labels[0]).when(s <= F.col(hi), labels[1])
               .otherwise(labels[2]))
    if strict:
        ok = ((F.col("min_score") < F.col(lo)) & (F.col(lo) < F.col(hi))
              & (F.col(hi) < F.col("max_score")))
        segment = F.when(~ok, F.raise_error(F.lit(
            "engagement segment edges are not strictly increasing: "
            "scores are too concentrated for three equal-frequency segments"))
            .cast("string")).otherwise(segment)
    return scores.crossJoin(F.broadcast(edges)).withColumn("segment", segment)


def engagement_segments(scores: DataFrame, labels=SEGMENT_LABELS) -> DataFrame:
    """``scores`` (one row per customer) with ``segment``: Low up to the 1/3 quantile,
    Medium up to the 2/3 quantile, High above. Fails if min, q1, q2, max are not
    strictly increasing."""
    edges = engagement_segment_edges(scores)
    out = _assign(scores, edges, "q1", "q2", strict=True, labels=labels)
    return out.select(*scores.columns, "segment")


def approx_engagement_segments(scores: DataFrame, accuracy: int = 10_000,
                               labels=SEGMENT_LABELS) -> DataFrame:
    """Segments from sketch-based tercile edges (rank error about ``1 / accuracy``)."""
    edges = scores.agg(F.percentile_approx("engagement_score", [1 / 3, 2 / 3], accuracy)
                       .alias("_e")).select(F.col("_e")[0].alias("e1"), F.col("_e")[1].alias("e2"))
    out = _assign(scores, edges, "e1", "e2", strict=False, labels=labels)
    return out.select("customer_id", "engagement_score", "segment")


def segment_sizes(segments: DataFrame, labels=SEGMENT_LABELS) -> DataFrame:
    """Customers per segment, one row per label, 0 for an empty segment."""
    spark = segments.sparkSession
    names = spark.createDataFrame([(i, s) for i, s in enumerate(labels)], "_o int, segment string")
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    return (names.join(F.broadcast(counts), "segment", "left")
            .select("segment", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    "_o")
            .orderBy("_o").drop("_o"))


def analysis_dataset(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                     engagement: DataFrame) -> DataFrame:
    """The wide study table: every (subscription, usage row) pair of a customer, with
    the churn flag, the customer's totals and score, and its segment."""
    extract = account_subscription_extract(customers, subscriptions, plans)
    segments = engagement_segments(_scored(extract, engagement, False).drop("_merged_rows"))
    usage = engagement.select("customer_id", "sessions", "session_duration_sec", "feature", "date")
    rows = extract.join(segments, "customer_id").join(usage, "customer_id")
    return rows.select(
        "customer_id", "company_name", "is_active", "churned_at", "plan_tier", "start_date",
        "end_date", "sessions", "session_duration_sec", "feature", "date",
        F.col("churned_at").isNotNull().cast("int").alias("churn_flag"),
        "total_duration", "total_sessions", "engagement_score", "segment")


def study_tiers(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, engagement: DataFrame) -> DataFrame:
    """``customer_id, plan_tier, churn_flag`` of the analysis dataset, without its fan-out: the
    tiers of every account that has a subscription and usage."""
    return (account_subscription_extract(customers, subscriptions, plans)
            .select("customer_id", "plan_tier", F.col("churned_at").isNotNull().cast("int").alias("churn_flag"))
            .join(engagement.select("customer_id").distinct(), "customer_id", "left_semi"))


def study_customers(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, engagement: DataFrame) -> DataFrame:
    """The accounts of the analysis dataset, one row each: segment, churn flag and score."""
    extract = account_subscription_extract(customers, subscriptions, plans)
    segments = engagement_segments(_scored(extract, engagement, False).drop("_merged_rows"))
    flags = customers.select("customer_id", F.col("churned_at").isNotNull().cast("int").alias("churn_flag"))
    return segments.join(flags, "customer_id").select("customer_id", "segment", "churn_flag", "engagement_score")


def churn_by_tier(dataset: DataFrame) -> DataFrame:
    """Distinct customers, churned customers and churn rate per plan tier. ``dataset``
    holds rows with ``customer_id``, ``plan_tier`` and ``churn_flag`` (the analysis
    dataset or its distinct projection)."""
    return (dataset.groupBy("plan_tier")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct(F.when(F.col("churn_flag") == 1, F.col("customer_id")))
                 .alias("churned_customers"))
            .select("plan_tier", F.col("customers").cast("long"),
                    F.col("churned_customers").cast("long"),
                    pct_round(F.col("churned_customers"), F.col("customers"))
                    .alias("churn_rate_pct")))


def engagement_vs_churn(customer_rows: DataFrame) -> DataFrame:
    """Customers and their mean score per (segment, churn flag); one input row per customer."""
    return (customer_rows.groupBy("segment", "churn_flag")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("engagement_score").alias("avg_engagement_score"))
            .select("segment", F.col("churn_flag").cast("int"), F.col("customers").cast("long"),
                    F.col("avg_engagement_score").cast("double")))


def feature_usage(engagement: DataFrame) -> DataFrame:
    """Sessions, duration and distinct customers per product feature (text exact)."""
    return (engagement.groupBy("feature")
            .agg(F.sum("sessions").cast("long").alias("total_sessions"),
                 F.coalesce(F.sum("session_duration_sec"), F.lit(0)).cast("long")
                 .alias("total_duration_sec"),
                 F.count_distinct("customer_id").alias("customers")))


def activity_trend(engagement: DataFrame, grain: str = "day") -> DataFrame:
    """Sessions and distinct active customers per day (``grain='day'``) or per calendar
    month (``grain='month'``, keyed by the month's first day)."""
    if grain == "day":
        key = F.col("date").alias("date")
    elif grain == "month":
        key = F.trunc("date", "month").alias("month")
    else:
        raise ValueError("grain must be 'day' or 'month'")
    return (engagement.groupBy(key)
            .agg(F.sum("sessions").cast("long").alias("sessions"),
                 F.count_distinct("customer_id").alias("active_customers")))


def feature_churn_comparison(customers: DataFrame, engagement: DataFrame, split_day: str) -> DataFrame:
    """Per feature, later churn of the accounts that had used it by ``split_day`` against that of
    all others, among accounts that were active and had any usage by then.

    The accounts without a feature are what is left of all accounts, so none are listed for it.
    """
    used = (engagement.where(F.col("date") < F.lit(split_day).cast("date")).select("customer_id", "feature").distinct()
            .join(customers.where(F.col("churned_at").isNull() | (F.col("churned_at") >= utc_instant(split_day)))
                  .select("customer_id", F.col("churned_at").isNotNull().alias("_churned")), "customer_id"))
    counts = F.count(F.lit(1)), F.count_if("_churned")
    everyone = used.select("customer_id", "_churned").distinct().agg(counts[0].alias("_all"), counts[1].alias("_all_churned"))
    per_feature = (used.where("feature is not null").groupBy("feature")
                   .agg(counts[0].alias("users"), counts[1].alias("churned_users")))
    return (per_feature.crossJoin(F.broadcast(everyone))
            .select("*", (F.col("_all") - F.col("users")).alias("others"),
                    (F.col("_all_churned") - F.col("churned_users")).alias("churned_others"))
            .select("feature", "users", "churned_users", pct_round(F.col("churned_users"), F.col("users")).alias("user_churn_pct"),
                    "others", "churned_others", pct_round(F.col("churned_others"), F.col("others")).alias("other_churn_pct")))
