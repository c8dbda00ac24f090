"""Product-activity analyses over raw activity documents.

``normalize_activity`` turns the raw documents into one typed row per document; the
other operators take its output. Documents name the user in one of three keys and the
account in one of two, carry the event time in several text forms, and may lack a
feature key or a duration, so all of that is settled once here.

Scale notes: the activity table is the largest input and one account may hold a large
share of it. Every per-user figure is computed from pre-aggregated rows (per user and
week, per user and duration value), so a heavy user costs a few hundred rows in the
final shuffle, not all of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.dates import day_text, sunday_week, utc_date
from churnscope.functions.numeric import pct_round

# Keys that may carry the user id, in order of preference.
USER_KEYS = ("member_id", "userId", "userID")
# Keys that may carry the account id, in order of preference.
ACCOUNT_KEYS = ("customer_id", "customerId")
# The onboarding steps, in the order a new user is expected to take them.
ONBOARDING_STEPS = ("signup", "first_login", "workspace_created", "first_project",
                    "invited_teammate")
# Accepted text forms of the event time: ISO-8601 with 'Z' or an offset, and a plain
# date-time that is read as UTC.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
PLAIN_PATTERN = "yyyy-MM-dd HH:mm:ss"

NORMALIZED_COLUMNS = ("log_id", "user_id", "customer_id_clean", "event_time", "event_type",
                      "feature", "has_feature", "session_duration_sec", "ingested_at")


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _parse_time(text: Column) -> Column:
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(ISO_PATTERN)),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(PLAIN_PATTERN + "XXX")),
    )


def parse_documents(raw: DataFrame) -> DataFrame:
    """Parse each document and extract every field the reports use.

    Adds ``is_object`` and ``timestamp_present`` next to the normalised columns and
    keeps ``doc``. Parsing is map-side; repeated copies are not removed here, so callers
    de-duplicate the narrow rows they keep rather than shuffling raw document text.
    """
    v = F.col("_v")
    ts_text = F.coalesce(_get(v, "$.timestamp['$date']", "string"),
                         _get(v, "$.timestamp", "string"))
    ts_value = _get(v, "$.timestamp", "variant")
    parsed = raw.select("log_id", "doc", "ingested_at").withColumn("_v", F.try_parse_json("doc"))
    fields = parsed.select(
        "log_id",
        "doc",
        (v.isNotNull() & F.regexp_like(F.col("doc"), F.lit(r"^\s*\{"))).alias("is_object"),
        F.coalesce(*[_get(v, f"$.{k}", "string") for k in USER_KEYS]).alias("user_id"),
        F.coalesce(*[_get(v, f"$.{k}", "string") for k in ACCOUNT_KEYS]).alias("customer_id_clean"),
        _parse_time(ts_text).alias("event_time"),
        (ts_value.isNotNull() & ~F.is_variant_null(ts_value)).alias("timestamp_present"),
        _get(v, "$.event_type", "string").alias("event_type"),
        _get(v, "$.feature", "string").alias("feature"),
        _get(v, "$.feature", "variant").isNotNull().alias("has_feature"),
        F.coalesce(_get(v, "$.session_duration_sec", "double"), F.lit(0.0))
        .alias("session_duration_sec"),
        "ingested_at",
    )
    # Emit the fields through a one-element generator. Filters on them (``is_object``,
    # a reason) then stay above it: pushed below, Spark would substitute each field's
    # expression and parse the document again for every field the filter reads.
    return fields.select(F.inline(F.array(F.struct(*fields.columns))))


def delivered_rows(raw: DataFrame) -> DataFrame:
    """The normalised columns of raw documents that are JSON objects, copies included.
    Enough for whatever counts distinct users, and without a shuffle."""
    return parse_documents(raw).where("is_object").select(*NORMALIZED_COLUMNS)


def typed_rows(parsed: DataFrame) -> DataFrame:
    """The normalised columns of parsed documents that are JSON objects, one row per
    document. Copies share every value, so comparing whole rows finds them by hashing."""
    return parsed.where("is_object").select(*NORMALIZED_COLUMNS).distinct()


def unusable_rows(parsed: DataFrame) -> DataFrame:
    """``log_id, reason, doc`` of parsed documents with a problem, one row per ``log_id``."""
    reason = (F.when(~F.col("is_object"), "unparseable_json")
              .when(F.col("user_id").isNull(), "missing_user")
              .when(~F.col("timestamp_present"), "missing_timestamp")
              .when(F.col("event_time").isNull(), "bad_timestamp"))
    return (parsed.select("log_id", reason.alias("reason"), "doc")
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["log_id"]))


def normalize_activity(raw: DataFrame) -> DataFrame:
    """One typed row per distinct document that parses as a JSON object.

    ``user_id`` is the first non-null of ``member_id``, ``userId``, ``userID`` as text
    (so 7 and "7" are one user; a ``user_id`` key is not consulted);
    ``customer_id_clean`` is ``customer_id`` else ``customerId`` as text; ``event_time``
    reads ``{"$date": ...}``, ISO-8601 text with 'Z' or an offset, or
    ``yyyy-MM-dd HH:mm:ss`` as UTC, else NULL; ``has_feature`` tells whether the feature
    key is present even with a null value; a missing or null duration is 0.
    """
    return typed_rows(parse_documents(raw))


def invalid_activity_docs(raw: DataFrame) -> DataFrame:
    """Documents that cannot be used as they are, with the first problem found:
    ``unparseable_json``, ``missing_user``, ``missing_timestamp`` or ``bad_timestamp``."""
    return unusable_rows(parse_documents(raw))


def _day(activity: DataFrame) -> Column:
    return utc_date(activity["event_time"])


def user_weekly_activity(activity: DataFrame) -> DataFrame:
    """Events and total duration per user and Sunday-based week number (years merge)."""
    week = sunday_week(utc_date(F.col("event_time")))
    return (activity.groupBy("user_id", week.alias("week"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("session_duration_sec").cast("double").alias("total_duration_sec")))


def weekly_session_profile(activity: DataFrame, by_year: bool = False,
                           probs=(0.25, 0.5, 0.75), names=("p25", "p50", "p75")) -> DataFrame:
    """Per user: documents per active week and exact quartiles of session durations.

    A week is the Sunday-based week number of the UTC day (``by_year=False`` merges
    equal numbers of different years) or the pair (year, week number). Documents
    without a time form one NULL week; documents without a user form one NULL user.
    A quartile is the smallest duration d with at least p of the user's durations <= d.

    One grouping-sets aggregate counts documents per (user, week) and per (user,
    duration), so the documents are read once. A user then costs one row per active
    week and per distinct duration, never one per document.
    """
    day = utc_date(F.col("event_time"))
    week_cols = ["_y", "_w"] if by_year else ["_w"]
    keyed = activity.select("user_id", F.year(day).alias("_y"), sunday_week(day).alias("_w"),
                            "session_duration_sec")
    dur = "session_duration_sec"
    counted = (keyed.groupingSets([["user_id", *week_cols], ["user_id", dur]],
                                  "user_id", *week_cols, dur)
               .agg(F.count(F.lit(1)).alias("_c"), (F.grouping(dur) == 0).alias("_is_dur")))
    dur_c = F.when(F.col("_is_dur"), F.col("_c")).otherwise(F.lit(0))
    by_user = Window.partitionBy("user_id")
    running = by_user.orderBy("_is_dur", dur).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (counted.withColumn("_cum", F.sum(dur_c).over(running))
               .withColumn("_n", F.sum(dur_c).over(by_user)))
    quartiles = []
    for p, name in zip(probs, names):
        num, den = p.as_integer_ratio()
        reached = F.col("_is_dur") & (F.col("_cum") * F.lit(den) >= F.col("_n") * F.lit(num))
        quartiles.append(F.min(F.when(reached, F.col(dur))).cast("double").alias(name))
    week_row = ~F.col("_is_dur")
    return counted.groupBy("user_id").agg(
        (F.sum(F.when(week_row, F.col("_c"))) / F.count(F.when(week_row, F.lit(1))))
        .cast("double").alias("avg_sessions_per_week"),
        *quartiles)


def feature_daily_users(activity: DataFrame) -> DataFrame:
    """Distinct users per feature and UTC day over documents that carry a feature key
    (a null feature value included; feature text compared exactly)."""
    return (activity.where("has_feature")
            .groupBy("feature", day_text(utc_date(F.col("event_time"))).alias("date"))
            .agg(F.count_distinct("user_id").alias("DAU")))


def onboarding_journeys(activity: DataFrame, steps=ONBOARDING_STEPS) -> DataFrame:
    """Each user's onboarding events as (event, time) pairs, repeats kept, sorted by time
    with NULL times first, then by event name."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("event_time").alias("t"),
                                                 F.col("event_type").alias("e"))))
    return (activity.where(F.col("event_type").isin(*steps))
            .groupBy("user_id")
            .agg(F.transform(pairs, lambda x: F.struct(x["e"].alias("event"),
                                                       x["t"].alias("time")))
                 .alias("events")))


def user_engagement_totals(activity: DataFrame) -> DataFrame:
    """Per user: documents, feature clicks, total duration and the weighted score
    ``sessions + 2 * feature_clicks + total_duration / 100``."""
    agg = (activity.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.count_if(F.col("event_type") == "feature_click").alias("feature_clicks"),
                F.sum("session_duration_sec").cast("double").alias("total_duration")))
    return agg.withColumn(
        "engagement_score",
        F.col("sessions") + F.lit(2) * F.col("feature_clicks") + F.col("total_duration") / 100)


def top_engaged_users(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the highest engagement score, ties by user id (NULL last)."""
    return (user_engagement_totals(activity)
            .orderBy(F.desc("engagement_score"), F.asc_nulls_last("user_id"))
            .limit(k))


def onboarding_events(activity: DataFrame, steps=ONBOARDING_STEPS) -> DataFrame:
    """The documents of onboarding steps."""
    return activity.where(F.col("event_type").isin(*steps))


def onboarding_funnel(activity: DataFrame, steps=ONBOARDING_STEPS) -> DataFrame:
    """Distinct users reaching each onboarding step and their share of signed-up users.
    Always one row per step."""
    spark = activity.sparkSession
    step_table = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(steps)], "step_no int, step string")
    reached = (activity.where(F.col("event_type").isin(*steps) & F.col("user_id").isNotNull())
               .groupBy(F.col("event_type").alias("step"))
               .agg(F.count_distinct("user_id").alias("users")))
    rows = (step_table.join(F.broadcast(reached), "step", "left")
            .withColumn("users", F.coalesce("users", F.lit(0)).cast("long")))
    first = F.max(F.when(F.col("step_no") == 1, F.col("users"))).over(Window.partitionBy())
    return rows.select("step_no", "step", "users",
                       pct_round(F.col("users"), first).alias("pct_of_signups"))


def feature_adoption_by_tier(activity: DataFrame, account_tiers: DataFrame) -> DataFrame:
    """Distinct users and documents per (current plan tier, feature).

    ``account_tiers`` has ``customer_id`` and ``plan_tier`` (one row per account).
    Documents are first reduced to (account, feature, user) counts so that a heavy
    account costs one row per user and feature in the join.
    """
    per_user = (activity.where(F.col("feature").isNotNull()
                               & F.col("customer_id_clean").isNotNull())
                .groupBy("customer_id_clean", "feature", "user_id")
                .agg(F.count(F.lit(1)).alias("_docs")))
    tiers = account_tiers.select(F.col("customer_id").cast("string").alias("customer_id_clean"),
                                 "plan_tier")
    return (per_user.join(tiers, "customer_id_clean", "left")
            .groupBy("plan_tier", "feature")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.sum("_docs").cast("long").alias("events")))


def approx_feature_daily_users(activity: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``feature_daily_users`` with HyperLogLog++ distinct counts (relative std. error ``rsd``).

    The default 0.02 keeps a 5% error at 2.5 standard errors (about 99% of groups) with
    a quarter of the sketch size that 0.01 needs; small groups are counted almost
    exactly by the sketch's linear-counting range.
    """
    return (activity.where("has_feature")
            .groupBy("feature", day_text(utc_date(F.col("event_time"))).alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("DAU_estimate")))


def approx_daily_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day, documents without a time or user left out."""
    return (activity.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(utc_date(F.col("event_time")).alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users_estimate")))


def approx_session_quartiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per user, duration quartiles from a mergeable quantile sketch (rank error about
    ``1 / accuracy``); a heavy user is summarised map-side before the shuffle."""
    q = F.percentile_approx("session_duration_sec", [0.25, 0.5, 0.75], accuracy)
    return (activity.groupBy("user_id").agg(q.alias("_q"))
            .select("user_id",
                    F.col("_q")[0].cast("double").alias("p25"),
                    F.col("_q")[1].cast("double").alias("p50"),
                    F.col("_q")[2].cast("double").alias("p75")))


def daily_account_usage(documents: DataFrame, customers: DataFrame) -> DataFrame:
    """Documents and their total duration per account, UTC day and feature, for documents that
    have a time and a known account. Rows without a feature form one NULL feature.

    Every row of ``documents`` counts. They are added up before the accounts are looked up, so a
    busy account costs a row per day and feature there.
    """
    accounts = customers.select("customer_id", F.col("customer_id").cast("string").alias("customer_id_clean"))
    return (documents.where("event_time is not null and customer_id_clean is not null")
            .groupBy("customer_id_clean", utc_date(F.col("event_time")).alias("date"), "feature")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("session_duration_sec").cast("double").alias("session_duration_sec"))
            .join(accounts, "customer_id_clean")
            .select("customer_id", "date", "feature", "sessions", "session_duration_sec"))
