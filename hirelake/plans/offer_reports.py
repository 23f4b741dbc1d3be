"""Reports for placement offices and recruiters that supplement the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    grouping,
    lag,
    lit,
    map_from_entries,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from hirelake.entities import LOAD_ORDER, OFFERS
from hirelake.functions.columns import stack
from hirelake.functions.measures import count_flagged, mean, percent, ratio
from hirelake.operators.joins import lookup_join
from hirelake.operators.ranking import top_n_per_key
from hirelake.operators.spells import compute_state_intervals
from hirelake.plans.dashboard import TOP_N
from hirelake.plans.dimensions import FIRST_DAY, LAST_DAY
from hirelake.plans.layers import ARRIVAL_COLUMNS, Layers

SECONDS_PER_DAY = 24 * 60 * 60


def late_parent_offers(layers: Layers) -> DataFrame:
    """Return the cleaned offers with a late-arriving parent, which incremental runs can miss."""
    offers = layers.with_arrivals(layers["clean_offers"])
    parent_rows = (
        (lit(parent.name), parent.id, "load_ts", arrival_column)
        for parent, arrival_column in ARRIVAL_COLUMNS.items()
    )
    offer_parents = offers.select(
        *OFFERS.keys,
        stack(parent_rows, "parent", "parent_id", "offer_load_ts", "parent_load_ts"),
    )
    days_late = datediff(to_date("parent_load_ts"), to_date("offer_load_ts"))
    return offer_parents.filter("parent_load_ts > offer_load_ts").withColumn(
        "days_late", days_late
    )


def status_transitions(layers: Layers) -> DataFrame:
    """Return the count and average duration in days of each offer status transition."""
    timestamped_offers = layers.valid(OFFERS).filter("updated_at IS NOT NULL")
    states = timestamped_offers.select(
        *OFFERS.keys, *OFFERS.recency, "offer_status"
    ).distinct()
    intervals = compute_state_intervals(
        states, OFFERS.keys, ["offer_status"], "updated_at", LOAD_ORDER
    )

    initial_transition = (when(col("is_first"), "START"), "offer_status", lit(None))
    next_transition = (
        "offer_status",
        "next_state.offer_status",
        expr("bigint(ended_at - started_at)"),
    )
    transitions = intervals.select(
        *OFFERS.keys,
        stack(
            [initial_transition, next_transition], "from_status", "to_status", "seconds"
        ),
    )
    transitions = transitions.dropna(subset=["from_status", "to_status"])
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("transitions"),
        count_distinct(*OFFERS.keys).alias("offer_lines"),
        (avg("seconds") / SECONDS_PER_DAY).alias("avg_days"),
    )


def cohort_placement(layers: Layers) -> DataFrame:
    """Return the placement rate per college and graduation year, including students with no offers."""
    offers = layers["clean_offers"]
    per_student = offers.groupBy("student_id").agg(
        F.max("is_accepted").alias("has_accepted"),
        F.max("is_joined").alias("has_joined"),
        F.max("ctc_lpa").alias("best"),
    )
    cohorts = (
        layers["clean_students"]
        .join(per_student, "student_id", "left")
        .groupBy("college_id", "grad_year")
    )
    return cohorts.agg(
        count("*").alias("students"),
        count("best").alias("offered_students"),
        count_flagged("has_accepted").alias("accepted_students"),
        count_flagged("has_joined").alias("placed_students"),
        percent(count_flagged("has_joined"), count("*")).alias("placed_pct"),
        mean("best").alias("avg_best_ctc"),
    )


def multi_offer_students(layers: Layers) -> DataFrame:
    """Return the students with multiple accepted offers, which inflate the offer-based placement rate."""
    sort_key = struct(
        (-col("ctc_lpa")).alias("negated_ctc"),
        "offer_id",
        "offer_line_id",
        "company_id",
    )
    accepted = layers["clean_offers"].filter("is_accepted = 1")
    per_student = accepted.groupBy("student_id").agg(
        count_distinct("offer_id").alias("accepted_offers"),
        count_distinct("company_id").alias("companies"),
        count_distinct(when(col("is_joined") == 1, col("offer_id"))).alias(
            "joined_offers"
        ),
        F.min(sort_key).alias("best"),
    )
    return per_student.filter("accepted_offers > 1").selectExpr(
        "* EXCEPT (best)",
        "-best.negated_ctc AS best_ctc",
        "best.offer_id AS best_offer_id",
        "best.company_id AS best_company_id",
    )


def monthly_trend(layers: Layers) -> DataFrame:
    """Return offer metrics per industry for every calendar month, with year-to-date and prior-year counts."""
    count_columns = ["offers", "accepted_offers", "joined_offers"]
    monthly = (
        layers.dated_offers(
            "industry", "offer_date", "is_accepted", "is_joined", "ctc_lpa"
        )
        .groupBy("industry", trunc("offer_date", "month").alias("month_start"))
        .agg(
            struct(
                count("*").alias("offers"),
                count_flagged("is_accepted").alias("accepted_offers"),
                count_flagged("is_joined").alias("joined_offers"),
                mean("ctc_lpa").alias("avg_ctc"),
            ).alias("figures")
        )
    )
    # Each industry has at most one row per calendar month. Collecting these into a map lets us fill in missing
    # months without scanning the offers a second time to list the industries.
    metrics_by_month = map_from_entries(collect_list(struct("month_start", "figures")))
    month_spine = f"explode(sequence(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 MONTH)) AS month_start"
    gap_filled = (
        monthly.groupBy("industry")
        .agg(metrics_by_month.alias("by_month"))
        .selectExpr("industry", "by_month", month_spine)
        .selectExpr(
            "industry",
            "month_start",
            "try_element_at(by_month, month_start) AS figures",
        )
        .select("industry", "month_start", "figures.*")
        .fillna(0, count_columns)
    )
    industry_window = Window.partitionBy("industry").orderBy("month_start")
    ytd_window = Window.partitionBy("industry", year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled.withColumns(
        {
            "year_to_date_offers": F.sum("offers").over(ytd_window),
            "prior_year_offers": lag("offers", 12).over(industry_window),
        }
    )


def joining_schedule(layers: Layers) -> DataFrame:
    """Aggregate accepted offers by company and expected join month, using dim_date as a role-playing dimension."""
    # Safe to broadcast: dim_date has a fixed row count regardless of data volume.
    dim_join_date = layers["dim_date"].selectExpr(
        "date_value AS expected_join_date",
        "year AS join_year",
        "month AS join_month",
        "is_weekend",
    )
    offers = layers.offers(
        "company_id", "offer_date", "expected_join_date", "is_accepted", "is_joined"
    )
    accepted = offers.filter("is_accepted = 1").join(
        broadcast(dim_join_date), "expected_join_date"
    )
    lead_days = expr(
        "if(offer_date <= expected_join_date, datediff(expected_join_date, offer_date), NULL)"
    )
    return accepted.groupBy("company_id", "join_year", "join_month").agg(
        count("*").alias("expected_joins"),
        count_flagged("is_joined").alias("already_joined"),
        count_if("is_weekend").alias("weekend_starts"),
        ratio(F.sum(lead_days), count(lead_days)).alias("avg_lead_days"),
    )


def calendar_activity(layers: Layers) -> DataFrame:
    """Count the offers made and the accepted offers due to start on every date in dim_date."""
    offers = layers.offers("offer_date", "expected_join_date", "is_accepted")
    date_roles = [
        ("offer_date", lit(1), lit(0)),
        ("expected_join_date", lit(0), "is_accepted"),
    ]
    daily_counts = (
        offers.select(stack(date_roles, "date_value", "made", "due"))
        .groupBy("date_value")
        .agg(F.sum("made").alias("offers_made"), F.sum("due").alias("joins_due"))
    )
    dim_date = layers["dim_date"]
    return (
        dim_date.join(daily_counts, "date_value", "left")
        .select(*dim_date.columns, "offers_made", "joins_due")
        .fillna(0)
    )


def top_recruiters_per_college(layers: Layers) -> DataFrame:
    """Return each college's top recruiters by offer count, with their current names and share of its offers."""
    offer_counts = (
        layers.dated_offers("college_id", "company_id", "ctc_lpa")
        .groupingSets(
            [["college_id", "company_id"], ["college_id"]], "college_id", "company_id"
        )
        .agg(
            grouping("company_id").alias("is_total"),
            count("*").alias("offers"),
            mean("ctc_lpa").alias("avg_ctc"),
        )
    )
    # Rank the college's subtotal row first, so the share can be computed without a window over all its companies.
    order_by = [desc("is_total"), desc("offers"), desc("avg_ctc"), asc("company_id")]
    top_recruiters = (
        top_n_per_key(offer_counts, ["college_id"], order_by, TOP_N + 1, "rank")
        .withColumn(
            "share_pct",
            percent("offers", F.max("offers").over(Window.partitionBy("college_id"))),
        )
        .filter("rank > 1")
    )
    company_names = (
        layers["dim_company"].filter("is_current").select("company_id", "company_name")
    )
    return lookup_join(top_recruiters, company_names, ["company_id"]).selectExpr(
        "college_id",
        "rank - 1 AS position",
        "company_id",
        "company_name",
        "offers",
        "avg_ctc",
        "share_pct",
    )
