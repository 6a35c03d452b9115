"""Prospect-management features at the cutoff: programmes, ratings, managers,
contacts and strategy tasks.

Ratings are a change log with a start only: each rating holds until the day
before the subject's next rating. Assignments and programmes carry start and
stop dates. Contact reports and tasks are dated events; their cutoff is the
midnight that starts the last day of fiscal year T.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givesnap.config import CODES, RunParams
from givesnap.functions import calendar_date, dollar_lower_bound, fiscal_year, flag
from givesnap.operators.aggregates import ordered_join, top_per_group
from givesnap.operators.ranking import global_row_number
from givesnap.plans.channels import household_map


# Programmes -----------------------------------------------------------------

def program_years(programs: DataFrame, p: RunParams) -> DataFrame:
    """Start and stop fiscal years of each prospect programme row.

    Start: start_date, else date_added. Stop: stop_date, else date_modified
    for an inactive row, else open (NULL).
    """
    m = p.fy_start_month
    start = fiscal_year(F.coalesce("start_date", "date_added"), m)
    stop = F.coalesce(
        fiscal_year("stop_date", m),
        F.when(F.col("active_ind") == F.lit("N"), fiscal_year("date_modified", m)),
    )
    return programs.withColumns({"start_fy": start, "stop_fy": stop})


def prospect_flags(constituents: DataFrame, programs: DataFrame, p: RunParams) -> DataFrame:
    """Households with a major-gift programme record started by T, and one still open at T."""
    t = F.lit(p.training_fy)
    km = program_years(programs, p).filter(
        (F.col("program_code") == F.lit(CODES.major_gift_program)) & (F.col("start_fy") <= t)
    )
    return (
        km.join(household_map(constituents), "id_number")
        .groupBy("household_id")
        .agg(F.max((F.col("stop_fy").isNull() | (F.col("stop_fy") > t)).cast("int")).alias("_open"))
        .select(
            "household_id",
            F.lit("Y").alias("prospect_any"),
            F.when(F.col("_open") == 1, F.lit("Y")).alias("prospect_active"),
        )
    )


def prospect_bridge(constituents: DataFrame, programs: DataFrame, p: RunParams) -> DataFrame:
    """Distinct (household, prospect) pairs with a programme record open at T."""
    t = F.lit(p.training_fy)
    open_rows = program_years(programs, p).filter(
        (F.col("start_fy") <= t) & (F.col("stop_fy").isNull() | (F.col("stop_fy") > t))
    )
    return (
        open_rows.join(household_map(constituents), "id_number")
        .select("household_id", "prospect_id")
        .distinct()
    )


def prospect_households(constituents: DataFrame, programs: DataFrame) -> DataFrame:
    """Distinct (household, prospect) pairs linked in any programme and year."""
    return (
        programs.select("prospect_id", "id_number")
        .join(household_map(constituents), "id_number")
        .select("household_id", "prospect_id")
        .distinct()
    )


# Contact reports ------------------------------------------------------------

def _reports_in_lag_years(reports: DataFrame, p: RunParams) -> DataFrame:
    """Reports in fiscal years T-4 .. T, with lag and calendar day.

    The fiscal-year window is given as a date range on contact_date, which
    the Parquet scan can push down, instead of a filter on a derived year.
    """
    lo = p.fy_start(p.training_fy - p.lag_years + 1)
    hi = p.fy_end_exclusive(p.training_fy)
    d = F.col("contact_date")
    return (
        reports.filter((d >= F.lit(lo).cast("timestamp_ntz")) & (d < F.lit(hi).cast("timestamp_ntz")))
        .withColumn("lag", (F.lit(p.training_fy) - fiscal_year(d, p.fy_start_month)).cast("int"))
        .withColumn("contact_day", calendar_date(d))
    )


def visit_counts(constituents: DataFrame, reports: DataFrame, p: RunParams) -> DataFrame:
    """Distinct visit days and distinct visiting officers per household and lag year."""
    visits = _reports_in_lag_years(reports.filter(F.col("contact_type") == F.lit(CODES.visit_type)), p)
    return (
        visits.join(household_map(constituents), "id_number")
        .groupBy("household_id", "lag")
        .agg(
            F.count_distinct("contact_day").alias("visits"),
            F.count_distinct("author_id").alias("visitors"),
        )
    )


def outreach_days(constituents: DataFrame, reports: DataFrame, p: RunParams) -> DataFrame:
    """Distinct email days and phone days per household and lag year (all households)."""
    typ = F.col("contact_type")
    outreach = _reports_in_lag_years(reports.filter(typ.isin(CODES.email_type, CODES.phone_type)), p)
    counts = (
        outreach.join(household_map(constituents), "id_number")
        .groupBy("household_id", "lag")
        .agg(
            F.count_distinct(F.when(typ == F.lit(CODES.email_type), F.col("contact_day"))).alias("email_days"),
            F.count_distinct(F.when(typ == F.lit(CODES.phone_type), F.col("contact_day"))).alias("phone_days"),
        )
    )
    grid = (
        constituents.select("household_id")
        .distinct()
        .select("household_id", F.explode(F.sequence(F.lit(0), F.lit(p.lag_years - 1))).alias("lag"))
    )
    return grid.join(counts, ["household_id", "lag"], "left").select(
        "household_id",
        F.col("lag").cast("int"),
        F.coalesce("email_days", F.lit(0)).cast("long").alias("email_days"),
        F.coalesce("phone_days", F.lit(0)).cast("long").alias("phone_days"),
    )


def contact_lag_features(constituents: DataFrame, reports: DataFrame, p: RunParams) -> DataFrame:
    """Wide per-household contact features for each lag year k = 0..4.

    visits_tfy{k} and visitors_tfy{k}: distinct visit days and distinct
    visiting officers (NULL when the household had no visit that year);
    email_days_tfy{k} and phone_days_tfy{k}: distinct email and phone days
    (0 when none). Reports are first reduced to distinct (household, type,
    lag, day) and (household, lag, officer) rows, so the final aggregation
    is a plain conditional count with no per-column distinct expansion.
    """
    typ = F.col("contact_type")
    kept = _reports_in_lag_years(
        reports.filter(typ.isin(CODES.visit_type, CODES.email_type, CODES.phone_type)), p
    ).join(household_map(constituents), "id_number")
    lag = F.col("lag")
    days = (
        kept.select("household_id", "contact_type", "lag", "contact_day")
        .distinct()
        .groupBy("household_id")
        .agg(
            *[
                F.count(F.when((typ == F.lit(code)) & (lag == F.lit(k)), F.lit(1))).alias(f"{name}_tfy{k}")
                for name, code in (
                    ("visits", CODES.visit_type),
                    ("email_days", CODES.email_type),
                    ("phone_days", CODES.phone_type),
                )
                for k in range(p.lag_years)
            ]
        )
    )
    visitors = (
        kept.filter((typ == F.lit(CODES.visit_type)) & F.col("author_id").isNotNull())
        .select("household_id", "lag", "author_id")
        .distinct()
        .groupBy("household_id")
        .agg(*[F.count(F.when(lag == F.lit(k), F.lit(1))).alias(f"visitors_tfy{k}") for k in range(p.lag_years)])
    )
    lags = range(p.lag_years)
    joined = days.join(visitors, "household_id", "left")
    # A lag year without a visit day has no visit row at all.
    return joined.select(
        "household_id",
        *[
            F.when(F.col(f"visits_tfy{k}") > 0, F.col(f"visits_tfy{k}")).cast("long").alias(f"visits_tfy{k}")
            for k in lags
        ],
        *[
            F.when(F.col(f"visits_tfy{k}") > 0, F.coalesce(F.col(f"visitors_tfy{k}"), F.lit(0)))
            .cast("long")
            .alias(f"visitors_tfy{k}")
            for k in lags
        ],
        *[F.col(f"email_days_tfy{k}").cast("long") for k in lags],
        *[F.col(f"phone_days_tfy{k}").cast("long") for k in lags],
    )


def contact_totals(constituents: DataFrame, reports: DataFrame, p: RunParams) -> DataFrame:
    """The busiest member's number of reports of each type before the cutoff.

    Reports are first reduced to distinct (person, type, report) so that a
    report delivered twice counts once, then counted with partial
    aggregation per person and type.
    """
    cutoff = F.lit(p.cutoff_midnight).cast("timestamp_ntz")
    codes = dict((code, name) for name, code in CODES.contact_type_columns)
    per_person = (
        reports.filter((F.col("contact_date") < cutoff) & F.col("contact_type").isin(*codes))
        .select("id_number", "contact_type", "report_id")
        .distinct()
        .groupBy("id_number")
        .agg(
            *[
                F.count(F.when(F.col("contact_type") == F.lit(code), F.lit(1))).alias(name)
                for code, name in codes.items()
            ]
        )
    )
    names = [name for name, _ in CODES.contact_type_columns]
    return (
        household_map(constituents)
        .join(per_person, "id_number", "left")
        .groupBy("household_id")
        .agg(*[F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in names])
    )


def last_contacts(constituents: DataFrame, reports: DataFrame, p: RunParams) -> DataFrame:
    """The day of the latest contact report of any kind on a household's members, up to the end of year T."""
    end = F.lit(p.fy_end_exclusive(p.training_fy)).cast("timestamp_ntz")
    latest = reports.filter(F.col("contact_date") < end).groupBy("id_number").agg(F.max("contact_date").alias("latest"))
    return (
        latest.join(household_map(constituents), "id_number")
        .groupBy("household_id")
        .agg(calendar_date(F.max("latest")).alias("last_contact"))
    )


def unmanaged_households(scores: DataFrame, managers: DataFrame, ratings: DataFrame, contacts: DataFrame) -> DataFrame:
    """Scored households without a manager, the one with the highest predicted giving first.

    scores(household_id, predicted) may hold several members of a household;
    the other inputs have at most one row per household.
    """
    best = scores.groupBy("household_id").agg(F.max("predicted").alias("predicted"))
    found = (
        best.join(managers, "household_id", "left_anti")
        .join(ratings.select("household_id", "evaluation_lower_bound"), "household_id", "left")
        .join(contacts.select("household_id", "last_contact"), "household_id", "left")
        .select("household_id", "predicted", "evaluation_lower_bound", "last_contact")
    )
    return global_row_number(found, [F.col("predicted").desc(), F.col("household_id")], "priority")


# Ratings --------------------------------------------------------------------

def rating_lower_bound(evaluations: DataFrame) -> DataFrame:
    """Lower end in dollars of each evaluation's rating label."""
    return evaluations.select(
        "evaluation_id", "rating_code", dollar_lower_bound("rating_code", "rating_desc").alias("lower_bound")
    )


def rating_intervals(evaluations: DataFrame, p: RunParams) -> DataFrame:
    """Validity interval of each research (PR) and overall (UR) rating.

    The subject is the prospect id as text, else the person. A rating ends
    the day before the subject's next rating of either type; the latest
    active rating runs to the end of today's month; otherwise the rating
    ends on its modification date. Same-day ratings are ordered by type and
    rating code, so one of them ends the day before.
    """
    types = (CODES.research_rating_type, CODES.overall_rating_type)
    ev = evaluations.filter(F.col("evaluation_type").isin(*types)).withColumns(
        {
            "subject": F.coalesce(F.col("prospect_id").cast("string"), F.col("id_number")),
            "start": calendar_date("evaluation_date"),
        }
    )
    by_subject = Window.partitionBy("subject")
    ordered = by_subject.orderBy(
        F.col("start").asc(), F.col("evaluation_type").asc(), F.col("rating_code").asc_nulls_last(), F.col("evaluation_id").asc()
    )
    next_start = F.lead("start").over(ordered)
    latest = F.max("start").over(by_subject)
    stop = (
        F.when(
            (F.col("active_ind") == F.lit("Y")) & (F.col("start") == latest),
            F.last_day(F.lit(p.today)),
        )
        .when(next_start.isNotNull(), F.date_sub(next_start, 1))
        .otherwise(calendar_date("date_modified"))
    )
    return ev.select(
        "evaluation_id",
        "subject",
        "evaluation_type",
        "start",
        stop.alias("stop"),
        dollar_lower_bound("rating_code", "rating_desc").alias("lower_bound"),
        "rating_desc",
        "id_number",
        "prospect_id",
    )


def _rating_winner(rows: DataFrame) -> DataFrame:
    """Per household: latest start, then latest stop, then highest bound (NULL last)."""
    return top_per_group(
        rows,
        ["household_id"],
        [
            F.col("start").desc(),
            F.col("stop").desc(),
            F.col("lower_bound").desc_nulls_last(),
            F.col("rating_desc").asc_nulls_last(),
            F.col("evaluation_id").asc(),
        ],
    )


def _in_force(intervals: DataFrame, rating_type: str, p: RunParams) -> DataFrame:
    cutoff = F.lit(p.cutoff)
    return intervals.filter(
        (F.col("evaluation_type") == F.lit(rating_type))
        & (F.col("start") <= cutoff)
        & (F.col("stop") >= cutoff)
    )


def research_rating(constituents: DataFrame, evaluations: DataFrame, p: RunParams) -> DataFrame:
    """The research rating in force at the cutoff per household, linked by person."""
    rows = _in_force(rating_intervals(evaluations, p), CODES.research_rating_type, p).join(
        household_map(constituents), "id_number"
    )
    return _rating_winner(rows).select(
        "household_id",
        F.col("rating_desc").alias("evaluation_rating"),
        F.col("lower_bound").alias("evaluation_lower_bound"),
    )


def overall_rating(constituents: DataFrame, programs: DataFrame, evaluations: DataFrame, p: RunParams) -> DataFrame:
    """The overall rating in force at the cutoff per household, through its prospects."""
    rows = (
        _in_force(rating_intervals(evaluations, p), CODES.overall_rating_type, p)
        .drop("id_number")
        .join(prospect_bridge(constituents, programs, p), "prospect_id")
    )
    return _rating_winner(rows).select(
        "household_id", F.col("rating_desc").alias("uor"), F.col("lower_bound").alias("uor_lower_bound")
    )


# Assignments ----------------------------------------------------------------

def on_staff(officers: DataFrame, day) -> DataFrame:
    """Officers on staff on a day: started by it and not stopped before it."""
    d = F.lit(day)
    return officers.filter(
        (F.col("start_dt") <= d) & (F.col("stop_dt").isNull() | (F.col("stop_dt") >= d))
    )


def assignment_tenure(assignments: DataFrame, officers: DataFrame, p: RunParams) -> DataFrame:
    """Months assigned and months since, per distinct manager assignment begun by the cutoff.

    end = last day of the month of the earlier of the stop and the cutoff.
    Months run from the first of the start month to end, and from end to
    the cutoff, both rounded up. The officer is named only if on staff at
    the cutoff. The staff table is small and fixed, so it is broadcast.
    """
    cutoff = F.lit(p.cutoff)
    rows = (
        assignments.filter(
            F.col("assignment_type").isin(*CODES.manager_assignment_types) & (F.col("start_dt") <= cutoff)
        )
        .select("prospect_id", "officer_id", "start_dt", "stop_dt")
        .distinct()
    )
    end = F.last_day(F.least(F.coalesce(F.col("stop_dt"), cutoff), cutoff))
    staff = on_staff(officers, p.cutoff).select("officer_id", F.col("report_name").alias("officer_name"))
    return (
        rows.withColumn("_end", end)
        .join(F.broadcast(staff), "officer_id", "left")
        .select(
            "prospect_id",
            "officer_id",
            "start_dt",
            "stop_dt",
            F.ceil(F.months_between(F.col("_end"), F.trunc("start_dt", "month"))).cast("long").alias("months_assigned"),
            F.ceil(F.months_between(cutoff, F.col("_end"))).cast("long").alias("months_since"),
            ((F.col("start_dt") <= cutoff) & (F.col("stop_dt").isNull() | (F.col("stop_dt") >= cutoff))).alias("is_current"),
            "officer_name",
        )
    )


def current_managers(constituents, programs, assignments, officers, p: RunParams) -> DataFrame:
    """Current managers per household, longest tenure first, and the longest tenure."""
    cur = assignment_tenure(assignments, officers, p).filter("is_current")
    rows = cur.join(prospect_bridge(constituents, programs, p), "prospect_id")
    return rows.groupBy("household_id").agg(
        ordered_join(F.col("officer_name"), [-F.col("months_assigned"), F.col("officer_name")]).alias("gos"),
        F.lit("Y").alias("gos_flag"),
        F.max("months_assigned").alias("months_assigned"),
    )


def past_manager(constituents, programs, assignments, officers, p: RunParams) -> DataFrame:
    """The most recently ended manager assignment per household (ties: longest held)."""
    past = assignment_tenure(assignments, officers, p).filter(~F.col("is_current"))
    rows = past.join(prospect_bridge(constituents, programs, p), "prospect_id")
    best = top_per_group(
        rows,
        ["household_id"],
        [
            F.col("months_since").asc(),
            F.col("months_assigned").desc(),
            F.col("officer_name").asc_nulls_last(),
        ],
    )
    return best.select(
        "household_id",
        F.col("officer_name").alias("past_gos"),
        F.lit("Y").alias("past_gos_flag"),
        F.col("months_assigned").alias("past_months_assigned"),
        F.col("months_since").alias("past_months_since"),
    )


def managed_status(constituents: DataFrame, assignments: DataFrame, officers: DataFrame, p: RunParams) -> DataFrame:
    """Managed status per household at the cutoff (alphabetically smallest member value).

    Staff assignments are those of officers on the managed teams that start
    by the cutoff and stop at or after it; an open active assignment stops
    today. Team is today's team of the officer.
    """
    cutoff = F.lit(p.cutoff)
    teams = officers.filter(F.col("team").isin(*CODES.managed_teams)).select("officer_id", "team")
    stop = F.coalesce(
        F.col("stop_dt"),
        F.when(F.col("active_ind") == F.lit("Y"), F.lit(p.today)),
    )
    staff_rows = (
        assignments.join(F.broadcast(teams), "officer_id")
        .filter((F.col("start_dt") <= cutoff) & (stop >= cutoff))
        .groupBy("id_number")
        .agg(
            F.max(((F.col("assignment_type") == "PM") & (F.col("team") == "MG")).cast("int")).alias("_mgo"),
            F.max((F.col("assignment_type") == "LG").cast("int")).alias("_lgo"),
            F.lit(1).alias("_any"),
        )
    )
    status = (
        F.when(F.col("_mgo") == 1, F.lit("mgo_managed"))
        .when(F.col("_lgo") == 1, F.lit("lgo_managed"))
        .when(F.col("_any").isNull(), F.lit("never_managed"))
        .otherwise(F.lit("no_longer_managed"))
    )
    return (
        household_map(constituents)
        .join(staff_rows, "id_number", "left")
        .groupBy("household_id")
        .agg(F.min(status).alias("managed_status"))
    )


# Tasks ----------------------------------------------------------------------

def strategy_task(constituents: DataFrame, programs: DataFrame, tasks: DataFrame, p: RunParams) -> DataFrame:
    """Earliest scheduled date among the household's prospects' latest open strategy tasks."""
    cutoff = F.lit(p.cutoff_midnight).cast("timestamp_ntz")
    status = F.col("task_status_code")
    open_st = tasks.filter(
        (F.col("task_code") == F.lit(CODES.strategy_task_code))
        & (F.col("date_added") < cutoff)
        & status.isNotNull()
        & ~status.isin(*CODES.closed_task_statuses)
    )
    per_prospect = top_per_group(
        open_st, ["prospect_id"], [F.col("date_added").desc(), F.col("task_id").asc()]
    )
    rows = per_prospect.join(prospect_households(constituents, programs), "prospect_id")
    best = top_per_group(
        rows, ["household_id"], [F.col("sched_date").asc_nulls_last(), F.col("task_id").asc()]
    )
    return best.select(
        "household_id",
        F.col("sched_date").alias("strategy_sched_date"),
        F.when(F.col("task_description").isNotNull(), F.lit("Y")).alias("has_strategy_flag"),
    )
