"""Household spine, constituent checks and contact-channel features.

Contact points (addresses, phones, emails, jobs) carry partial start and
stop dates. A record is active at T when it started by T and has not
stopped by T; an active status code means it has not stopped at all.
Person records map to households through the constituent extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givesnap.config import CODES, RunParams
from givesnap.functions import flag, partial_fy_lenient, partial_fy_strict, sorted_list
from givesnap.operators.aggregates import exact_quantiles


def household_map(constituents: DataFrame) -> DataFrame:
    """id_number -> household_id for every constituent."""
    return constituents.select("id_number", "household_id")


def household_spine(constituents: DataFrame) -> DataFrame:
    """One row per constituent with household, primary flag and biography."""
    first = F.trim(F.col("first_year"))
    return constituents.select(
        "id_number",
        "household_id",
        "report_name",
        "record_status_code",
        "person_or_org",
        "degrees_concat",
        "program_group",
        "household_city",
        "household_country",
        flag(F.col("id_number") == F.col("household_id")).alias("hh_primary"),
        F.when(first.rlike("^[0-9]+$"), first.try_cast("int")).alias("first_year_num"),
    )


def children_counts(constituents: DataFrame) -> DataFrame:
    """Today's child counts per person (not point-in-time)."""
    return constituents.select("id_number", "children_count", "children_univ_count")


def constituent_problems() -> Column:
    """Sorted names of the checks a constituent row fails (empty when none)."""
    b = F.col("birth_dt")
    bad_birth = b.isNotNull() & (
        ~b.rlike("^[0-9]{8}$")
        | (F.substring(b, 5, 2).try_cast("int") > 12)
        | (F.substring(b, 7, 2).try_cast("int") > 31)
    )
    fy_text = F.col("first_year")
    bad_first = fy_text.isNotNull() & ~F.trim(fy_text).rlike("^[0-9]{4}$")
    no_household = F.col("household_id").isNull()
    checks = F.array(
        F.when(bad_birth, F.lit("bad_birth_dt")),
        F.when(bad_first, F.lit("bad_first_year")),
        F.when(no_household, F.lit("no_household")),
    )
    return F.array_sort(F.array_distinct(F.filter(checks, lambda x: x.isNotNull())))


def validate_constituents(constituents: DataFrame) -> DataFrame:
    """Failing constituent rows with the reasons; identical rows reported once."""
    return (
        constituents.distinct()
        .select("id_number", constituent_problems().alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def household_audit(constituents: DataFrame) -> DataFrame:
    """Distribution over households of members and of primary members.

    Counts per household are reduced to a frequency table first, so the
    exact quartiles aggregate over distinct counts, never over all rows.
    """
    per_hh = constituents.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("id_number") == F.col("household_id"), F.lit(1))).alias("primaries"),
    )
    long = per_hh.select(
        F.explode(
            F.array(
                F.struct(F.lit("members").alias("measure"), F.col("members").alias("value")),
                F.struct(F.lit("primaries").alias("measure"), F.col("primaries").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    freq = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    q = exact_quantiles("value", "n", [0.25, 0.5, 0.75])
    out = freq.groupBy("measure").agg(
        F.min("value").cast("double").alias("min"),
        q.alias("_q"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).cast("double").alias("mean"),
        F.max("value").cast("double").alias("max"),
    )
    return out.select(
        "measure",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        "mean",
        F.col("_q")[2].alias("q3"),
        "max",
    )


def lump_rare_levels(df: DataFrame, column: str, key: str = "id_number", min_count: int = 30) -> DataFrame:
    """Replace text levels seen fewer than min_count times by 'Other'.

    NULL counts as the level 'Missing'. The level counts are joined back by
    value; a shuffle join there is split by adaptive execution when one
    level holds a large share of the rows.
    """
    level = F.coalesce(F.col(column), F.lit("Missing"))
    with_level = df.select(key, level.alias("_level"))
    counts = with_level.groupBy("_level").agg(F.count(F.lit(1)).alias("_n"))
    frequent = counts.filter(F.col("_n") >= min_count).select("_level", F.lit(True).alias("_keep"))
    return with_level.join(frequent, "_level", "left").select(
        key, F.when(F.col("_keep"), F.col("_level")).otherwise(F.lit("Other")).alias("level")
    )


def contact_point_years(points: DataFrame, start_month: int = 9) -> DataFrame:
    """Strict and lenient fiscal years of each record's partial start and stop dates."""
    return points.withColumns(
        {
            "start_fy_strict": partial_fy_strict("start_dt", "date_added", start_month),
            "start_fy_lenient": partial_fy_lenient("start_dt", "date_added", start_month),
            "stop_fy_strict": partial_fy_strict("stop_dt", "date_modified", start_month),
            "stop_fy_lenient": partial_fy_lenient("stop_dt", "date_modified", start_month),
        }
    )


def partial_date_fiscal_years(points: DataFrame, start_month: int = 9) -> DataFrame:
    return contact_point_years(points, start_month).select(
        "record_id", "start_fy_strict", "start_fy_lenient", "stop_fy_strict", "stop_fy_lenient"
    )


def active_records(points: DataFrame, channel: str, active_codes: tuple[str, ...], p: RunParams) -> DataFrame:
    """Records of one channel active at the end of fiscal year T.

    start is the strict start year; stop is the strict stop year, or NULL
    when the status is NULL or one of the channel's active codes.
    """
    status = F.col("status_code")
    recs = points.filter(F.col("channel") == F.lit(channel))
    start = partial_fy_strict("start_dt", "date_added", p.fy_start_month)
    stop = F.when(status.isNull() | status.isin(*active_codes), F.lit(None)).otherwise(
        partial_fy_strict("stop_dt", "date_modified", p.fy_start_month)
    )
    t = F.lit(p.training_fy)
    return (
        recs.withColumns({"_start": start, "_stop": stop})
        .filter((F.col("_start") <= t) & (F.col("_stop").isNull() | (F.col("_stop") > t)))
        .select("id_number", "type_code")
    )


def _household_types(constituents: DataFrame, active: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Per constituent household, the set of listed types active for any member."""
    listed = active.filter(F.col("type_code").isin(*types))
    return (
        household_map(constituents)
        .join(listed, "id_number", "left")
        .groupBy("household_id")
        .agg(F.collect_set("type_code").alias("_types"))
    )


def address_flags(constituents: DataFrame, points: DataFrame, p: RunParams) -> DataFrame:
    """Active address types per household at T and home/alt-home/business/seasonal flags.

    The home flag tests whether a type contains 'H', so an alternate home
    (AH) also sets it; likewise AB sets the business flag.
    """
    active = active_records(points, "address", CODES.address_active, p)
    g = _household_types(constituents, active, CODES.address_types)
    types = F.col("_types")
    return g.select(
        "household_id",
        sorted_list(types).alias("addr_types"),
        flag(F.exists(types, lambda x: x.contains("H"))).alias("has_home_addr"),
        flag(F.array_contains(types, "AH")).alias("has_alt_home_addr"),
        flag(F.exists(types, lambda x: x.contains("B"))).alias("has_bus_addr"),
        flag(F.array_contains(types, "S")).alias("has_seasonal_addr"),
    )


def phone_flags(constituents: DataFrame, points: DataFrame, p: RunParams) -> DataFrame:
    """Active home, business and mobile phones per household at T."""
    active = active_records(points, "telephone", CODES.phone_active, p)
    g = _household_types(constituents, active, CODES.phone_types)
    types = F.col("_types")
    return g.select(
        "household_id",
        sorted_list(types).alias("phone_types"),
        flag(F.array_contains(types, "H")).alias("has_home_phone"),
        flag(F.array_contains(types, "B")).alias("has_bus_phone"),
        flag(F.array_contains(types, "M")).alias("has_mobile_phone"),
    )


def email_flags(constituents: DataFrame, points: DataFrame, p: RunParams) -> DataFrame:
    """Active home (X) and business (Y) email per household at T."""
    active = active_records(points, "email", CODES.email_active, p)
    g = _household_types(constituents, active, CODES.email_types)
    types = F.col("_types")
    return g.select(
        "household_id",
        sorted_list(types).alias("email_types"),
        flag(F.array_contains(types, "X")).alias("has_home_email"),
        flag(F.array_contains(types, "Y")).alias("has_bus_email"),
    )


def employed_flag(constituents: DataFrame, points: DataFrame, p: RunParams) -> DataFrame:
    """Households with a member holding a job or a business address at T."""
    jobs = active_records(points, "employment", CODES.employment_active, p).filter(
        F.col("type_code").isin(*CODES.job_types)
    )
    business = active_records(points, "address", CODES.address_active, p).filter(
        F.col("type_code").isin(*CODES.business_address_types)
    )
    members = jobs.select("id_number").unionByName(business.select("id_number")).distinct()
    return (
        household_map(constituents)
        .join(members, "id_number", "left_semi")
        .select("household_id")
        .distinct()
        .withColumn("bus_is_employed", F.lit("Y"))
    )


def household_contact_dedup(points: DataFrame) -> DataFrame:
    """Contact records entered more than once for one person, channel, type and start."""
    keys = ["id_number", "channel", "type_code", "start_dt"]
    return (
        points.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("records"), F.min("record_id").alias("keep_record_id"))
        .filter(F.col("records") >= 2)
    )
