"""The donor snapshot: each eligible person's household state at the end of
fiscal year T, with the next two years' giving as targets.

Every feature block is an aggregate keyed by household_id (children counts
are per person). Each block is hash-partitioned on household_id by its own
aggregation, so joining blocks onto the household list merges co-partitioned
inputs without a further shuffle. Blocks are one row per household after
partial aggregation, so a household holding a large share of the ledger or
of the contact reports does not make a large join partition.

A household without a block's rows gets NULLs for it, except the channel
flags (N), the outreach day counts (0) and the status and segment (Never).
Excluded members (inactive persons, organisations) still feed household
features; the eligibility filter runs on the joined rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givesnap.config import CODES, RunParams
from givesnap.operators.ranking import global_row_number
from givesnap.plans import channels as C
from givesnap.plans import engagement as E
from givesnap.plans import giving as G
from givesnap.plans import prospects as P
from givesnap.plans.biography import biography


@dataclass(frozen=True)
class Extracts:
    """The raw extracts the snapshot reads, with the clean ledger."""

    constituents: DataFrame
    ledger: DataFrame
    pledge_balances: DataFrame
    contact_points: DataFrame
    prospect_programs: DataFrame
    evaluations: DataFrame
    assignments: DataFrame
    staff_officers: DataFrame
    contact_reports: DataFrame
    engagements: DataFrame
    event_registrations: DataFrame
    prospect_tasks: DataFrame
    # What person_rows makes of the constituents, where several years share it.
    persons: DataFrame | None = None


def eligible(constituents: DataFrame) -> Column:
    """Person-level part of eligibility: an active individual."""
    status = F.col("record_status_code")
    return (
        (F.col("person_or_org") == F.lit("P"))
        & status.isNotNull()
        & ~status.isin(*CODES.excluded_record_statuses)
    )


def eligible_population(constituents: DataFrame, ledger: DataFrame, programs: DataFrame, p: RunParams) -> DataFrame:
    """Active individuals who hold a degree, whose household gave by T, or whose
    household had a major-gift prospect record started by T."""
    gave = (
        ledger.filter((F.col("fiscal_year") <= F.lit(p.training_fy)) & (F.col("hh_recognition_credit") > 0))
        .select("household_id")
        .distinct()
        .withColumn("_gave", F.lit(True))
    )
    prospect = (
        P.prospect_flags(constituents, programs, p)
        .filter(F.col("prospect_any") == F.lit("Y"))
        .select("household_id", F.lit(True).alias("_prospect"))
    )
    return (
        constituents.filter(eligible(constituents))
        .join(gave, "household_id", "left")
        .join(prospect, "household_id", "left")
        .filter(F.col("degrees_concat").isNotNull() | F.col("_gave").isNotNull() | F.col("_prospect").isNotNull())
        .select(
            "id_number",
            "household_id",
            F.when(F.col("id_number") == F.col("household_id"), F.lit("Y")).otherwise(F.lit("N")).alias("hh_primary"),
        )
    )


def giving_block(ledger: DataFrame, pledges: DataFrame, p: RunParams) -> list[DataFrame]:
    """Ledger-based household blocks: totals, lags, targets, status and the rest."""
    wide = G.household_giving(ledger, p)
    measures = wide.select(
        "household_id",
        *[F.col(f"{m}_total").cast(G.MONEY_SUM) for m in G.MEASURES],
        *[F.col(f"{m}{s}") for m in G.MEASURES for s, _ in G.target_periods(p)],
        *[F.col(f"{m}{s}") for m in G.MEASURES for s, _ in G.lag_periods(p)],
        G.cru_status_expr().alias("cru_status"),
        G.loyalty_segment_expr().alias("cru_giving_segment"),
    )
    return [
        measures,
        G.first_giving_year(ledger, p),
        G.largest_gift(ledger, p),
        G.giving_breadth(ledger, p),
        G.payment_mix(ledger, p),
        G.kind_counts(ledger, p),
        G.daf_giving(ledger, p),
        G.pledge_balance_at_cutoff(ledger, pledges, p),
    ]


def channel_blocks(x: Extracts, p: RunParams) -> list[DataFrame]:
    return [
        C.address_flags(x.constituents, x.contact_points, p),
        C.phone_flags(x.constituents, x.contact_points, p),
        C.email_flags(x.constituents, x.contact_points, p),
        C.employed_flag(x.constituents, x.contact_points, p),
    ]


def prospect_blocks(x: Extracts, p: RunParams) -> list[DataFrame]:
    c = x.constituents
    return [
        P.prospect_flags(c, x.prospect_programs, p),
        P.research_rating(c, x.evaluations, p),
        P.overall_rating(c, x.prospect_programs, x.evaluations, p),
        P.current_managers(c, x.prospect_programs, x.assignments, x.staff_officers, p),
        P.past_manager(c, x.prospect_programs, x.assignments, x.staff_officers, p),
        P.contact_lag_features(c, x.contact_reports, p),
        P.managed_status(c, x.assignments, x.staff_officers, p),
        P.contact_totals(c, x.contact_reports, p),
        P.strategy_task(c, x.prospect_programs, x.prospect_tasks, p),
    ]


def engagement_blocks(x: Extracts, p: RunParams) -> list[DataFrame]:
    c = x.constituents
    return [
        E.club_summary(c, x.engagements, p),
        E.committee_summary(c, x.engagements, p),
        E.event_summary(c, x.event_registrations, p),
        E.activity_summary(c, x.engagements, p),
    ]


# Defaults for households a block has no row for.
FLAG_COLUMNS = (
    "has_home_addr", "has_alt_home_addr", "has_bus_addr", "has_seasonal_addr",
    "has_home_phone", "has_bus_phone", "has_mobile_phone",
    "has_home_email", "has_bus_email",
)


# Starts the names of columns that hold a whole block.
PACKED = "_block_"


def _household_group(households: DataFrame, blocks: list[DataFrame], seen: set[str]) -> DataFrame:
    """Left-join a group of household blocks onto the household list, each block packed into one column.

    Every join writes its rows anew. It copies a packed block whole, where
    single columns, above all the many decimals, are decoded and encoded again.
    """
    rows = households
    for block in blocks:
        values = [c for c in block.columns if c != "household_id"]
        clash = set(values) & seen
        if clash:
            raise ValueError(f"feature columns defined twice: {sorted(clash)}")
        seen |= set(values)
        rows = rows.join(block.select("household_id", F.struct(*values).alias(f"{PACKED}{values[0]}")), "household_id", "left")
    return rows


def _unpacked(rows: DataFrame) -> DataFrame:
    """The rows with the columns of packed blocks in their place."""
    return rows.select(*[f"{c}.*" if c.startswith(PACKED) else c for c in rows.columns])


def person_rows(constituents: DataFrame) -> DataFrame:
    """One row per constituent with the columns that are the same in every year: spine, child counts, biography."""
    return (
        C.household_spine(constituents)
        .join(C.children_counts(constituents), "id_number", "left")
        .join(biography(constituents), "id_number", "left")
    )


def donor_snapshot(x: Extracts, p: RunParams, materialize=None) -> DataFrame:
    """One row per eligible person: a row number, parameters, spine, biography, then every feature block.

    Blocks are joined in four groups (giving, channels, prospects,
    engagement) onto the distinct households, and each group is passed
    through materialize (for example a reliable checkpoint) before the
    groups are joined onto the persons. A stage then merges at most one
    group's blocks, which bounds the sort buffers a task holds, and the
    final plan starts from four written tables instead of the whole lineage.

    Persons are chosen and numbered before the groups are joined, while their
    rows are short, so the wide rows are put together once and never sorted.
    """
    done = materialize or (lambda df: df)
    persons = x.persons if x.persons is not None else done(person_rows(x.constituents))
    households = x.constituents.select("household_id").distinct()
    seen = set(persons.columns)
    groups = [
        giving_block(x.ledger, x.pledge_balances, p),
        channel_blocks(x, p),
        prospect_blocks(x, p),
        engagement_blocks(x, p),
    ]
    with ThreadPoolExecutor(max_workers=len(groups)) as pool:  # they need nothing of each other
        groups = list(pool.map(done, [_household_group(households, blocks, seen) for blocks in groups]))
    giving, _, prospects, _ = groups
    keep = eligible(x.constituents) & (
        F.col("degrees_concat").isNotNull()
        | F.col("first_year").isNotNull()
        | (F.col("prospect_any") == F.lit("Y"))
    )
    known = persons.join(_unpacked(giving).select("household_id", "first_year"), "household_id", "left")
    known = known.join(_unpacked(prospects).select("household_id", "prospect_any"), "household_id", "left")
    rows = global_row_number(known.filter(keep).drop("first_year", "prospect_any"), [F.col("id_number")], "rn")
    for group in groups:
        rows = rows.join(group, "household_id", "left")
    rows = _unpacked(rows)
    lags = range(p.lag_years)
    fills = {
        **{c: F.coalesce(F.col(c), F.lit("N")) for c in FLAG_COLUMNS},
        **{f"email_days_tfy{k}": F.coalesce(F.col(f"email_days_tfy{k}"), F.lit(0).cast("long")) for k in lags},
        **{f"phone_days_tfy{k}": F.coalesce(F.col(f"phone_days_tfy{k}"), F.lit(0).cast("long")) for k in lags},
        "cru_status": F.coalesce(F.col("cru_status"), F.lit("Never")),
        "cru_giving_segment": F.coalesce(F.col("cru_giving_segment"), F.lit("Never")),
    }
    params = [
        F.lit(p.training_fy).cast("int").alias("training_fy"),
        F.lit(p.target_fy1).cast("int").alias("target_fy1"),
        F.lit(p.target_fy2).cast("int").alias("target_fy2"),
        F.lit(p.cutoff).alias("cutoff_date"),
    ]
    return rows.withColumns(fills).select("rn", *params, *[c for c in rows.columns if c != "rn"])
