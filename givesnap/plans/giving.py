"""Giving features of each household at the end of fiscal year T.

All operators take the clean ledger (one row per allocation posting, see
givesnap.sources.ledger) and the run parameters. Per-household measures are
computed in one grouped aggregation with conditional sums, which Spark
combines inside each map task before the shuffle, so a household holding a
large share of the ledger costs one partial row per task.

The five measures sum hh_recognition_credit over:
    cash    kind <> P (gifts, pledge payments, matches)
    pledge  kind = P
    ngc     kind <> Y (new gifts and commitments)
    af      cash rows with af_flag = 'Y'
    cru     cash rows with cru_flag = 'Y'
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givesnap.config import CODES, MEASURES, RunParams
from givesnap.functions import calendar_date, flag
from givesnap.operators.aggregates import count_distinct_if, count_if

MONEY_SUM = "decimal(28,2)"


def kind() -> Column:
    return F.col("tx_gypm_ind")


def credit() -> Column:
    return F.col("hh_recognition_credit")


def fy() -> Column:
    return F.col("fiscal_year")


def measure_conditions() -> dict[str, Column]:
    """Row conditions of the five measures."""
    cash = kind() != F.lit("P")
    return {
        "cash": cash,
        "pledge": kind() == F.lit("P"),
        "ngc": kind() != F.lit("Y"),
        "af": cash & (F.col("af_flag") == F.lit("Y")),
        "cru": cash & (F.col("cru_flag") == F.lit("Y")),
    }


def lag_periods(p: RunParams) -> list[tuple[str, int]]:
    return [(f"_tfy{k}", p.training_fy - k) for k in range(p.lag_years)]


def target_periods(p: RunParams) -> list[tuple[str, int]]:
    return [(f"_target_fy{j}", p.training_fy + j) for j in range(1, p.target_years + 1)]


def household_giving(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Wide per-household giving: totals through T, five lags, two targets.

    Totals are 0 when nothing matches; a lag or target year is NULL when no
    row of that year qualifies. The ledger is first summed by household and
    year, so a row adds to five sums and not to one for every output column.
    """
    periods = [*lag_periods(p), *target_periods(p)]
    sums = [F.sum(F.when(c, credit())).alias(m) for m, c in measure_conditions().items()]
    by_year = ledger.groupBy("household_id", "fiscal_year").agg(*sums)
    wanted = F.when(fy().isin([year for _, year in periods]), F.struct("fiscal_year", F.struct(*MEASURES)))
    totals = [
        F.coalesce(F.sum(F.when(fy() <= F.lit(p.training_fy), F.col(m))), F.lit(0)).cast(MONEY_SUM).alias(f"{m}_total")
        for m in MEASURES
    ]
    years = by_year.groupBy("household_id").agg(*totals, F.map_from_entries(F.collect_list(wanted)).alias("_years"))
    cells = [F.col("_years")[F.lit(year)][m].alias(f"{m}{suffix}") for suffixes in (lag_periods(p), target_periods(p))
             for m in MEASURES for suffix, year in suffixes]
    return years.select("household_id", *[f"{m}_total" for m in MEASURES], *cells)


def lifetime_giving(ledger: DataFrame, p: RunParams) -> DataFrame:
    """The five measures through T per ledger household, 0 when none."""
    g = household_giving(ledger, p)
    return g.select("household_id", *[F.col(f"{m}_total").cast(MONEY_SUM) for m in MEASURES])


def _long_periods(wide: DataFrame, suffixes: list[tuple[str, int]], label: str, values: list[int]) -> DataFrame:
    """Turn the wide period columns into one row per household and period."""
    structs = [
        F.struct(
            F.lit(v).cast("int").alias(label),
            *[F.col(f"{m}{suffix}").cast(MONEY_SUM).alias(m) for m in MEASURES],
        )
        for (suffix, _), v in zip(suffixes, values)
    ]
    return wide.select("household_id", F.explode(F.array(*structs)).alias("_p")).select(
        "household_id", "_p.*"
    )


def yearly_giving(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Per household and lag 0..4, the five measures in fiscal year T - lag."""
    periods = lag_periods(p)
    return _long_periods(household_giving(ledger, p), periods, "lag", list(range(p.lag_years)))


def target_giving(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Per household and target 1..2, the five measures in fiscal year T + target."""
    periods = target_periods(p)
    return _long_periods(
        household_giving(ledger, p), periods, "target", list(range(1, p.target_years + 1))
    )


def cru_status_expr() -> Column:
    """Donor status from current-use giving; NULL comparisons count as false."""
    return (
        F.when(F.col("cru_tfy0") > 0, F.lit("Donor"))
        .when(F.col("cru_tfy1") > 0, F.lit("LYBUNT"))
        .when((F.col("cru_tfy2") + F.col("cru_tfy3") + F.col("cru_tfy4")) > 0, F.lit("PYBUNT"))
        .when(F.col("cru_total") > 0, F.lit("Lapsed"))
        .when((F.col("cash_total") + F.col("pledge_total")) > 0, F.lit("Non"))
        .otherwise(F.lit("Never"))
    )


def loyalty_segment_expr() -> Column:
    """Loyalty segment: three or two of the last three years, then the status ladder."""
    gave = [F.coalesce(F.col(f"cru_tfy{k}") > 0, F.lit(False)) for k in range(5)]
    recent = gave[0].cast("int") + gave[1].cast("int") + gave[2].cast("int")
    return (
        F.when(recent == 3, F.lit("Loyal 3+"))
        .when(recent == 2, F.lit("Loyal 2 of 3"))
        .when(gave[0], F.lit("Donor"))
        .when(gave[1], F.lit("LYBUNT"))
        .when(gave[2] | gave[3] | gave[4], F.lit("PYBUNT"))
        .when(F.col("cru_total") > 0, F.lit("Lapsed"))
        .when((F.col("cash_total") + F.col("pledge_total")) > 0, F.lit("Non"))
        .otherwise(F.lit("Never"))
    )


def donor_status(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Donor, LYBUNT, PYBUNT, Lapsed, Non or Never per ledger household."""
    return household_giving(ledger, p).select("household_id", cru_status_expr().alias("cru_status"))


def loyalty_segment(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Loyalty segment per ledger household."""
    return household_giving(ledger, p).select(
        "household_id", loyalty_segment_expr().alias("cru_giving_segment")
    )


def _daf_rows(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its gift date and whether its receipt came through a DAF.

    A receipt is a donor-advised-fund receipt if any of its rows carries
    associated_code 'D'. The flag is a window over the receipt's rows; a
    receipt has at most a handful of rows, so no window partition is large.
    """
    any_d = F.max((F.col("associated_code") == F.lit("D")).cast("int")).over(
        Window.partitionBy("tx_number")
    )
    return ledger.select(
        "tx_number",
        "tx_sequence",
        "household_id",
        calendar_date("date_of_record").alias("gift_date"),
        flag(F.coalesce(any_d, F.lit(0)) == 1).alias("daf"),
        "fiscal_year",
        "hh_recognition_credit",
    )


def daf_tagged_ledger(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its gift date and DAF flag; all rows of a receipt agree."""
    return _daf_rows(ledger).select("tx_number", "tx_sequence", "household_id", "gift_date", "daf")


def daf_giving(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Row count and credit() of DAF-tagged ledger rows through T, per ledger household."""
    tagged = _daf_rows(ledger)
    daf = (F.col("daf") == F.lit("Y")) & (fy() <= F.lit(p.training_fy))
    return tagged.groupBy("household_id").agg(
        count_if(daf).alias("daf_gifts"),
        F.coalesce(F.sum(F.when(daf, credit())), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("daf_gifts_amt"),
    )


def receipt_totals(ledger: DataFrame) -> DataFrame:
    """Credit per household and receipt, recombining split allocations."""
    return ledger.groupBy("household_id", "tx_number").agg(
        F.sum(credit()).cast(MONEY_SUM).alias("receipt_credit"),
        F.count(F.lit(1)).alias("lines"),
    )


def planned_gift_totals(ledger: DataFrame, p: RunParams, types: tuple[str, ...] = CODES.planned_gift_types) -> DataFrame:
    """Legal amounts of bequest and life-income expectancies per receipt through T."""
    return (
        ledger.filter(F.col("transaction_type").isin(*types) & (fy() <= F.lit(p.training_fy)))
        .groupBy("tx_number")
        .agg(F.sum("legal_amount").cast(MONEY_SUM).alias("planned_amount"))
    )


def later_pledge_payments(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Pledge payments made after T, per pledge, to roll balances back to the cutoff."""
    return (
        ledger.filter(
            (kind() == F.lit("Y")) & (fy() > F.lit(p.training_fy)) & F.col("pledge_number").isNotNull()
        )
        .groupBy("pledge_number")
        .agg(F.sum("legal_amount").cast(MONEY_SUM).alias("paid_after"))
    )


def pledge_balance_at_cutoff(ledger: DataFrame, pledges: DataFrame, p: RunParams) -> DataFrame:
    """Open pledge balance of each household at the cutoff, plus planned gifts.

    Each credited pledge row through T adds today's remaining balance plus
    what was paid on the pledge after T, so a pledge split over several rows
    adds once per row. Planned amounts are summed once per pledge receipt.
    """
    rows = (
        ledger.filter((kind() == F.lit("P")) & (fy() <= F.lit(p.training_fy)) & (credit() > 0))
        .groupBy("household_id", "tx_number")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    open_pledges = pledges.filter(F.col("pledge_amount") > 0).select(
        F.col("pledge_number").alias("tx_number"), "remaining_balance"
    )
    paid = later_pledge_payments(ledger, p).withColumnRenamed("pledge_number", "tx_number")
    planned = planned_gift_totals(ledger, p)
    per_pledge = (
        rows.join(open_pledges, "tx_number")
        .join(paid, "tx_number", "left")
        .join(planned, "tx_number", "left")
    )
    contribution = F.col("_rows") * (
        F.coalesce(F.col("remaining_balance"), F.lit(0)) + F.coalesce(F.col("paid_after"), F.lit(0))
    )
    return per_pledge.groupBy("household_id").agg(
        F.sum(contribution).cast(MONEY_SUM).alias("pledge_balance"),
        F.sum("planned_amount").cast(MONEY_SUM).alias("planned_giving"),
    )


def first_giving_year(ledger: DataFrame, p: RunParams) -> DataFrame:
    """First fiscal year through T with positive credit(), and that year's cash and pledges.

    The ledger is first reduced to one row per household and year, so the
    choice of the first year never needs the household's rows together.
    """
    years = (
        ledger.filter(fy() <= F.lit(p.training_fy))
        .groupBy("household_id", "fiscal_year")
        .agg(
            F.sum(F.when(kind() != F.lit("P"), credit())).alias("cash"),
            F.sum(F.when(kind() == F.lit("P"), credit())).alias("pledge"),
            F.max((credit() > 0).cast("int")).alias("positive"),
        )
        .filter(F.col("positive") == 1)
    )
    first = years.groupBy("household_id").agg(
        F.min("fiscal_year").alias("first_year"),
        F.min_by(F.struct("cash", "pledge"), F.col("fiscal_year")).alias("_f"),
    )
    return first.select(
        "household_id",
        F.col("first_year").cast("int"),
        F.col("_f.cash").cast(MONEY_SUM).alias("first_year_cash_amt"),
        F.col("_f.pledge").cast(MONEY_SUM).alias("first_year_pledge_amt"),
    )


def largest_gift(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Largest outright receipt and largest pledge through T, with year and date.

    Ties on the amount go to the latest date_of_record. Pledge fields are
    NULL unless the household has a pledge row with positive credit.
    """
    rows = ledger.filter(fy() <= F.lit(p.training_fy))
    rows = rows.withColumn(
        "_receipt", F.sum(credit()).over(Window.partitionBy("household_id", "tx_number"))
    )

    def best(cond: Column) -> Column:
        # Largest receipt, then latest date: the maximum of (amount, date, year).
        return F.max(
            F.when(cond & F.col("_receipt").isNotNull(), F.struct("_receipt", "date_of_record", "fiscal_year"))
        )

    agg = rows.groupBy("household_id").agg(
        best(~kind().isin("P", "M")).alias("_cash"),
        best(kind() == F.lit("P")).alias("_pledge"),
        F.max(((kind() == F.lit("P")) & (credit() > 0)).cast("int")).alias("_has_pledge"),
    )
    pledged = F.col("_has_pledge") == 1
    return agg.select(
        "household_id",
        F.col("_cash._receipt").cast(MONEY_SUM).alias("max_cash_amt"),
        F.col("_cash.fiscal_year").cast("int").alias("max_cash_fy"),
        F.col("_cash.date_of_record").alias("max_cash_dt"),
        F.when(pledged, F.col("_pledge._receipt")).cast(MONEY_SUM).alias("max_pledge_amt"),
        F.when(pledged, F.col("_pledge.fiscal_year")).cast("int").alias("max_pledge_fy"),
        F.when(pledged, F.col("_pledge.date_of_record")).alias("max_pledge_dt"),
    )


def giving_breadth(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Distinct allocations and fiscal years with positive credit() through T."""
    ok = (fy() <= F.lit(p.training_fy)) & (credit() > 0)
    return ledger.groupBy("household_id").agg(
        count_distinct_if(ok, F.col("allocation_code")).alias("allocs_supported"),
        count_distinct_if(ok, fy()).alias("fys_supported"),
    )


def payment_mix(ledger: DataFrame, p: RunParams, methods=CODES.payment_methods) -> DataFrame:
    """Distinct credited receipts through T by payment method (matches excluded)."""
    ok = (kind() != F.lit("M")) & (credit() > 0) & (fy() <= F.lit(p.training_fy))
    pay = F.col("payment_type")
    return ledger.groupBy("household_id").agg(
        *[count_distinct_if(ok & (pay == F.lit(m)), F.col("tx_number")).alias(name) for name, m in methods]
    )


def kind_counts(ledger: DataFrame, p: RunParams) -> DataFrame:
    """Ledger row counts through T by kind(); NULL credit() counts nowhere."""
    t = fy() <= F.lit(p.training_fy)
    pos = credit() > 0
    return ledger.groupBy("household_id").agg(
        count_if(t & pos & kind().isin("G", "Y")).alias("gifts_outrights_payments"),
        count_if(t & pos & (kind() == F.lit("P"))).alias("gifts_pledges"),
        count_if(t & pos & (kind() == F.lit("M"))).alias("gifts_matches"),
        count_if(t & (credit() <= 0) & (kind() == F.lit("P"))).alias("gifts_pledges_never_paid"),
    )


def segment_target_summary(constituents: DataFrame, ledger: DataFrame, p: RunParams) -> DataFrame:
    """Households per loyalty segment and their non-pledge giving in the label years."""
    g = household_giving(ledger, p).select(
        "household_id",
        loyalty_segment_expr().alias("segment"),
        F.when(
            F.col("ngc_target_fy1").isNull() & F.col("ngc_target_fy2").isNull(), F.lit(None)
        )
        .otherwise(F.coalesce("ngc_target_fy1", F.lit(0)) + F.coalesce("ngc_target_fy2", F.lit(0)))
        .alias("_target"),
    )
    households = (
        constituents.select("household_id")
        .unionByName(ledger.select("household_id"))
        .filter(F.col("household_id").isNotNull())
        .distinct()
    )
    joined = households.join(g, "household_id", "left").withColumn(
        "segment", F.coalesce(F.col("segment"), F.lit("Never"))
    )
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        F.sum("_target").cast(MONEY_SUM).alias("target_ngc"),
    )
