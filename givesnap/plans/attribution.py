"""The contact that came before each gift: an as-of join on the gift's own date.

A household's gifts and reports are reduced to days first: at most one row for a
day with gifts and one for a day with reports. Carrying the last report forward
then sorts no more rows per household than the calendar has days, however much
of the ledger or of the reports one household holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givesnap.functions import calendar_date
from givesnap.plans import giving as G

# Kinds of ledger rows that a contact can lead to: gifts and pledges.
SOLICITED_KINDS = ("G", "P")


def last_reports_by_day(constituents: DataFrame, reports: DataFrame) -> DataFrame:
    """Per household and day with contact reports on its members, the last of them (ties: the largest report_id)."""
    report = F.struct("contact_date", "report_id", "contact_type", "author_id")
    by_person = reports.groupBy("id_number", calendar_date("contact_date").alias("day")).agg(F.max(report).alias("report"))
    return (
        by_person.join(constituents.select("id_number", "household_id"), "id_number")
        .groupBy("household_id", "day")
        .agg(F.max("report").alias("report"))
    )


def contact_gift_attribution(constituents: DataFrame, ledger: DataFrame, reports: DataFrame, window_days: int = 365) -> DataFrame:
    """Every credited gift or pledge with its household's last contact in the window_days before it.

    A report of the gift's own day counts, a later one never does. Gifts
    without such a report stay, with NULLs.
    """
    gifts = (
        ledger.filter(G.kind().isin(*SOLICITED_KINDS))
        .groupBy("household_id", "tx_number")
        .agg(
            calendar_date(F.min("date_of_record")).alias("gift_date"),
            F.sum(G.credit()).cast(G.MONEY_SUM).alias("receipt_credit"),
        )
        .filter(F.col("receipt_credit") > 0)
    )
    days = last_reports_by_day(constituents, reports)
    gift_days = gifts.select("household_id", F.col("gift_date").alias("day")).distinct().withColumn("gift", F.lit(True))
    so_far = Window.partitionBy("household_id").orderBy("day")  # up to and with all rows of the day
    last = (
        gift_days.unionByName(days, allowMissingColumns=True)
        .withColumn("report", F.last("report", ignorenulls=True).over(so_far))
        .filter(F.col("gift") & (F.datediff("day", calendar_date("report.contact_date")) <= window_days))
        .select("household_id", F.col("day").alias("gift_date"), "report")
    )
    return gifts.join(last, ["household_id", "gift_date"], "left").select(
        "household_id",
        "tx_number",
        "gift_date",
        "receipt_credit",
        "report.report_id",
        "report.contact_type",
        "report.author_id",
        F.datediff("gift_date", calendar_date("report.contact_date")).alias("days_before"),
    )
