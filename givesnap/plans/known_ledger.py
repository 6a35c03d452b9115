"""The ledger as it was known at earlier year ends.

Every posting holds from its own posting until the next posting of the same
allocation replaces it. With both ends as fiscal years, one pass over the raw
ledger gives the totals of every year as any later year end knew them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givesnap.functions import fiscal_year
from givesnap.plans import giving as G
from givesnap.sources.ledger import LEDGER_KEY, posting_order, valid_rows


def posting_spans(raw: DataFrame) -> DataFrame:
    """Valid postings with known_from, the first fiscal year whose end knew them, and replaced_in, or NULL while they hold.

    A posting replaced within its first year has both equal: no year end knew it.
    """
    latest_first = Window.partitionBy(*LEDGER_KEY).orderBy(*posting_order())
    return valid_rows(raw).withColumns(
        {
            "known_from": fiscal_year("posted_at"),
            "replaced_in": fiscal_year(F.lag("posted_at").over(latest_first)),
        }
    )


def giving_restatement(raw: DataFrame, known_years: Iterable[int] = range(2014, 2024)) -> DataFrame:
    """Each fiscal year's credit and donors as known at the end of each known year, beside today's.

    Postings are first summed per household and fiscal year, inside each map
    task where possible, so donors are counted without a second pass.
    """
    holds = F.col("replaced_in").isNull()
    known = {
        k: (G.fy() <= k) & (F.col("known_from") <= k) & (holds | (F.col("replaced_in") > k)) for k in known_years
    } | {"now": holds}
    credit = [F.sum(F.when(c, G.credit())).alias(f"credit_{k}") for k, c in known.items()]
    gave = [F.max(F.when(c & (G.credit() > 0), 1)).alias(f"gave_{k}") for k, c in known.items()]
    households = posting_spans(raw).filter(G.fy().isNotNull()).groupBy("fiscal_year", "household_id").agg(*credit, *gave)
    totals = households.groupBy("fiscal_year").agg(
        *(F.sum(f"credit_{k}").cast(G.MONEY_SUM).alias(f"credit_{k}") for k in known),
        *(F.count(f"gave_{k}").alias(f"donors_{k}") for k in known),
    )
    rows = F.array(
        *(
            F.struct(F.lit(k).alias("known_fy"), F.col(f"credit_{k}").alias("credit"), F.col(f"donors_{k}").alias("donors"))
            for k in known if k != "now"
        )
    )
    return (
        totals.select("fiscal_year", "credit_now", "donors_now", F.explode(rows).alias("r"))
        .filter(F.col("r.credit").isNotNull())  # no row known then
        .select(
            "fiscal_year",
            "r.known_fy",
            "r.credit",
            "r.donors",
            F.coalesce("credit_now", F.lit(0)).cast(G.MONEY_SUM).alias("credit_now"),
            "donors_now",
        )
    )
