"""Run parameters and the code lists that steer the feature operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParams:
    """Parameters of one point-in-time run.

    training_fy is the fiscal year T whose end is the cutoff. Fiscal years run
    from 1 September to 31 August and are named for the year they end in.
    today is the date the extract was taken; it closes open rating intervals
    and open staff assignments, so runs repeat exactly.
    """

    training_fy: int = 2019
    today: dt.date = dt.date(2024, 1, 15)
    fy_start_month: int = 9
    lag_years: int = 5
    target_years: int = 2

    @property
    def target_fy1(self) -> int:
        return self.training_fy + 1

    @property
    def target_fy2(self) -> int:
        return self.training_fy + 2

    @property
    def cutoff(self) -> dt.date:
        """Last day of fiscal year T."""
        first = dt.date(self.training_fy, self.fy_start_month, 1)
        return first - dt.timedelta(days=1)

    @property
    def cutoff_midnight(self) -> dt.datetime:
        """Midnight that starts the cutoff day (used by contact and task cutoffs)."""
        c = self.cutoff
        return dt.datetime(c.year, c.month, c.day)

    def fy_start(self, fy: int) -> dt.date:
        """First day of fiscal year fy."""
        return dt.date(fy - 1, self.fy_start_month, 1)

    def fy_end_exclusive(self, fy: int) -> dt.date:
        """First day after fiscal year fy."""
        return dt.date(fy, self.fy_start_month, 1)


@dataclass(frozen=True)
class Codes:
    """Code lists of the source system. Codes are compared exactly as stored."""

    # Ledger kinds: G gift, Y pledge payment, P pledge, M matching gift.
    ledger_kinds: tuple[str, ...] = ("G", "Y", "P", "M")
    # Transaction types of planned-gift expectancies: bequest and life-income.
    planned_gift_types: tuple[str, ...] = ("BE", "LE")
    # Payment methods counted by payment_mix, with their output column names.
    payment_methods: tuple[tuple[str, str], ...] = (
        ("gifts_cash_check", "Cash / Check"),
        ("gifts_credit_card", "Credit Card"),
        ("gifts_stock", "Securities"),
    )
    # Active status codes per contact channel.
    address_active: tuple[str, ...] = ("A", "K")
    phone_active: tuple[str, ...] = ("A",)
    email_active: tuple[str, ...] = ("A",)
    employment_active: tuple[str, ...] = ("C", "D")
    # Address, phone and email types reported in the sorted type lists.
    address_types: tuple[str, ...] = ("H", "B", "AH", "AB", "S")
    phone_types: tuple[str, ...] = ("H", "B", "M")
    email_types: tuple[str, ...] = ("X", "Y")
    # Employment relations that count as a job, and business address types.
    job_types: tuple[str, ...] = ("PE", "PF", "SE")
    business_address_types: tuple[str, ...] = ("B", "AB")
    # Major-gift prospect programme.
    major_gift_program: str = "KM"
    # Rating types: PR research rating, UR overall rating.
    research_rating_type: str = "PR"
    overall_rating_type: str = "UR"
    # Prospect-manager assignment types.
    manager_assignment_types: tuple[str, ...] = ("PM", "PP")
    # Staff teams whose assignments define managed status.
    managed_teams: tuple[str, ...] = ("AF", "MG")
    # Gift-club categories by club code.
    club_school: tuple[str, ...] = ("LKM",)
    club_bequest: tuple[str, ...] = ("028", "AHR")
    club_loyal: tuple[str, ...] = ("NUL", "INF")
    club_active_status: str = "A"
    # Activity codes: speaker, featured, corporate recruiter, athletics tickets.
    activity_speaker: tuple[str, ...] = ("KSP",)
    activity_featured: tuple[str, ...] = ("KCF",)
    activity_recruiter: tuple[str, ...] = ("KCR",)
    activity_tickets: tuple[str, ...] = ("BBSEA", "FBSEA")
    # Committee rows kept: current, former, active, inactive; follower role dropped.
    committee_statuses: tuple[str, ...] = ("C", "F", "A", "U")
    committee_excluded_roles: tuple[str, ...] = ("EF",)
    # Leadership roles on a school committee.
    committee_leader_roles: tuple[str, ...] = (
        "B", "C", "CC", "CL", "DAL", "E", "I", "P", "PE", "RGD",
        "T", "TA", "TC", "TF", "TL", "TN", "TO", "V",
    )
    # Committees that are leadership bodies whatever the role (site specific).
    leadership_committees: tuple[str, ...] = ()
    # Keyword marking a school committee or event, matched in any case.
    school_keyword: str = "school"
    reunion_keyword: str = "reunion"
    reunion_event_type: str = "Reunion"
    # Event participation that counts as attendance: one space, P, A.
    attended_statuses: tuple[str, ...] = (" ", "P", "A")
    # Contact report types and the totals they feed.
    contact_type_columns: tuple[tuple[str, str], ...] = (
        ("visit_count", "V"),
        ("phone_count", "P"),
        ("email_count", "E"),
        ("event_count", "M"),
    )
    visit_type: str = "V"
    email_type: str = "E"
    phone_type: str = "P"
    # Strategy tasks and their closed statuses.
    strategy_task_code: str = "ST"
    closed_task_statuses: tuple[int, ...] = (4, 5)
    # Record statuses excluded from the snapshot population.
    excluded_record_statuses: tuple[str, ...] = ("I", "X")


CODES = Codes()
DEFAULT_PARAMS = RunParams()
FOLD_SEED = 2956859
# Fold labels in dealing order: ten training folds, then the spare fold -1.
FOLD_LABELS: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, -1)
TEST_FOLD = 1
MEASURES = ("cash", "pledge", "ngc", "af", "cru")
