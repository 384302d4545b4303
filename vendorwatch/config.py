"""Policy constants and run settings.

All thresholds, the escalation ladder and the message settings live in frozen
dataclasses so that a job is a pure function of its inputs and its settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# The three notice actions, in order of increasing severity, and the neutral
# value for sellers that need no notice.
FIRST_WARNING = "Send First Warning"
LAST_WARNING = "Send Last Warning"
SUSPENSION = "Send Suspension Notice"
NO_ACTION = "No Action"
NOTICE_ACTIONS = (FIRST_WARNING, LAST_WARNING, SUSPENSION)

# Severity rank used to pick the final action and to order the report:
# suspension first, then last warning, first warning and everything else.
ACTION_RANK = {SUSPENSION: 1, LAST_WARNING: 2, FIRST_WARNING: 3}
OTHER_ACTION_RANK = 4

# Short notice types used by routing and file names.
NOTICE_TYPES = {FIRST_WARNING: "first_warning", LAST_WARNING: "last_warning", SUSPENSION: "suspension"}

# Severity labels of a metric.
CRITICAL = "Critical"
ALERTING = "Alerting"
HISTORICAL = "Historical"


@dataclass(frozen=True)
class Metric:
    """One quality metric scored against the shared delivered-order denominator."""

    name: str
    issue_column: str
    breach_rate: float
    critical_rate: float


@dataclass(frozen=True)
class Policy:
    """Scoring policy: market, tracking start, thresholds and escalation ladder."""

    market: str = "JP"
    tracking_start: date = date(2025, 3, 10)
    min_issues: int = 2
    metrics: tuple[Metric, ...] = (
        Metric("defective", "nb_defective_issue", 0.03, 0.04),
        Metric("appearance", "nb_appearance_issue", 0.0075, 0.01),
    )
    delivered_column: str = "nb_orderline_delivered_30d"
    # Streak length -> action; any other streak gives NO_ACTION.
    ladder: tuple[tuple[int, str], ...] = ((1, FIRST_WARNING), (4, LAST_WARNING), (5, SUSPENSION))
    # A seller with a streak above the cap is no longer listed in the report.
    streak_cap: int = 5
    # Suffix removed from seller IDs for display.
    id_suffix: str = "AP"
    display_tz: str = "Asia/Tokyo"
    recent_days: int = 7
    suspension_hours: int = 48
    appeal_hours: int = 120

    def metric(self, name: str) -> Metric:
        for m in self.metrics:
            if m.name == name:
                return m
        raise KeyError(name)


@dataclass(frozen=True)
class MessageSettings:
    """Settings of rendered notices and action links."""

    sender_name: str = "Seller Quality Team"
    reply_to: str = "quality@example.com"
    base_url: str = "https://hooks.example/quality"
    # Secret mixed into tracking IDs so that they cannot be guessed from the report.
    tracking_salt: str = "vendorwatch"
    subjects: dict = field(
        default_factory=lambda: {
            FIRST_WARNING: "Quality warning for {sellerName}",
            LAST_WARNING: "Final quality warning for {sellerName}",
            SUSPENSION: "Account suspension notice for {sellerName}",
        }
    )


DEFAULT_POLICY = Policy()
DEFAULT_MESSAGES = MessageSettings()

# Default run dates of the shipped jobs: the report week that is scored and
# notified, and the time engagement statistics are taken at.
DEFAULT_AS_OF = date(2025, 6, 16)
DEFAULT_SEND_TIME = datetime(2025, 6, 16, 0, 0, tzinfo=timezone.utc)
DEFAULT_STATS_TIME = datetime(2025, 7, 7, 0, 0, tzinfo=timezone.utc)
