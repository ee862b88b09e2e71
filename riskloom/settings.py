"""Default rules of the risk engine.

Every value here is a parameter of the operators that use it; these are the
defaults a run uses when the caller passes nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Lower-cased text that means "no value" in optional fields and countries.
NULL_TOKENS = ("null", "none", "n/a")

# Category spellings (after lower-casing, '-' and '_' to spaces and
# collapsing white space) and the canonical category each one means.
CATEGORY_ALIASES = {
    "cybersecurity": "cybersecurity",
    "cyber security": "cybersecurity",
    "cyber": "cybersecurity",
    "legal regulatory": "legal_regulatory",
    "legal": "legal_regulatory",
    "regulatory": "legal_regulatory",
    "financial": "financial",
    "financial distress": "financial",
    "finance": "financial",
    "supply chain": "supply_chain",
    "leadership": "leadership",
    "leadership change": "leadership",
    "management": "leadership",
    "fraud reputation": "fraud_reputation",
    "fraud": "fraud_reputation",
    "reputation": "fraud_reputation",
}

CATEGORIES = (
    "cybersecurity",
    "legal_regulatory",
    "financial",
    "supply_chain",
    "leadership",
    "fraud_reputation",
)

# Country lookup keys (lower case, dots and spaces removed) and their names.
COUNTRY_ALIASES = {
    "usa": "United States",
    "us": "United States",
    "unitedstates": "United States",
    "uk": "United Kingdom",
    "unitedkingdom": "United Kingdom",
    "uae": "United Arab Emirates",
    "unitedarabemirates": "United Arab Emirates",
    "aus": "Australia",
    "australia": "Australia",
    "india": "India",
    "japan": "Japan",
    "germany": "Germany",
    "singapore": "Singapore",
}

# Legal suffixes removed (at most one, at the end) from the company key.
LEGAL_SUFFIX_PATTERN = r"(?U)\b(pvt\.?\s*ltd|ltd|limited|inc|llc|llp|corp|co)\.?\s*$"

# Accepted published_at forms, tried in this order: a guard on the whole
# text, and the Spark datetime pattern that reads it.
TIMESTAMP_FORMS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}[Zz]$", "yyyy-M-d'T'H:m:s'Z'"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", "yyyy-M-d H:m:s"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$", "yyyy/M/d H:m"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "d MMM yyyy"),
)

# Reason texts of the five required-field checks, in checking order.
REJECT_REASONS = (
    ("company_name", "missing or blank company_name"),
    ("category", "unrecognized category: "),
    ("severity", "invalid severity (must be integer 1-5): "),
    ("confidence", "invalid confidence (must be float 0-1): "),
    ("published_at", "unparseable published_at: "),
)

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")


@dataclass(frozen=True)
class ScoringPolicy:
    """Thresholds of the event and company scores."""

    # (maximum age in days, weight); older events get ``stale_weight``.
    recency_buckets: tuple = ((7, 1.0), (30, 0.8))
    stale_weight: float = 0.6
    severity_factor: float = 20.0
    score_cap: float = 100.0
    top_events: int = 5
    high_from: float = 70.0
    medium_from: float = 40.0
    top_categories: int = 3


@dataclass(frozen=True)
class RunSettings:
    """What a run needs besides its inputs."""

    as_of: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    policy: ScoringPolicy = field(default_factory=ScoringPolicy)


DEFAULT_POLICY = ScoringPolicy()

# Reference time that the shipped example jobs score against.
EXAMPLE_AS_OF = datetime(2026, 8, 3, tzinfo=timezone.utc)
