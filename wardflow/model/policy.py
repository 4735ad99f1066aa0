"""Business rules for the hospital network, passed to operators as a ``Policy``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class CareLevel:
    """An emergency level with its eligible doctor specializations and bed types."""

    name: str
    specializations: tuple[str, ...]
    bed_types: tuple[str, ...]


# The assignment matrix, most urgent level first.
CARE_LEVELS = (
    CareLevel(
        "Critical", ("ICU", "Emergency", "Surgery", "Cardiology", "Neurology"), ("ICU",)
    ),
    CareLevel(
        "High",
        ("Emergency", "Surgery", "Orthopedics", "Cardiology", "Neurology"),
        ("Emergency", "ICU"),
    ),
    CareLevel(
        "Medium",
        ("General", "Orthopedics", "Pediatrics", "ENT"),
        ("General", "Emergency"),
    ),
    CareLevel("Low", ("General", "Dermatology", "ENT", "Pediatrics"), ("General",)),
)


@dataclass(frozen=True)
class FatigueRule:
    """Require a ``rest`` period once a doctor takes ``limit`` critical patients within ``window``."""

    limit: int = 5
    window: timedelta = timedelta(hours=12)
    rest: timedelta = timedelta(hours=8)

    def __post_init__(self) -> None:
        if self.limit < 1 or self.window < timedelta(0) or self.rest <= timedelta(0):
            raise ValueError(
                "a fatigue rule needs a positive limit and rest, and no negative window"
            )


@dataclass(frozen=True)
class Policy:
    """The configurable business rules of a hospital network.

    ``new_bed_types`` lists the bed types that a request may add.

    With ``strict_dates``, the discharge date is treated as midnight and compared with the admission
    timestamp, which rejects most same-day discharges. By default only the dates are compared.
    """

    levels: tuple[CareLevel, ...] = CARE_LEVELS
    fatigue: FatigueRule = FatigueRule()
    new_bed_types: tuple[str, ...] = ("General", "ICU", "Private", "Semi-Private")
    strict_dates: bool = False


DEFAULT_POLICY = Policy()
