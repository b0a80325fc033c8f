"""Parameters of an extraction site.

Everything a site adapts (wards, test identifiers, cut-off dates, page sizes, time zone) lives in
one frozen dataclass so that a job is a pure function of its tables and its parameters. Secrets and
keys are never part of it: the caller passes them separately (see ``monitrail.secrets``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

UTC = timezone.utc


def utc(*args: int) -> datetime:
    """A timezone-aware UTC datetime, e.g. ``utc(2026, 2, 1)``."""
    return datetime(*args, tzinfo=UTC)


# Default identifiers that staff type for test patients; compared after fold().
DEFAULT_DENYLIST = ("test", "0000", "12345", "test patient", "999999-9999", "tst")

# Default wards whose patients make up the research cohort; compared after fold().
DEFAULT_WARDS = ("NEO-A", "NEO-B", "NICU-2")


@dataclass(frozen=True)
class Params:
    """Site parameters with the defaults of the bundled example site."""

    wards: tuple[str, ...] = DEFAULT_WARDS
    denylist: tuple[str, ...] = DEFAULT_DENYLIST
    # Attribute name that carries the lifetime identifier, compared after fold().
    id_attribute: str = "lifetimeid"
    # An identifier is extractable when it matches this pattern somewhere.
    id_pattern: str = "[0-9]"
    # "Now" of a run. The discharge cut-off is as_of minus discharge_months calendar months.
    as_of: datetime = field(default_factory=lambda: utc(2026, 4, 1))
    discharge_months: int = 2
    # Cut-off of the state_as_of report.
    state_cutoff: datetime = field(default_factory=lambda: utc(2026, 2, 1))
    # Export window of the one-shot extracts, half-open [start, end).
    start: datetime = field(default_factory=lambda: utc(2026, 2, 1))
    end: datetime | None = field(default_factory=lambda: utc(2026, 2, 8))
    # Metadata versions stamped this long before or after a window still label it.
    slack_hours: int = 2
    # Fixed grid of incremental query windows, aligned to 1970-01-01 00:00 UTC.
    window_hours: int = 4
    numeric_page_size: int = 50_000
    wave_page_size: int = 5_000
    # Site time zone used for wall-clock window ends of legacy cursors.
    tz: str = "Europe/Warsaw"
    # Day-offset range of the date shift, [lo, hi) days (30 to 60 years).
    offset_lo: int = 10_950
    offset_hi: int = 21_900
    # Gap report threshold.
    gap_minutes: int = 30
    # Days covered by the daily ward census, inclusive.
    census_first_day: datetime = field(default_factory=lambda: utc(2026, 1, 1))
    census_last_day: datetime = field(default_factory=lambda: utc(2026, 3, 31))
    # A text cell of this many characters held at most (limit - 2) / 2 waveform bytes.
    text_cell_limit: int = 16_000
    # A data file is replaced only when it grew by more than this many bytes.
    growth_tolerance: int = 2

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT = Params()
