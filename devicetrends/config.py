"""Report configuration: product series, groups, projects, charts and cleaning rules.

Everything the reports depend on is a parameter here, held in frozen dataclasses
so that one value describes a whole run. The defaults describe the published
weekly-active-devices report.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Series:
    """One product series: a display label and the rule that selects its rows.

    A series matches either by exact ``os_name`` (``os_names``) or, for products
    reported under a shared base OS name, by that base name plus the lower-case
    ``variant``. ``release_only`` limits it to release repositories.
    """

    label: str
    os_names: tuple[str, ...] = ()
    base_name: str | None = None
    variant: str | None = None
    release_only: bool = True

    @property
    def column(self) -> str:
        """Column name of the series in wide tables (blanks become underscores)."""
        return self.label.replace(" ", "_")


@dataclass(frozen=True)
class Project:
    """A badge project: its key, display name, member series and badge colour."""

    key: str
    name: str
    members: tuple[str, ...]
    color: str


@dataclass(frozen=True)
class Chart:
    """A chart: its name, member series and an optional line colour for all lines."""

    name: str
    members: tuple[str, ...]
    color_override: str | None = None

    @property
    def stacked(self) -> bool:
        return self.name.split("_")[-1] == "stacked"


BASE_OS = "Fedora Linux"

# The twelve product series, in matrix column order.
DEFAULT_SERIES: tuple[Series, ...] = (
    Series("Bluefin", os_names=("Bluefin",)),
    Series("Bazzite", os_names=("Bazzite",)),
    Series("Aurora", os_names=("Aurora",)),
    Series("Workstation", base_name=BASE_OS, variant="workstation"),
    Series("Server", base_name=BASE_OS, variant="server"),
    Series("KDE", base_name=BASE_OS, variant="kde"),
    Series("CoreOS", base_name=BASE_OS, variant="coreos"),
    Series("IoT", base_name=BASE_OS, variant="iot"),
    Series("Silverblue", base_name=BASE_OS, variant="silverblue"),
    Series("Kinoite", base_name=BASE_OS, variant="kinoite"),
    Series("uCore", base_name=BASE_OS, variant="ucore"),
    Series("Bluefin LTS", os_names=("Achillobator", "Bluefin LTS"), release_only=False),
)

# Product groups; they overlap.
DEFAULT_GROUPS: dict[str, tuple[str, ...]] = {
    "fedora_atomic_desktops": ("Silverblue", "Kinoite"),
    "image_family": ("Bluefin", "Bazzite", "Aurora", "uCore"),
    "upstream_os": ("Workstation", "Server", "KDE", "CoreOS", "IoT", "Silverblue", "Kinoite"),
}

# Badge projects: key, display name, member series, badge colour (hex without '#').
DEFAULT_PROJECTS: tuple[Project, ...] = (
    Project("bazzite", "Bazzite", ("Bazzite",), "6c3fc4"),
    Project("bluefin", "Bluefin", ("Bluefin",), "0066cc"),
    Project("aurora", "Aurora", ("Aurora",), "9b59b6"),
)

_UPSTREAM = DEFAULT_GROUPS["upstream_os"]

# The nine published charts and their member series.
DEFAULT_CHARTS: tuple[Chart, ...] = (
    Chart("flagships", ("Bluefin", "Bazzite", "Aurora")),
    Chart("nonbazzite", ("Bluefin", "Aurora")),
    Chart("bazzite", ("Bazzite",)),
    Chart("bazzite_purple", ("Bazzite",), color_override="#6c3fc4"),
    Chart("global", ("Bluefin", "Bazzite", "Aurora", "uCore", "Silverblue", "Kinoite")),
    Chart("upstream", _UPSTREAM),
    Chart("bluefins", ("Bluefin",)),
    Chart("aurora", ("Aurora",)),
    Chart("upstream_with_bazzite", _UPSTREAM + ("Bazzite",)),
)

# A stacked chart that is not published by default but is supported.
STACKED_CHART = Chart("bluefins_stacked", ("Bluefin", "Bluefin LTS"))

# Line colour of each series: named colours, hex codes, or 'lightN:i' palette slots.
DEFAULT_COLORS: dict[str, str] = {
    "Bazzite": "#6c3fc4",
    "Bluefin": "light5:0",
    "Silverblue": "light5:4",
    "Aurora": "light5:1",
    "Kinoite": "light5:2",
    "Bluefin LTS": "light7:1",
    "uCore": "light7:3",
    "Workstation": "Blue",
    "Server": "Orange",
    "KDE": "Green",
    "CoreOS": "Pink",
    "IoT": "Red",
}

# Weeks with unreliable counts: a partial year-end week and an infrastructure migration.
DEFAULT_BAD_WEEKS: tuple[dt.date, ...] = (dt.date(2024, 12, 29), dt.date(2025, 7, 6))

# Device-age value that means "unknown".
DEFAULT_AGE_SENTINEL = "-1"

# Release repositories: the whole tag is 'fedora-' followed by ASCII digits.
RELEASE_TAG_PATTERN = r"\Afedora-[0-9]+\z"

DEFAULT_AS_OF = dt.datetime(2025, 9, 1, 12, 0, 0)
DEFAULT_MONTHS = 9

# Value-axis labels switch from one decimal of thousands to whole thousands here.
AXIS_ONE_DECIMAL_BELOW = 5000.0


def minus_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month subtraction, clamping the day to the target month's end."""
    total = ts.year * 12 + (ts.month - 1) - months
    year, month0 = divmod(total, 12)
    day = min(ts.day, calendar.monthrange(year, month0 + 1)[1])
    return ts.replace(year=year, month=month0 + 1, day=day)


@dataclass(frozen=True)
class ReportConfig:
    """All parameters of one report run."""

    series: tuple[Series, ...] = DEFAULT_SERIES
    groups: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_GROUPS))
    projects: tuple[Project, ...] = DEFAULT_PROJECTS
    charts: tuple[Chart, ...] = DEFAULT_CHARTS
    colors: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_COLORS))
    bad_weeks: tuple[dt.date, ...] = DEFAULT_BAD_WEEKS
    age_sentinel: str = DEFAULT_AGE_SENTINEL
    release_pattern: str = RELEASE_TAG_PATTERN
    as_of: dt.datetime = DEFAULT_AS_OF
    months: int = DEFAULT_MONTHS
    fold_variant_case: bool = False

    @property
    def cutoff(self) -> dt.datetime:
        """Start of the trailing window: as_of minus ``months`` calendar months."""
        return minus_months(self.as_of, self.months)

    @property
    def first_kept_week(self) -> dt.date:
        """Earliest week_end kept: a date taken as midnight must be at or after the cutoff."""
        cut = self.cutoff
        if cut.time() == dt.time(0, 0):
            return cut.date()
        return cut.date() + dt.timedelta(days=1)

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)

    def series_by_label(self) -> dict[str, Series]:
        return {s.label: s for s in self.series}


DEFAULT_CONFIG = ReportConfig()
