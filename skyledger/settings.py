"""Business rules shared by all jobs. Temperatures are in degrees Celsius and times are in UTC."""

from dataclasses import dataclass
from datetime import time, timedelta

# Location grouping keys: pool all stations together, or group by station.
POOLED: tuple[str, ...] = ()
BY_STATION: tuple[str, ...] = ("station_id",)


@dataclass(frozen=True)
class TemperatureBounds:
    """Inclusive temperature range accepted by staging."""

    min_temp: float = -40
    max_temp: float = 50

    def __post_init__(self) -> None:
        if not -999.99 <= self.min_temp <= self.max_temp <= 999.99:
            raise ValueError(
                f"bounds must be in order and fit decimal(5,2), got {self.min_temp}..{self.max_temp}"
            )


@dataclass(frozen=True)
class PlausibilityLimits:
    """Inclusive limits for the daily plausibility checks."""

    min_daily_avg: float = -30
    max_daily_avg: float = 45
    max_daily_range: float = 40


@dataclass(frozen=True)
class Bands:
    """Labeled bands defined by ascending bin edges.

    The upper edge is exclusive for the lowest band and inclusive for all others.
    """

    labels: tuple[str, ...]
    edges: tuple[int, ...]


DEFAULT_BOUNDS = TemperatureBounds()
DEFAULT_LIMITS = PlausibilityLimits()

# Temperature bands for individual readings and for daily means.
READING_CATEGORIES = Bands(
    labels=("freezing", "cold", "mild", "warm", "hot"), edges=(0, 10, 20, 30)
)
DAY_ASSESSMENTS = Bands(
    labels=("very_cold", "cold", "comfortable", "warm", "hot"), edges=(5, 15, 25, 30)
)
FREEZING_BELOW = READING_CATEGORIES.edges[0]
HOT_ABOVE = READING_CATEGORIES.edges[-1]
HEATING_BASE, COOLING_BASE = DAY_ASSESSMENTS.edges[1:3]

# Minimum distinct hours for a day to count as good (usable) or complete.
MIN_USABLE_HOURS = 12
MIN_COMPLETE_HOURS = 20

# Trends: rolling window size, and thresholds for the daily change and the deviation from the rolling mean.
TREND_WINDOW_ROWS = 7
TREND_CHANGE_THRESHOLD = 3
DEVIATION_THRESHOLD = 2

# Lookback periods for the trends mart and the two dashboards.
RETENTION_DAYS = 90
TREND_DASHBOARD_DAYS = 30
ASSESSMENT_DASHBOARD_MONTHS = 12

# Nightly run: start time, polling for the upstream load, delay before the single retry, and expected row count.
RUN_TIME = time(3, 0)
LOAD_TIMEOUT = timedelta(minutes=5)
LOAD_POLL_INTERVAL = timedelta(minutes=1)
RETRY_DELAY = timedelta(minutes=5)
EXPECTED_RECORDS = 12

# How long a table version stays readable after it is superseded.
GRACE_PERIOD = timedelta(hours=24)

# Sentinel values that sensors and the provider send for a missing temperature.
ERROR_CODES = (-9999, -99.9, 85, 6553.5)
