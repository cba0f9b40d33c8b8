"""Labels, thresholds and the local time zone shared by every job.

Label strings are data values that downstream consumers match on, so they are kept
exactly as published and live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Congestion levels from free-flowing to jammed: free, mostly free, slow, fairly congested,
# congested. A reading takes the first level whose upper edge (inclusive) its index reaches.
CONGESTION_LEVELS = ("畅通", "基本畅通", "缓行", "较拥堵", "拥堵")
CONGESTION_EDGES = (2.0, 4.0, 6.0, 8.0)

# Weekday names for dayofweek 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ("周日", "周一", "周二", "周三", "周四", "周五", "周六")

# Time-of-day slots: morning peak, evening peak, off-peak.
MORNING_PEAK = "早高峰"
EVENING_PEAK = "晚高峰"
OFF_PEAK = "平峰"

# Day types: weekend and working day.
WEEKEND = "周末"
WORKDAY = "工作日"


@dataclass(frozen=True)
class TrafficConfig:
    """Parameters of the cleaning rules and of the reports.

    The defaults reproduce the published warehouse: readings are in Asia/Shanghai wall-clock
    time, a missing or non-positive speed becomes 30 km/h, the index is clamped to 0..10, the
    peaks are hours 7-9 and 17-19, "heavy" congestion means an index above 8.
    """

    tz: str = "Asia/Shanghai"
    default_speed: float = 30.0
    exponent_min: float = 0.0
    exponent_max: float = 10.0
    morning_peak: tuple[int, int] = (7, 9)
    evening_peak: tuple[int, int] = (17, 19)
    heavy_exponent: float = 8.0
    ultra_slow_speed: float = 10.0
    ultra_fast_speed: float = 90.0
    extreme_exponent: float = 9.0
    # When set, a reading's time of day comes from its one-based slot number `period`
    # (slot length in minutes) instead of from the timestamp; for feeds whose timestamps
    # hold only the day.
    period_minutes: int | None = None
    periods_per_day: int = 288
    # Relative rank accuracy of percentile sketches (1 / accuracy of the row count).
    percentile_accuracy: int = 10000


DEFAULT = TrafficConfig()
