"""Tunable parameters and defaults for the reports and streaming jobs."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class TrendSettings:
    """Time bucketing, spike thresholds and severity thresholds for the violation trend."""

    interval: timedelta = timedelta(minutes=10)
    speed_spike_percent: float = 15
    count_spike_percent: float = 20
    red_count: int = 10
    orange_count: int = 7
    frame_intervals: int = 11

    def __post_init__(self) -> None:
        if self.interval <= timedelta(0) or self.frame_intervals < 1:
            raise ValueError("interval and frame_intervals must be positive")


@dataclass(frozen=True)
class RouteSpeedThresholds:
    """Mean speeds, in km/h, above which a road segment is assigned each severity colour."""

    red: float = 130
    orange: float = 120
    yellow: float = 110


@dataclass(frozen=True)
class StreamSettings:
    """Timing and retry policy for the streaming jobs.

    Attributes:
        lateness: How far an event may lag the latest event in its topic and still be paired.
        trigger_interval: Time between micro-batches. ``None`` processes available data and stops.
        write_attempts: Maximum write attempts per micro-batch before the job fails.
        first_retry_wait: Backoff after the first failed write. Doubles after each further failure.
    """

    lateness: timedelta = timedelta(minutes=5)
    trigger_interval: timedelta | None = None
    write_attempts: int = 3
    first_retry_wait: timedelta = timedelta(seconds=1)

    def __post_init__(self) -> None:
        if self.lateness <= timedelta(0) or self.write_attempts < 1:
            raise ValueError("lateness and write_attempts must be positive")
