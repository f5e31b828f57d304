"""Clocks for job waits, retries and write timestamps. All times are naive UTC datetimes."""

import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta


class Clock:
    """Clock backed by the system time."""

    def now(self) -> datetime:
        """Return the current time as a naive UTC datetime."""
        return datetime.now(UTC).replace(tzinfo=None)

    def sleep(self, duration: timedelta) -> None:
        """Block for the given duration."""
        time.sleep(duration.total_seconds())


class SimulatedClock(Clock):
    """Clock for simulations and replays. ``sleep`` advances it instantly and calls ``on_waking`` with the new time."""

    def __init__(
        self,
        start: datetime,
        on_waking: Callable[[datetime], object] = lambda now: None,
    ) -> None:
        self._now, self._on_waking = start, on_waking

    def now(self) -> datetime:
        return self._now

    def sleep(self, duration: timedelta) -> None:
        self._now += duration
        self._on_waking(self._now)


SYSTEM_CLOCK = Clock()
