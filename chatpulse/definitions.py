"""Definitions of the three chat metrics and related constants."""

from dataclasses import dataclass

from chatpulse.functions.epoch import DAY_MS
from chatpulse.functions.windows import Windows


@dataclass(frozen=True)
class Metric:
    """A windowed count with its output topic and series name (None for one series per group)."""

    topic: str
    series: str | None
    windows: Windows

    @property
    def default_grace_ms(self) -> int:
        """Default grace period: accept late messages until one day after the window starts."""
        return DAY_MS - self.windows.size_ms


# Producers and consumers of the metrics depend on these topic names, series names and windows.
INPUT_TOPIC = "chat-topic"
MESSAGE_RATE = Metric(
    "messages-per-60s", "message", Windows(size_ms=60_000, slide_ms=10_000)
)
GROUP_TRENDS = Metric("groups-messages-per-10s", None, Windows.tumbling(10_000))
ACTIVE_USERS = Metric(
    "active-users-10s", "user", Windows(size_ms=60_000, slide_ms=10_000)
)
METRICS = (MESSAGE_RATE, GROUP_TRENDS, ACTIVE_USERS)
DEDUPLICATED_MESSAGE_RATE = Metric(
    "distinct-messages-per-60s", "message", MESSAGE_RATE.windows
)

# Messages from the same sender count as duplicates within +/- half the horizon, so a longer gap
# starts a new burst. Streaming jobs keep each message in state for the retention period.
SENDER_HORIZON_MS = 60_000
SENDER_RETENTION_MS = 60_000
BURST_GAP_MS = SENDER_HORIZON_MS // 2
