"""Run parameters.

One frozen object carries every threshold and horizon, and ``as_of`` replaces
the wall clock so that a run can be replayed exactly. Sensor serials are inputs
of the deployment, never literals in the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc

DEFAULT_CALIBRATION_LABEL = "per-unit size-bin PM2.5 and linear O3, pooled PM2.5 fallback"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one scheduled run.

    ``as_of`` is a timezone-aware UTC instant; every trailing window is
    ``timestamp >= as_of - span`` with no upper bound.
    """

    as_of: dt.datetime = dt.datetime(2025, 6, 1, tzinfo=UTC)
    days: int = 3                      # re-pull window, today included
    pm_max: float = 1000.0             # valid PM is [0, pm_max]
    ws_max: float = 50.0               # valid wind speed is [0, ws_max]
    wd_max: float = 360.0              # valid direction is [0, wd_max]
    thermal_c: float = 47.5            # optical counter's thermal cut-out
    min_obs: int = 45                  # rows that make an hour complete
    stale_h: int = 3                   # last row older than this: offline
    recent_h: int = 6                  # window for last PM and recent heat
    day_h: int = 24                    # window for the PM count
    latest_h: int = 12                 # window of the map extract
    feed_days: int = 8                 # minute feed for the app
    hourly_days: int = 30              # hourly dashboard extract
    wind_days: int = 30                # wind extract
    complete_day_hour: int = 23        # a day is complete once it reaches 23:00
    rewrite_today: bool = False
    archive_files_per_day: int = 1     # one sorted file per day; raise it when days outgrow one task
    excluded: tuple[str, ...] = ("AQS-100001",)
    force_pool: tuple[str, ...] = ("AQS-100002",)
    pool_id: str = "NETWORK_POOL"
    calibration_label: str = DEFAULT_CALIBRATION_LABEL
    artifacts: tuple[str, ...] = field(default=(
        "latest.csv", "status.csv", "hourly_30d.csv",
        "app_feed.parquet", "app_feed.csv.gz", "wind_30d.parquet",
    ))

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=UTC))
        if self.days < 1:
            raise ValueError("the re-pull window needs at least one day")

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.astimezone(UTC).date()

    def window_days(self) -> list[dt.date]:
        """Dates of the re-pull window, oldest first, ending on the as_of date."""
        end = self.as_of_date
        return [end - dt.timedelta(days=i) for i in range(self.days - 1, -1, -1)]

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)
