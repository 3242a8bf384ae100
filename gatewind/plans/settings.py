"""Per-warehouse configuration."""

from __future__ import annotations

from dataclasses import dataclass

from gatewind.plans.schemas import DEFAULT_STATION
from gatewind.spec import LOADED_TS, TableSpec


@dataclass(frozen=True)
class Settings:
    """Warehouse author and hub, plus flags that override potentially surprising defaults.

    author: the author tag written to our rows in the shared fact table.
    hub: the airport whose flights appear in the view.
    hub_station: the hub's weather station, used as the default for files that specify none.
    strict_author: also apply the view's author filter to flights arriving at the hub.
    actual_date_from_schedule: compute the actual date from the scheduled time instead of midnight.
    match_weather_words: match keywords case-insensitively at word starts, not as exact substrings.
    keep_flights_without_weather: load flights with no weather match as facts with null weather.
    update_all_columns: apply corrections to all detail and fact columns to avoid stale values.
    """

    author: str = "30"
    hub: str = "JFK"
    hub_station: str = DEFAULT_STATION
    strict_author: bool = False
    actual_date_from_schedule: bool = False
    match_weather_words: bool = False
    keep_flights_without_weather: bool = False
    update_all_columns: bool = False

    def updates(self, spec: TableSpec) -> tuple[str, ...]:
        """Return the columns that a correction overwrites in the given table."""
        return (*spec.values, LOADED_TS) if self.update_all_columns else spec.updates


DEFAULT_SETTINGS = Settings()
