"""The flight and weather feeds: their CSV layouts and type casting rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gatewind.functions import forms
from gatewind.operators.casting import CastSpec, cast_columns, find_malformed_rows
from gatewind.operators.columns import fill_null_text
from gatewind.operators.merge import apply_corrections, keep_first_version
from gatewind.operators.sizing import repartition_if_underutilized
from gatewind.plans import schemas
from gatewind.sources.csv import CsvLayout
from gatewind.spec import LOADED_TS, Field, TableSpec


@dataclass(frozen=True)
class Feed:
    """Defines how one source system's files are parsed, cast and staged."""

    name: str
    layout: CsvLayout
    casting: CastSpec
    rejected_lines: TableSpec
    quarantine: TableSpec
    blank_if_null: tuple[str, ...] = ()

    @property
    def raw(self) -> TableSpec:
        return self.casting.source

    @property
    def staging(self) -> TableSpec:
        return self.casting.target

    @property
    def takes_corrections(self) -> bool:
        """Whether later rows update earlier ones with the same key. If not, the first write wins."""
        return bool(self.staging.updates)

    def typed(self, raw: DataFrame) -> DataFrame:
        """Cast and clean the well-formed raw rows, keeping duplicates."""
        return fill_null_text(cast_columns(raw, self.casting), self.blank_if_null)

    def malformed(self, raw: DataFrame) -> DataFrame:
        """Return the malformed raw rows with their errors, in the quarantine table's schema."""
        return find_malformed_rows(raw, self.casting)

    def settled(self, typed: DataFrame) -> DataFrame:
        """Deduplicate the typed rows to one row per key."""
        deduplicate = (
            apply_corrections if self.takes_corrections else keep_first_version
        )
        return deduplicate(typed, self.staging)

    def staged(self, raw: DataFrame) -> DataFrame:
        """Return the staging table contents that result from loading these materialized raw rows."""
        return self.settled(self.typed(repartition_if_underutilized(raw)))


def _get_csv_fields(raw_spec: TableSpec) -> tuple[Field, ...]:
    """Return the raw fields except the load timestamp and station code, which the files lack."""
    return tuple(
        field for field in raw_spec.fields if field.name not in (LOADED_TS, "icao_code")
    )


FLIGHTS = Feed(
    name="flights",
    layout=CsvLayout(
        _get_csv_fields(schemas.RAW_FLIGHTS), ",", {"cancelled": forms.NUMBER}
    ),
    casting=CastSpec(
        schemas.RAW_FLIGHTS,
        schemas.STAGING_FLIGHTS,
        {
            "flight_year": forms.INTEGER,
            "flight_quarter": forms.INTEGER,
            "flight_month": forms.INTEGER,
            "flight_date": forms.US_DATE,
            "crs_dep_time": forms.HHMM,
            "dep_time": forms.HHMM,
            "dep_delay_min": forms.NUMBER,
            "cancelled": forms.SMALL_COUNT,
            "air_time": forms.NUMBER,
            "distance": forms.NUMBER,
            "weather_delay": forms.NUMBER,
        },
    ),
    rejected_lines=schemas.REJECTED_FLIGHT_LINES,
    quarantine=schemas.MALFORMED_FLIGHTS,
    blank_if_null=("tail_number",),
)

WEATHER = Feed(
    name="weather",
    layout=CsvLayout(_get_csv_fields(schemas.RAW_WEATHER), ";"),
    casting=CastSpec(
        schemas.RAW_WEATHER,
        schemas.STAGING_WEATHER,
        {
            "local_datetime": forms.DAY_FIRST_TIMESTAMP,
            "humidity": forms.INTEGER,
            "wind_speed": forms.INTEGER,
            "max_gust_speed": forms.INTEGER,
            **{
                field.name: forms.decimal_format(field.type)
                for field in schemas.STAGING_WEATHER.fields
                if field.type.startswith("decimal")
            },
        },
    ),
    rejected_lines=schemas.REJECTED_WEATHER_LINES,
    quarantine=schemas.MALFORMED_WEATHER,
)

FEEDS = (FLIGHTS, WEATHER)
