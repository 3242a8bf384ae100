"""Table specifications: columns, constraints and partitioning."""

from __future__ import annotations

from dataclasses import dataclass, replace

LOADED_TS = "loaded_ts"


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is in code points; `default` applies if a writer omits it."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | int | None = None


def text(
    name: str, max_length: int, required: bool = False, default: str | None = None
) -> Field:
    """Return a string field with a maximum length."""
    return Field(name, "string", required, max_length, default)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    `key` is the primary key; its columns are non-nullable. `month_of` names the date or timestamp
    column used for monthly partitioning. In a keyed table it must be part of the key, so that an
    update never moves a row between partitions. `updates` are the columns that an upsert overwrites
    on a match. `notes` are optional metadata columns shared between loads and hidden from readers.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    month_of: str | None = None
    updates: tuple[str, ...] = ()
    notes: tuple[Field, ...] = ()

    def __post_init__(self) -> None:
        unknown_columns = {*self.key, *self.updates, self.month_of} - {
            *self.columns,
            None,
        }
        if unknown_columns:
            raise ValueError(f"{self.name} has no columns {sorted(unknown_columns)}")
        if self.key and self.month_of and self.month_of not in self.key:
            raise ValueError(f"{self.name} must be partitioned by a key column")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def identity(self) -> list[str]:
        """Match columns for updates and deletes: the key, else the load timestamp, else all."""
        return list(self.key) or (
            [LOADED_TS] if LOADED_TS in self.columns else self.columns
        )

    @property
    def values(self) -> list[str]:
        """The non-key columns, excluding the load timestamp."""
        return [name for name in self.columns if name not in (*self.key, LOADED_TS)]

    @property
    def required(self) -> list[str]:
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.key
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def extended(self, *extra_fields: Field) -> TableSpec:
        """Return a copy of this spec with the given fields appended."""
        return replace(self, fields=(*self.fields, *extra_fields))
