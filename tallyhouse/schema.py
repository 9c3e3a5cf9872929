"""Table definitions: columns, defaults, keys and constraints.

Parquet enforces none of these. They are plain metadata, which readers use as schemas and which
`operators.constraints`, `operators.inserts` and `operators.deletes` turn into Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 6)
TOTAL = DecimalType(38, 2)
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimeType()
TIMESTAMP = TimestampNTZType()
TIMESTAMPTZ = TimestampType()


@dataclass(frozen=True)
class Field:
    """A column definition. `default` is a Spark SQL expression for rows that omit the column."""

    name: str
    type: DataType
    required: bool = False
    default: str | None = None

    @property
    def stored_type(self) -> DataType:
        """The Parquet storage type: CHAR and VARCHAR become strings, and TIME becomes microseconds since midnight."""
        if isinstance(self.type, VarcharType | CharType):
            return TEXT
        return BIGINT if isinstance(self.type, TimeType) else self.type


@dataclass(frozen=True)
class Check:
    """A row-level CHECK constraint in Spark SQL. Only false is a violation; null passes."""

    name: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """A UNIQUE constraint on one or more columns. Keys that contain a null are never duplicates."""

    name: str
    columns: Sequence[str]


class OnDelete(Enum):
    """The referential action applied to a child row when its parent is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set_null"


@dataclass(frozen=True)
class ForeignKey:
    """A FOREIGN KEY constraint: non-null values of `column` must exist in a unique column of the `parent` table."""

    column: str
    parent: str
    parent_column: str
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and constraints. With `serial`, the primary key auto-increments and inserts omit it."""

    name: str
    fields: Sequence[Field]
    primary_key: Sequence[str] = ()
    serial: bool = False
    unique: Sequence[Unique] = ()
    checks: Sequence[Check] = ()
    foreign_keys: Sequence[ForeignKey] = ()

    def __post_init__(self) -> None:
        key_columns = {column for _, key in self.keys for column in key.columns}
        key_columns |= {key.column for key in self.foreign_keys}
        if unknown_columns := key_columns - set(self.columns):
            raise ValueError(
                f"the keys of {self.name} name undeclared columns: {sorted(unknown_columns)}"
            )
        if self.serial and len(self.primary_key) != 1:
            raise ValueError(f"the serial key of {self.name} must be a single column")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.stored_type) for field in self.fields]
        )

    @property
    def required(self) -> list[str]:
        """The non-nullable columns, including the primary key columns."""
        return [
            field.name
            for field in self.fields
            if field.required or field.name in self.primary_key
        ]

    @property
    def keys(self) -> list[tuple[str, Unique]]:
        """All uniqueness constraints as (kind, constraint) pairs, with `primary_key` before `unique`."""
        primary = (
            [("primary_key", Unique("primary_key", self.primary_key))]
            if self.primary_key
            else []
        )
        return primary + [("unique", constraint) for constraint in self.unique]

    def without_serial(self) -> Table:
        """Return the table definition without its auto-increment key, matching the columns an insert supplies."""
        if not self.serial:
            return self
        fields = [field for field in self.fields if field.name not in self.primary_key]
        return Table(
            self.name,
            fields,
            unique=self.unique,
            checks=self.checks,
            foreign_keys=self.foreign_keys,
        )
