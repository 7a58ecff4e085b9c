"""Types for declaring table specs.

Readers, writers and data quality checks share these specs, so each constraint
and storage layout is defined once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Timestamps are timezone-naive and represent UTC, regardless of the session time zone.
NOW_UTC = "convert_timezone('UTC', localtimestamp())"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` is a SQL expression, `allowed` lists the accepted values, and
    `parent` names the table referenced by a foreign key.
    """

    name: str
    type: DataType
    description: str
    required: bool = False
    default: str | None = None
    allowed: tuple[str | int, ...] = ()
    parent: str | None = None

    def default_value(self) -> Column:
        """Return the column's default value, or null if it has none."""
        return expr(self.default or "NULL").cast(self.type)

    def outside_domain(self) -> Column:
        """Return a predicate matching non-null values that are not in `allowed`."""
        return col(self.name).isNotNull() & ~col(self.name).isin(*self.allowed)


@dataclass(frozen=True)
class DayPartitioning:
    """Daily partitioning on `source`, with the date stored in the partition column `name`."""

    source: str
    name: str

    def day(self) -> Column:
        return col(self.source).cast(DATE)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, key, documentation and storage layout."""

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    partitioning: DayPartitioning | None = None
    cluster_by: tuple[str, ...] = ()
    labels: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.fields if column.required]

    @property
    def foreign_keys(self) -> list[str]:
        return [column.name for column in self.fields if column.parent]

    @property
    def primary_key(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (name,) = self.key
        return name

    @property
    def schema(self) -> StructType:
        """The Spark schema. Parquet cannot enforce NOT NULL, so writers check `required` themselves."""
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    @property
    def described_schema(self) -> StructType:
        """The Spark schema with descriptions as column comments, which are persisted in Parquet metadata."""
        return StructType(
            [
                StructField(f.name, f.type, metadata={"comment": f.description})
                for f in self.fields
            ]
        )

    def optional_fields(self) -> tuple[Field, ...]:
        """Return nullable copies of the fields, for tables that store unvalidated rows."""
        return tuple(replace(column, required=False) for column in self.fields)
