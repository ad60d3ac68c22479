"""Data quality check definitions."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    """Reports one failure per row where the column is null."""

    name: ClassVar[str] = "not_null"
    column: str

    def violated(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Reports one failure per distinct value not in ``values``. Nulls are ignored."""

    name: ClassVar[str] = "accepted_values"
    column: str
    values: Sequence

    def violated(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class AcceptedRange:
    """Reports one failure per row outside the inclusive bounds. Nulls are ignored."""

    name: ClassVar[str] = "accepted_range"
    column: str
    min: float = float("-inf")
    max: float = float("inf")

    def violated(self) -> Column:
        return ~F.col(self.column).between(self.min, self.max)


@dataclass(frozen=True)
class NotNullProportion:
    """Reports a single failure if the proportion of non-null values is below ``at_least``."""

    name: ClassVar[str] = "not_null_proportion"
    column: str
    at_least: float

    def share(self) -> Column:
        return F.expr(f"try_divide(count(`{self.column}`), count(*))")


@dataclass(frozen=True)
class Unique:
    """Reports one failure per duplicated value. Nulls are ignored."""

    name: ClassVar[str] = "unique"
    column: str

    @property
    def columns(self) -> Sequence[str]:
        return [self.column]


@dataclass(frozen=True)
class UniqueCombination:
    """Reports one failure per duplicated combination of values. Nulls compare as equal."""

    name: ClassVar[str] = "unique_combination"
    columns: Sequence[str]

    @property
    def column(self) -> str:
        return ",".join(self.columns)


RowCheck = NotNull | AcceptedValues | AcceptedRange
KeyCheck = Unique | UniqueCombination
Check = RowCheck | KeyCheck | NotNullProportion
CheckSuite = Mapping[str, Sequence[Check]]


def _parse_checks(check_type: str, entries) -> list[Check]:
    match check_type:
        case NotNull.name:
            return [NotNull(column) for column in entries]
        case Unique.name:
            return [Unique(column) for column in entries]
        case UniqueCombination.name:
            return [UniqueCombination(columns) for columns in entries]
        case AcceptedValues.name:
            return [
                AcceptedValues(column, values) for column, values in entries.items()
            ]
        case AcceptedRange.name:
            return [
                AcceptedRange(column, **bounds) for column, bounds in entries.items()
            ]
        case NotNullProportion.name:
            return [
                NotNullProportion(column, min_proportion)
                for column, min_proportion in entries.items()
            ]
    raise ValueError(f"unknown kind of check: {check_type}")


def load_checks(path: str | None = None) -> CheckSuite:
    """Load each table's checks from a TOML file, defaulting to the packaged ``checks.toml``."""
    file = Path(path) if path else resources.files(__package__) / "checks.toml"
    return {
        table: [
            check
            for check_type, entries in config.items()
            for check in _parse_checks(check_type, entries)
        ]
        for table, config in tomllib.loads(file.read_text(encoding="utf-8")).items()
    }


def get_checked_columns(checks: Sequence[Check]) -> set[str]:
    return {name for check in checks for name in check.column.split(",")}


def filter_checks_by_type(checks: Sequence[Check], check_type) -> list:
    return [check for check in checks if isinstance(check, check_type)]
