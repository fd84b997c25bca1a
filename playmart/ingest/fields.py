"""Conversion and validation rules for loading JSON values into staging columns.

Each field type defines its rules as SQL expressions over `text` (the raw value as a string) and
`value` (the converted value).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from playmart.functions.events import ANONYMOUS_USER
from playmart.schemas import MAX_TEXT_CHARS

# In priority order: a line with several validation errors gets the first reason that applies.
REJECTION_REASONS = ("bad_value", "overflow", "too_long")

_NUMBER = r"r'\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z'"
_INTEGER = r"r'\A *[+-]?\d++ *\z'"
# Matches the `from_json` output for numbers that it reformats: -0, fractions and 1e400.
_REFORMATTED_NUMBER = r"""r'\A(?:0|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z'"""


@dataclass(frozen=True)
class Field(ABC):
    """A case-sensitive JSON key, staged in a column with the lowercased key as its name."""

    key: str

    @property
    def column(self) -> str:
        return self.key.lower()

    @abstractmethod
    def value(self, text: str) -> str:
        """Return the SQL expression that converts `text` to the staged value."""

    @abstractmethod
    def needs_source_text(self, text: str) -> str:
        """Return a SQL predicate for values that parsing as a double may have altered."""

    @abstractmethod
    def faults(self, text: str, value: str, is_nested: str) -> dict[str, str]:
        """Map each of the `REJECTION_REASONS` that applies to this field to its SQL predicate."""


@dataclass(frozen=True)
class TextField(Field):
    """A string, number or boolean staged as text. Only trailing spaces may be truncated to fit."""

    def value(self, text: str) -> str:
        within_byte_limit = f"octet_length({text}) <= {MAX_TEXT_CHARS}"
        return f"if({within_byte_limit}, {text}, left({text}, {MAX_TEXT_CHARS}))"

    def needs_source_text(self, text: str) -> str:
        may_be_number = f"octet_length({text}) < 32 AND {text} < ':'"
        return f"{may_be_number} AND {text} RLIKE {_REFORMATTED_NUMBER}"

    def faults(self, text: str, value: str, is_nested: str) -> dict[str, str]:
        is_truncated = f"octet_length({value}) < octet_length({text})"
        is_too_long = f"{is_truncated} AND rtrim({text}) != rtrim({value})"
        return {"bad_value": is_nested, "too_long": is_too_long}


@dataclass(frozen=True)
class NumberField(Field):
    """A number or numeric string, rounded half away from zero to an integer of type `sql_type`."""

    sql_type: str

    def value(self, text: str) -> str:
        # Short-circuit tiny values so the cast does not expand an exponent like 1e-999999999.
        return f"""
            CASE WHEN NOT {text} RLIKE {_NUMBER} THEN NULL
                 WHEN abs(try_cast({text} AS double)) < 0.25 THEN 0
                 ELSE try_cast(try_cast({text} AS decimal(19,0)) AS {self.sql_type}) END"""

    def needs_source_text(self, text: str) -> str:
        # Below 1e15 every x.5 is an exact double, so conversion cannot cross a rounding boundary.
        magnitude = f"abs(try_cast({text} AS double))"
        is_ambiguous = f"{magnitude} >= 1e15 OR {magnitude} % 1 = 0.5"
        return (
            f"if(contains({text}, '.'), {is_ambiguous}, contains({text}, 'Infinity'))"
        )

    def faults(self, text: str, value: str, is_nested: str) -> dict[str, str]:
        cast_failed = f"{value} IS NULL AND {text} IS NOT NULL"
        return {
            "bad_value": f"{cast_failed} AND NOT {text} RLIKE {_NUMBER}",
            "overflow": cast_failed,
        }


@dataclass(frozen=True)
class UserIdField(Field):
    """A 32-bit integer, quoted or unquoted. Non-integer values map to the anonymous user id."""

    def value(self, text: str) -> str:
        return f"if({text} RLIKE {_INTEGER}, try_cast({text} AS int), {ANONYMOUS_USER})"

    def needs_source_text(self, text: str) -> str:
        return "false"

    def faults(self, text: str, value: str, is_nested: str) -> dict[str, str]:
        return {"overflow": f"{value} IS NULL"}
