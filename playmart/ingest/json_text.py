"""Column expressions that enforce strict JSON parsing on top of Spark's lenient `from_json`.

By default, `from_json` accepts single quotes and NaN, ignores content after the first value,
and returns the same text for a nested object and a string that looks like one. It also rejects
valid JSON above certain size limits, and parses fractional numbers as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

STRING_MARKER = "s"
OVERLONG_KEY = "(overlong key)"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# The parser's key length limit of 50,000 UTF-16 code units is not configurable.
_LONG_KEY_CHARS = 24_000
_VALID_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY = rf'"{_VALID_CHARACTER}{{{_LONG_KEY_CHARS},}}+"(?=\s*:)'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def starts_object(line: Column) -> Column:
    return line.rlike(r"\A\s*\{")


def looks_flat(line: Column) -> Column:
    """Check that the line has no array and that its only closing brace is its last byte.

    If such a line parses as an object, it has no nested values and no trailing content.
    This byte search is many times cheaper than `is_single_json_value`.
    """
    all_but_last = F.substr(
        line.cast("binary"), F.lit(1), F.octet_length(line) - 1
    ).cast("string")
    return line.endswith("}") & ~line.contains("[") & ~all_but_last.contains("}")


def is_single_json_value(line: Column) -> Column:
    """Check that the line is exactly one strict JSON value with no trailing content.

    The line is embedded in a wrapper object as both array content and a member value; only a single
    value is valid in both positions. The parser skips those and reads a trailing sentinel, the
    line's own hash, which round-trips only if the line closed none of the wrapper's brackets.
    """
    sentinel = F.xxhash64(line)
    wrapped = F.format_string(
        '{"items":[%1$s],"value":%1$s,"seal":%2$s}', line, sentinel
    )
    parsed = F.from_json(
        wrapped, "seal bigint, _corrupt_record string", STRICT_JSON_OPTIONS
    )
    return parsed.eqNullSafe(F.struct(sentinel, F.lit(None).cast("string")))


def mark_strings(line: Column) -> Column:
    """Prefix each key and string in valid JSON with `STRING_MARKER`, for `infer_json_type`."""
    return F.regexp_replace(line, f'"({_STRING_CONTENT})"', f'"{STRING_MARKER}$1"')


def quote_numbers(line: Column) -> Column:
    """Quote each number in valid JSON so that the parser preserves its source text."""
    prefix_pattern = rf'\G((?:"{_STRING_CONTENT}"|[^-"\d]++)*+)'
    return F.regexp_replace(line, rf"{prefix_pattern}([-\d][-+.\deE]*+)", '$1"$2"')


def replace_overlong_keys(line: Column) -> Column:
    """Replace each overlong key with `OVERLONG_KEY` without changing the line's JSON validity."""
    prefix_pattern = rf'\G((?:(?!{_LONG_KEY})"{_STRING_CONTENT}"|[^"]++)*+)'
    shortened = F.regexp_replace(
        line, prefix_pattern + _LONG_KEY, f'$1"{OVERLONG_KEY}"'
    )
    return F.when(F.octet_length(line) > _LONG_KEY_CHARS, shortened).otherwise(line)


def infer_json_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from the output of `mark_strings`."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
