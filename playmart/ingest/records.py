"""Parse raw lines into typed records or rejection reasons, without shuffles or Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.ingest import json_text
from playmart.ingest.fields import REJECTION_REASONS, Field
from playmart.ingest.json_text import STRICT_JSON_OPTIONS, STRING_MARKER

LOADED = "loaded"
REJECTED = "rejected"
BLANK = "blank"
UNREADABLE = "unreadable"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"


def parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each line into a row with `file_path`, `line_no`, `outcome` and a column per field.

    The outcome is 'loaded', 'rejected' or 'blank'. A rejected row keeps its `line` and has a
    `reason`. For invalid values, `column_name` is the alphabetically first column with that reason.
    It is null for a value nested over 1,000 levels deep, whose column the parser cannot identify.

    Nearly every line is a flat object and needs only one `from_json` pass. Other lines are parsed
    again to detect trailing content and nested values, as are the few lines where the exact
    source text of a number matters.
    """
    line = F.col("json")
    keys = [field.key for field in fields]
    marked = _parse_as_strings(
        json_text.mark_strings(line), [STRING_MARKER + key for key in keys]
    )
    values_sql = ", ".join(
        f"{field.value(_raw_field_sql(field))} AS {field.column}" for field in fields
    )
    is_flat = F.isnull("record._unparsed") & json_text.looks_flat(line)
    is_inexact = " OR ".join(
        f"({field.needs_source_text(_raw_field_sql(field))})" for field in fields
    )
    exact_record = F.when(
        F.expr(is_inexact), _parse_as_strings(json_text.quote_numbers(line), keys)
    )
    validated = (
        lines.select("file_path", "line_no", "line")
        .withColumn("json", json_text.replace_overlong_keys(F.col("line")))
        .withColumn("record", _parse_as_strings(line, keys))
        .withColumns(
            {"is_flat": is_flat, "record": exact_record.otherwise(F.col("record"))}
        )
        .select("*", F.expr(f"struct({values_sql}) AS typed"))
        .select("*", F.when(~F.col("is_flat"), marked).alias("marked"))
        .select(
            "*",
            F.coalesce(_detect_syntax_error(line), _detect_value_error(fields)).alias(
                "fault"
            ),
        )
        # The generator blocks predicate pushdown, which would repeat the parse in later filters.
        .selectExpr(
            "file_path", "line_no", "line", "inline(array(struct(typed, fault)))"
        )
    )
    is_rejected = f"fault[0] != '{BLANK}'"
    return validated.selectExpr(
        "file_path",
        "line_no",
        f"if({is_rejected}, '{REJECTED}', coalesce(fault[0], '{LOADED}')) AS outcome",
        f"if({is_rejected}, line, NULL) AS line",
        f"if({is_rejected}, fault[0], NULL) AS reason",
        "fault[1] AS column_name",
        "typed.*",
    )


def _parse_as_strings(line: Column, keys: Sequence[str]) -> Column:
    schema = ", ".join(f"`{key}` string" for key in [*keys, "_unparsed"])
    return F.from_json(
        line, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
    )


def _raw_field_sql(field: Field) -> str:
    return f"record.`{field.key}`"


def _detect_syntax_error(line: Column) -> Column:
    """Return the reason and a null column name if the line is not exactly one JSON object."""

    def build_error(reason: str) -> Column:
        return F.expr(f"array('{reason}', NULL)")

    return (
        F.when(F.col("is_flat"), None)
        .when(line.isNull(), build_error(UNREADABLE))
        .when(json_text.is_blank(line), build_error(BLANK))
        .when(~json_text.is_single_json_value(line), build_error(MALFORMED))
        .when(~json_text.starts_object(line), build_error(NOT_OBJECT))
        # A valid object fails to parse only if a staged key's value is nested too deeply to copy.
        .when(F.isnotnull("record._unparsed"), build_error(REJECTION_REASONS[0]))
    )


def _detect_value_error(fields: Sequence[Field]) -> Column:
    """Return the reason and the column name if one of the record's values fails validation."""
    conditions = {
        field.column: field.faults(
            text=_raw_field_sql(field),
            value=f"typed.{field.column}",
            is_nested=f"left(marked.`{STRING_MARKER}{field.key}`, 1) IN ('{{', '[')",
        )
        for field in fields
    }
    branches = [
        f"WHEN {conditions[column][reason]} THEN array('{reason}', '{column}')"
        for reason in REJECTION_REASONS
        for column in sorted(conditions)
        if reason in conditions[column]
    ]
    return F.expr(f"CASE {' '.join(branches)} END")
