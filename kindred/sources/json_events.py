"""Parse events from JSON lines, tolerating extra fields and quoted numbers.

Each line is parsed once as a VARIANT, so no schema is inferred and a malformed line cannot change a column's type.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kindred.plans.layout import with_non_inlined_column
from kindred.plans.skew import top_n
from kindred.sources.quarantine import ValidationResult
from kindred.sources.tables import SCHEMAS


class JsonFieldFormat(NamedTuple):
    """Regex patterns for the VARIANT types and string values a column accepts. A cast alone is too permissive."""

    types: str
    text: str


JSON_FIELD_FORMATS = {
    "bigint": JsonFieldFormat("BIGINT|DECIMAL.*|STRING", "[+-]?[0-9]+"),
    "string": JsonFieldFormat("STRING", "(?s).*"),
    "timestamp_ntz": JsonFieldFormat(
        "STRING", r"[+-]?\d{4,6}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|\+00:00)?"
    ),
}


def parse_json_events(
    lines: DataFrame, schema: str = SCHEMAS["friend_events"]
) -> ValidationResult:
    """Parse the ``line`` column into the columns of ``schema``, plus an ``extra`` column.

    Missing fields are null, integers may be quoted, and timestamps are ISO 8601 strings in UTC. ``extra`` holds
    all other fields as a compact JSON object with sorted keys, or null if there are none. Rejected lines keep
    their text, with the reason ``not_json``, ``not_an_object`` or ``bad_<column>`` for the first invalid column.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if unsupported_types := set(column_types.values()) - JSON_FIELD_FORMATS.keys():
        raise ValueError(
            f"columns must be one of {sorted(JSON_FIELD_FORMATS)}, got {sorted(unsupported_types)}"
        )

    # The parser stops after the first value. Wrap the line in an array with a trailing sentinel to force a full parse.
    parsed_df = with_non_inlined_column(
        lines, "_marked", "try_parse_json(concat('[', line, ',', hash(line), ']'))"
    )
    is_fully_parsed = "try_variant_get(_marked, '$[1]', 'int') = hash(line)"
    fields_expr = "try_variant_get(_marked, '$[0]', 'map<string, variant>')"
    parsed_df = with_non_inlined_column(
        parsed_df, "_fields", f"IF({is_fully_parsed}, {fields_expr}, NULL)"
    )
    cast_exprs = ", ".join(
        f"{_cast_field_sql(name, data_type)} AS {name}"
        for name, data_type in column_types.items()
    )
    parsed_df = with_non_inlined_column(parsed_df, "_event", f"struct({cast_exprs})")

    invalid_field_cases = (
        f"WHEN _event.{name} IS NULL AND to_json(_fields['{name}']) != 'null' THEN 'bad_{name}'"
        for name in column_types
    )
    reason_expr = f"""CASE WHEN ({is_fully_parsed}) IS NOT TRUE THEN 'not_json' WHEN _fields IS NULL THEN 'not_an_object'
                      {" ".join(invalid_field_cases)} END AS reason"""
    extra_fields_expr = f"map_filter(_fields, (name, value) -> name NOT IN ({', '.join(map(repr, column_types))}))"
    flagged_df = parsed_df.selectExpr("*", reason_expr)
    return ValidationResult(
        good=flagged_df.filter("reason IS NULL").selectExpr(
            "_event.*", f"nullif(to_json({extra_fields_expr}), '{{}}') AS extra"
        ),
        bad=flagged_df.filter("reason IS NOT NULL").select(*lines.columns, "reason"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deterministically keep one row per ``event_id``. Rows with a null ID are deduplicated on all columns."""
    row_struct = f"struct({', '.join(events.columns)})"
    keyed_df = events.selectExpr(
        "*", f"IF(event_id IS NULL, {row_struct}, NULL) AS _unnamed"
    )
    return top_n(
        keyed_df, ["event_id", "_unnamed"], ", ".join(events.columns), 1
    ).select(*events.columns)


def _cast_field_sql(name: str, data_type: str) -> str:
    """Return SQL that casts a field to ``data_type``, yielding null if the field is missing, null or invalid."""
    value_expr, (type_pattern, text_pattern) = (
        f"_fields['{name}']",
        JSON_FIELD_FORMATS[data_type],
    )
    is_valid = rf"schema_of_variant({value_expr}) RLIKE r'^({type_pattern})\z' AND string({value_expr}) RLIKE r'^({text_pattern})\z'"
    return f"IF({is_valid}, try_cast(string({value_expr}) AS {data_type}), NULL)"
