"""Strict parsing of CSV admissions exports. Malformed lines are flagged and never raise.

Spark's CSV reader trims, unquotes and accepts several date and number formats, and cannot report
which field of a malformed line is invalid, so lines are split and validated with SQL expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from wardcast.operators.constraints import STAY_CONSTRAINTS
from wardcast.operators.skew import last_per_key
from wardcast.schema import (
    ADMISSIONS,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STAY_KEY,
    STRING,
)

# Required text format for each type. The subsequent cast validates the range.
_TYPE_PATTERNS = {
    LONG: "-?[0-9]+",
    INT: "-?[0-9]+",
    DOUBLE: "-?[0-9]+([.][0-9]+)?",
    DATE: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the admissions columns, setting ``reason`` and ``column_name`` if invalid.

    The reason is ``field_count``, or ``missing`` or ``bad_value`` for the first invalid column.
    """
    first_error_sql = f"""
        CASE WHEN size(fields) <> {len(ADMISSIONS)} THEN array('field_count', NULL)
        {" ".join(map(_validation_clauses, ADMISSIONS.names))} END AS fault
    """
    split_df = _with_computed_columns(lines, "split(line_text, ',') AS fields")
    raw_df = _with_computed_columns(
        split_df, *(_raw_field_sql(i, field) for i, field in enumerate(ADMISSIONS))
    )
    validated_df = _with_computed_columns(
        _with_computed_columns(raw_df, *map(_typed_field_sql, ADMISSIONS)),
        first_error_sql,
    )
    return validated_df.selectExpr(
        *lines.columns,
        *ADMISSIONS.names,
        "fault[0] AS reason",
        "fault[1] AS column_name",
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").drop(*ADMISSIONS.names)


def exported_stays(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines by stay key, keeping the last line for each stay."""
    valid_df = parsed_df.filter("reason IS NULL").select("line_id", *ADMISSIONS.names)
    return last_per_key(valid_df, STAY_KEY, ["line_id"]).drop("line_id")


def _raw_field_sql(position: int, field: StructField) -> str:
    """Build SQL to extract a field's raw text, treating empty strings and ``NULL`` as null."""
    raw = f"get(fields, {position})"
    text = f"rtrim({raw})" if field.dataType == STRING else raw
    return f"if({text} IN ('', 'NULL'), NULL, {text}) AS {field.name}_text"


def _typed_field_sql(field: StructField) -> str:
    """Build SQL to cast a field to its schema type, yielding null if it is malformed."""
    text = f"{field.name}_text"
    if field.dataType == STRING:
        is_well_formed = (
            f"char_length({text}) <= {STAY_CONSTRAINTS.max_lengths[field.name]}"
        )
    elif field.dataType == BOOLEAN:
        is_well_formed = f"{text} IN ('0', '1')"
    else:
        is_well_formed = rf"{text} RLIKE r'\A{_TYPE_PATTERNS[field.dataType]}\z'"
    cast_sql = f"try_cast({text} AS {field.dataType.simpleString()})"
    return f"if({is_well_formed}, {cast_sql}, NULL) AS {field.name}"


def _validation_clauses(name: str) -> str:
    invalid = f"WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN array('bad_value', '{name}')"
    missing = f"WHEN {name}_text IS NULL THEN array('missing', '{name}')"
    return f"{invalid} {missing}" if name in STAY_CONSTRAINTS.required else invalid


def _with_computed_columns(df: DataFrame, *expressions: str) -> DataFrame:
    """Add columns through a one-row generator so downstream filters do not recompute them."""
    return df.selectExpr("*", f"inline(array(struct({', '.join(expressions)})))")
