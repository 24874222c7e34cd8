"""Strict CSV parsing. Malformed values are rejected, never coerced.

Functions ending in `_sql` take and return SQL strings. They are applied to every column of
wide tables, where one `selectExpr` is far cheaper to build than thousands of Column calls.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, as_column

# Possessive quantifiers prevent backtracking, so matching is linear in the input length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f"({_QUOTED}|[^,]*+),"
_VALID_FIELD = f'(?:{_QUOTED}|[^,"]*+)'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"

_INTEGER = r"-?[0-9]+"
_FLOAT_NOISE = r"(?:(?:00000|99999)[0-9]*)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "boolean": r"(?:0|1|true|false)",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields.

    Quoted fields may contain commas, newlines and doubled quotes. Backslashes are literal and
    whitespace is preserved. Records without quotes take a fast path that skips regex extraction.
    """
    record = as_column(record)
    quoted_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD))
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def is_csv_record(text: Column) -> Column:
    """Check that each field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~text.contains('"') | text.rlike(_VALID_RECORD)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_if_missing_sql(expr: str) -> str:
    """Build SQL that converts missing-value markers (empty string or `NaN`) to null."""
    return f"IF({expr} IN ('', 'NaN'), NULL, {expr})"


def strict_cast_sql(expr: str, data_type: str, float_noise: bool = False) -> str:
    """Build SQL that casts `expr` to `data_type`, yielding null if malformed or out of range.

    A plain cast would trim spaces, accept exponents and round off extra decimal places. With
    `float_noise`, amounts with floating-point artifacts are also accepted, such as
    439.17000000000002 for 439.17.
    """
    if data_type == "string":
        return expr
    pattern = rf"\A{_get_type_pattern(data_type, float_noise)}\z"
    return (
        f"CASE WHEN {expr} RLIKE r'{pattern}' THEN try_cast({expr} AS {data_type}) END"
    )


def _get_type_pattern(data_type: str, float_noise: bool) -> str:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        noise_pattern = _FLOAT_NOISE if float_noise else ""
        return (
            rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}}{noise_pattern})?"
        )
    return _TYPE_PATTERNS[data_type]


def literal_sql(value: str | int | bool | None) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def normalize_name(name: str) -> str:
    """Lowercase a file or column name and keep only ASCII letters and digits."""
    return re.sub(r"[^a-z0-9]", "", name.lower())


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for matching person records. Empty results become null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
