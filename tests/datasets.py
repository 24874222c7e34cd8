"""A minimal valid star schema and edge-case copies of the sample tables. All data is synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimworks import schema
from tests.helpers import INPUT_TABLES, table

KEY_OFFSET = 5_000_000_000
FILES_PER_TABLE = 3

# Columns that are never nulled or corrupted, in addition to the primary keys.
_PROTECTED_COLUMNS = {
    "code",
    "code_system",
    "applies_to",
    "rule_type",
    "received_at",
    "exported_at",
    "extract_name",
}

# Skewed columns: a single hot value is assigned to about a third of the rows.
_HOT_KEY_COLUMNS = {
    "patients": ("date_of_birth", "first_name", "insurance_member_id"),
    "claims": (
        "patient_key",
        "payer_key",
        "provider_key",
        "service_date_key",
        "claim_id",
    ),
    "claim_lines": ("claim_key", "procedure_code_key"),
    "acknowledgments": ("claim_key",),
    "payments": ("claim_key", "check_eft_number", "payment_date"),
    "encounters": ("patient_key", "service_date"),
    "extract_records": ("exported_at",),
}

_ACKNOWLEDGMENT = {
    "claim_key": 1,
    "acknowledgment_date_key": 20240305,
    "acknowledgment_date": "2024-03-05",
    "status": "Accepted",
}
_PERSON = {"first_name": "Ann", "last_name": "Example"}
_CODE = {"description": "A code", "category": "General"}

# One paid claim and all of its related records.
CLEAN_ROWS = {
    "locations": [{"location_name": "Main", "tax_id": "00-1"}],
    "payers": [
        {
            "payer_id": "00192",
            "payer_name": "Fund",
            "payer_type": "Group",
            "payer_category": "Private",
        }
    ],
    "providers": [
        {
            **_PERSON,
            "provider_npi": "01",
            "specialty": "Skin",
            "provider_type": "MD",
            "location_key": 1,
        }
    ],
    "patients": [
        {
            **_PERSON,
            "patient_id": "P1",
            "date_of_birth": "1980-05-05",
            "gender": "U",
            "primary_payer_key": 1,
        }
    ],
    "medical_codes": [
        {**_CODE, "code_system": "procedure", "code": "P1", "base_charge": 100},
        {**_CODE, "code_system": "diagnosis", "code": "D1"},
    ],
    "billing_rules": [
        {"rule_type": "specialty_procedure", "applies_to": "Skin", "item": "P1"}
    ],
    "claims": [
        {
            "claim_id": "C1",
            "patient_key": 1,
            "provider_key": 1,
            "location_key": 1,
            "payer_key": 1,
            "service_date_key": 20240301,
            "submission_date_key": 20240304,
            "transaction_type": "837P",
            "claim_status": "Paid",
            "total_billed_amount": 100,
            "total_allowed_amount": 50,
            "total_paid_amount": 42,
            "patient_responsibility": 8,
            "total_adjustment_amount": 50,
        }
    ],
    "claim_lines": [
        {
            "claim_key": 1,
            "line_number": 1,
            "procedure_code_key": 1,
            "diagnosis_code_key": 2,
            "service_date_key": 20240301,
            "units": 1,
            "charge_amount": 100,
            "allowed_amount": 50,
            "paid_amount": 42,
        }
    ],
    "acknowledgments": [
        {**_ACKNOWLEDGMENT, "transaction_type": "999"},
        {**_ACKNOWLEDGMENT, "transaction_type": "277CA"},
    ],
    "payments": [
        {
            "claim_key": 1,
            "remittance_number": "R1",
            "payment_date_key": 20240403,
            "payment_date": "2024-04-03",
            "billed_amount": 100,
            "allowed_amount": 50,
            "paid_amount": 42,
            "patient_responsibility": 8,
            "adjustment_amount": 50,
        }
    ],
}


def build_clean_star(spark: SparkSession, **overrides: dict) -> dict[str, DataFrame]:
    """Return the clean tables by name, applying `overrides` to each named table's first row."""
    return {
        name: table(spark, name, first_row | overrides.get(name, {}), *other_rows)
        for name, (first_row, *other_rows) in CLEAN_ROWS.items()
    }


def write_empty_copy(source: Path, target: Path) -> str:
    for name in INPUT_TABLES:
        empty_table = pq.read_schema(source / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, target / f"{name}.parquet")
    return str(target)


def write_dirty_copy(source: Path, target: Path, seed: int = 7) -> str:
    """Write a shuffled multi-file copy with nulls, bad values, skew, duplicates and 64-bit keys."""
    rng = random.Random(seed)
    for name in INPUT_TABLES:
        table_spec = schema.TABLES[name]
        source_table = pq.read_table(source / f"{name}.parquet")
        rows_by_key = {row[table_spec.key]: row for row in source_table.to_pylist()}
        rows = [_with_large_keys(row) for row in rows_by_key.values()]
        hot_values = {
            column: rows[5][column] for column in _HOT_KEY_COLUMNS.get(name, ())
        }
        for row in rows:
            row.update(
                {c: value for c, value in hot_values.items() if rng.random() < 1 / 3}
            )
            if row.get("csv_text") and rng.random() < 1 / 3:
                row["csv_text"] = re.sub(r"^\d+", str(KEY_OFFSET + 6), row["csv_text"])
            for column, value in row.items():
                if (
                    column not in (table_spec.key, *_PROTECTED_COLUMNS)
                    and rng.random() < 0.03
                ):
                    row[column] = _corrupt_value(value, rng)
        if table_spec.redelivered:
            rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)

        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(
                rows[part::FILES_PER_TABLE], source_table.schema
            )
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    return str(target)


def _with_large_keys(row: dict) -> dict:
    for column, value in row.items():
        if (
            value is not None
            and column.endswith("_key")
            and not column.endswith("date_key")
        ):
            row[column] = value + KEY_OFFSET
    if row.get("csv_text"):
        key_regex = r"^\d+|\d+$" if row["extract_name"] == "patients" else r"^\d+"
        row["csv_text"] = re.sub(
            key_regex, lambda m: str(int(m[0]) + KEY_OFFSET), row["csv_text"]
        )
    return row


def _corrupt_value(value, rng: random.Random):
    choices = [None]
    if isinstance(value, str) and '"' not in value:
        choices += ["", "NaN", value.upper(), f"{value} ", f"{value},\r\n\\ é😀"]
    elif isinstance(value, int | Decimal):
        choices += [value * 0, -value]
    elif isinstance(value, date):
        choices += [value + timedelta(days=800), value - timedelta(days=800)]
    elif isinstance(value, list):
        choices += [[], [None, *value], value * 3]
    return rng.choice(choices)
