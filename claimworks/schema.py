"""Table definitions: column types and warehouse constraints.

Parquet does not enforce constraints, so they are declared as metadata. Reader schemas, data quality
checks and the warehouse load are all derived from these definitions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby

from claimworks import terms


@dataclass(frozen=True)
class Field:
    """A column definition.

    `references` names the parent table of a foreign key. An `audit` column records when the row
    was stored or received and is excluded from extracts. `aliases` are the column's names in other
    tools.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    choices: tuple[str, ...] = ()
    references: str | None = None
    default: str | int | bool | None = None
    audit: bool = False
    aliases: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key.

    `natural_key` is an additional column with a unique constraint in the warehouse. A `redelivered`
    table has at-least-once delivery, and rows with the same key are duplicates.
    """

    name: str
    namespace: str
    fields: tuple[Field, ...]
    natural_key: str | None = None
    redelivered: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def extract_fields(self) -> tuple[Field, ...]:
        """The fields included in a CSV extract of this table, in order."""
        return tuple(field for field in self.fields if not field.audit)

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.references)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise ValueError(f"table {self.name} has no column {name}")

    def without(self, *names: str) -> Table:
        """Return a copy of this definition without the given columns."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in names)
        )


def _key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _foreign_key(name: str, parent_table: str, required: bool = True) -> Field:
    return Field(name, "bigint", required=required, references=parent_table)


def _date_key(name: str) -> Field:
    return Field(name, "int", required=True, references="calendar")


def _text(name: str, max_length: int | None = None, **field_options) -> Field:
    return Field(name, "string", max_length=max_length, **field_options)


_CLAIM_MONEY = "decimal(12,2)"
_LINE_MONEY = "decimal(10,2)"
_RATE = "decimal(5,4)"
_RATIO = "decimal(7,6)"
_BYTE_RANGE = (0, 255)

CALENDAR = Table(
    "calendar",
    "dim",
    (
        Field("date_key", "int", required=True),
        Field("full_date", "date", required=True),
        Field("year", "smallint", required=True),
        Field("quarter", "smallint", required=True),
        Field("month", "smallint", required=True),
        _text("month_name", 20, required=True),
        Field("day", "smallint", required=True),
        _text("day_name", 20, required=True),
        Field("week_of_year", "smallint", required=True),
        Field("is_weekend", "boolean", required=True, default=False),
        Field("is_holiday", "boolean", required=True, default=False),
    ),
)

LOCATIONS = Table(
    "locations",
    "dim",
    (
        _key("location_key"),
        _text("location_name", 100, required=True),
        _text("address_line1", 200),
        _text("city", 100),
        _text("state", 2),
        _text("zip_code", 10),
        _text("phone", 20),
        _text("tax_id", 20),
        _text("group_npi", 10),
    ),
)

PAYERS = Table(
    "payers",
    "dim",
    (
        _key("payer_key"),
        _text("payer_id", 20, required=True),
        _text("payer_name", 200, required=True),
        _text("payer_type", 50, required=True),
        _text("payer_category", 50, required=True),
        Field("avg_days_to_payment", "smallint"),
        Field("denial_rate", _RATE),
    ),
)

PROVIDERS = Table(
    "providers",
    "dim",
    (
        _key("provider_key"),
        _text("provider_npi", 10, required=True),
        _text("first_name", 100, required=True),
        _text("last_name", 100, required=True),
        _text("specialty", 100, required=True),
        _text(
            "provider_type", 10, required=True, choices=(terms.PHYSICIAN, "NP", "PA")
        ),
        _foreign_key("location_key", "locations"),
        _text("dea_number", 20),
        _text("tax_id", 20),
    ),
)

PATIENTS = Table(
    "patients",
    "dim",
    (
        _key("patient_key"),
        _text("patient_id", 20, required=True),
        _text("first_name", 100, required=True),
        _text("last_name", 100, required=True),
        Field("date_of_birth", "date", required=True),
        _text("gender", 1, required=True),
        _text("address_line1", 200),
        _text("city", 100),
        _text("state", 2),
        _text("zip_code", 10),
        _text("phone", 20),
        _text("insurance_member_id", 30),
        _foreign_key("primary_payer_key", "payers", required=False),
    ),
)

MEDICAL_CODES = Table(
    "medical_codes",
    "dim",
    (
        Field(
            "code_key",
            "bigint",
            required=True,
            aliases=("procedure_code_key", "diagnosis_code_key"),
        ),
        _text("code_system"),
        _text("code", 10, required=True, aliases=("cpt_code", "icd10_code")),
        _text("description", 500, required=True),
        _text("category", 100, required=True),
        Field("base_charge", _LINE_MONEY),
        Field("rvu", "decimal(8,3)"),
    ),
)

CLAIMS = Table(
    "claims",
    "fact",
    (
        _key("claim_key"),
        _text("claim_id", 30, required=True),
        _foreign_key("patient_key", "patients"),
        _foreign_key("provider_key", "providers"),
        _foreign_key("location_key", "locations"),
        _foreign_key("payer_key", "payers"),
        _date_key("service_date_key"),
        _date_key("submission_date_key"),
        _text("transaction_type", 10, required=True, default=terms.PROFESSIONAL_CLAIM),
        _text("claim_status", 50, required=True),
        _text("interchange_id", 30, aliases=("edi_interchange_id",)),
        _text("functional_group_id", 30),
        Field("total_billed_amount", _CLAIM_MONEY),
        Field("total_allowed_amount", _CLAIM_MONEY),
        Field("total_paid_amount", _CLAIM_MONEY),
        Field("total_adjustment_amount", _CLAIM_MONEY),
        Field("patient_responsibility", _CLAIM_MONEY),
        _text("claim_status_code", 10),
        _text("prior_auth_number", 30),
        _text("referral_number", 30),
        Field("created_at", "timestamp_ntz", audit=True),
    ),
    natural_key="claim_id",
)

CLAIM_LINES = Table(
    "claim_lines",
    "fact",
    (
        _key("claim_line_key"),
        _foreign_key("claim_key", "claims"),
        Field("line_number", "smallint", required=True, bounds=_BYTE_RANGE),
        _foreign_key("procedure_code_key", "medical_codes"),
        _foreign_key("diagnosis_code_key", "medical_codes"),
        _date_key("service_date_key"),
        Field("units", "smallint", required=True, bounds=_BYTE_RANGE, default=1),
        Field("charge_amount", _LINE_MONEY),
        Field("allowed_amount", _LINE_MONEY),
        Field("paid_amount", _LINE_MONEY),
        Field("adjustment_amount", _LINE_MONEY),
        _text("modifier1", 5),
        _text("modifier2", 5),
        _text("revenue_code", 10),
    ),
    redelivered=True,
)

ACKNOWLEDGMENTS = Table(
    "acknowledgments",
    "fact",
    (
        _key("acknowledgment_key"),
        _foreign_key("claim_key", "claims"),
        _text("transaction_type", 10, required=True, choices=terms.ACK_TYPES),
        _date_key("acknowledgment_date_key"),
        Field("acknowledgment_date", "date", required=True),
        _text("status", 20, required=True, choices=(terms.ACCEPTED, terms.REJECTED)),
        _text("rejection_reason_code", 20),
        _text("rejection_reason_description", 500),
        _text("interchange_control_number", 20),
        _text("functional_group_control_number", 20),
        _text("transaction_set_control_number", 20),
        Field("received_at", "timestamp_ntz", audit=True),
    ),
    redelivered=True,
)

PAYMENTS = Table(
    "payments",
    "fact",
    (
        _key("payment_key"),
        _foreign_key("claim_key", "claims"),
        _text("remittance_number", 30, required=True),
        _date_key("payment_date_key"),
        Field("payment_date", "date", required=True),
        Field("billed_amount", _CLAIM_MONEY),
        Field("allowed_amount", _CLAIM_MONEY),
        Field("paid_amount", _CLAIM_MONEY),
        Field("adjustment_amount", _CLAIM_MONEY),
        Field("patient_responsibility", _CLAIM_MONEY),
        _text("carc", 10),
        _text("rarc", 10),
        _text("denial_category", 100),
        Field("days_to_payment", "smallint"),
        _text("payment_method", 10, choices=("EFT", "CHK")),
        _text("check_eft_number", 30),
        Field("received_at", "timestamp_ntz", audit=True),
    ),
    redelivered=True,
)

BILLING_RULES = Table(
    "billing_rules",
    "raw",
    (
        _key("rule_key"),
        _text("rule_type", required=True),
        _text("applies_to", required=True),
        _text("item"),
        _text("description"),
        _text("carc"),
        _text("rarc"),
        Field("allowed_lo", _RATE),
        Field("allowed_hi", _RATE),
        Field("patient_lo", _RATE),
        Field("patient_hi", _RATE),
    ),
)

ENCOUNTERS = Table(
    "encounters",
    "raw",
    (
        _key("encounter_key"),
        _foreign_key("patient_key", "patients", required=False),
        _foreign_key("provider_key", "providers", required=False),
        Field("service_date", "date"),
        Field(
            "services",
            "array<struct<procedure_code: string, diagnosis_code: string, units: smallint, "
            f"charge_factor: {_RATIO}, modifier1: string, modifier2: string>>",
        ),
        _text("outcome"),
        Field("submission_lag", "smallint"),
        Field("ack999_lag", "smallint"),
        Field("ack277_lag", "smallint"),
        Field("days_to_payment", "smallint"),
        Field("allowed_ratio", _RATIO),
        Field("patient_ratio", _RATIO),
        Field("partial_ratio", _RATIO),
        _text("rejection_reason_code"),
        _text("ack999_control_number"),
        _text("ack277_control_number"),
        _text("denial_category"),
        _text("carc"),
        _text("rarc"),
        _text("payment_method"),
        _text("remittance_number"),
        _text("check_eft_number"),
        Field("received_at", "timestamp_ntz", required=True, audit=True),
    ),
    redelivered=True,
)

EXTRACT_RECORDS = Table(
    "extract_records",
    "raw",
    (
        _key("record_key"),
        _text("extract_name", required=True),
        Field("exported_at", "timestamp_ntz", required=True),
        _text("csv_text"),
    ),
)

CLAIM_REPLACEMENTS = Table(
    "claim_replacements",
    "raw",
    (
        _key("replacement_key"),
        _foreign_key("claim_key", "claims", required=False),
        _foreign_key("replaced_claim_key", "claims", required=False),
        Field("recorded_at", "timestamp_ntz"),
    ),
)

CLAIM_CHILDREN = (CLAIM_LINES, ACKNOWLEDGMENTS, PAYMENTS)
FACT_TABLES = (CLAIMS, *CLAIM_CHILDREN)

# Tables loaded into the warehouse, in dependency order (parents first).
WAREHOUSE_TABLES = (LOCATIONS, PAYERS, PROVIDERS, PATIENTS, MEDICAL_CODES, *FACT_TABLES)

RAW_TABLES = (BILLING_RULES, ENCOUNTERS, EXTRACT_RECORDS, CLAIM_REPLACEMENTS)

TABLES = {table.name: table for table in (CALENDAR, *WAREHOUSE_TABLES, *RAW_TABLES)}


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables into levels so that foreign keys reference only tables in earlier levels."""

    def get_level(table: Table) -> int:
        return max(
            (get_level(TABLES[fk.references]) + 1 for fk in table.foreign_keys),
            default=0,
        )

    return [
        list(group)
        for _, group in groupby(sorted(tables, key=get_level), key=get_level)
    ]
