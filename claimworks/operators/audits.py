"""Cross-table business rule checks. An empty result means no violations.

Child tables are aggregated to one row per claim before being joined to the claim headers. This
prevents join fan-out from inflating amounts, and avoids skew from claims with many child rows.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import MONEY, coalesce_zero, total
from claimworks.functions.status import is_adjudicated, is_paid, is_rejected
from claimworks.operators.children import group_by_claim
from claimworks.operators.lookups import current_rules
from claimworks.operators.posting import has_acknowledgment, get_latest_payments
from claimworks.operators.rows import finding_rule, evaluate_rules
from claimworks.operators.skew import skew_join, with_group_min_key
from claimworks.schema import ACKNOWLEDGMENTS, CLAIM_LINES, PAYMENTS

CENT = Decimal("0.01")

# Default bounds on the allowed/billed and patient/allowed ratios for payer types without a rule.
DEFAULT_CONTRACT_RANGE = {
    "allowed_lo": Decimal("0.40"),
    "allowed_hi": Decimal("0.60"),
    "patient_lo": Decimal("0.10"),
    "patient_hi": Decimal("0.20"),
}

# Amounts reconciled against the remittance: (rule name, header column, remittance column).
_REMITTED_AMOUNTS = (
    ("remit_billed", "total_billed_amount", "billed_amount"),
    ("remit_allowed", "total_allowed_amount", "allowed_amount"),
    ("remit_paid", "total_paid_amount", "paid_amount"),
    ("remit_adjustment", "total_adjustment_amount", "adjustment_amount"),
    ("remit_patient", "patient_responsibility", "patient_responsibility"),
)


def reconcile_amounts(
    claims: DataFrame,
    claim_lines: DataFrame,
    payments: DataFrame,
    tolerance_per_line: Decimal = CENT,
    relative_tolerance: Decimal = Decimal("0.000001"),
    has_copies: bool = True,
) -> DataFrame:
    """Find header amounts that do not match the line totals, each other or the latest remittance.

    Line amounts are rounded individually from six-decimal shares, so their sums are compared with a
    tolerance; the other rules require an exact match. A rejected claim is expected to bill 0 even
    though its lines keep their charges. An amount that is null on only one side is also reported.
    Set `has_copies` to False for fact tables that are already deduplicated.
    """
    line_totals = group_by_claim(
        claim_lines, replace(CLAIM_LINES, redelivered=has_copies)
    ).agg(
        F.count("*").alias("line_count"),
        total("charge_amount").alias("lines_billed"),
        total("allowed_amount").alias("lines_allowed"),
        total("paid_amount").alias("lines_paid"),
    )
    rename_map = {
        remittance_col: rule_name for rule_name, _, remittance_col in _REMITTED_AMOUNTS
    }
    remittances = get_latest_payments(
        payments.withColumnsRenamed(rename_map), *rename_map.values()
    )

    billed = F.col("total_billed_amount")
    rounding_tolerance = (
        F.coalesce("line_count", F.lit(0)) * tolerance_per_line
        + F.abs(coalesce_zero(billed)) * relative_tolerance
    )
    lines_billed = F.when(is_rejected(), 0).otherwise(F.col("lines_billed"))
    component_total = (
        F.col("total_paid_amount")
        + F.col("patient_responsibility")
        + F.col("total_adjustment_amount")
    )
    claim_amounts = (
        claims.join(line_totals, "claim_key", "left")
        .join(remittances, "claim_key", "left")
        .withColumns({"lines_billed": lines_billed, "balance": component_total})
    )

    def build_mismatch_rule(
        rule_name: str,
        header_col: str,
        tolerance: Column | None = None,
        applies: Column | bool = True,
    ):
        expected = F.col(rule_name)
        actual = F.col(header_col)
        is_mismatch = ~actual.eqNullSafe(expected)
        if tolerance is not None:
            is_mismatch &= F.coalesce(F.abs(actual - expected) > tolerance, F.lit(True))
        return finding_rule(
            is_mismatch & applies,
            rule_name=F.lit(rule_name),
            expected=expected.cast(MONEY),
            actual=actual.cast(MONEY),
        )

    has_remittance = F.col("payment_key").isNotNull()
    rules = [
        build_mismatch_rule("lines_billed", "total_billed_amount", rounding_tolerance),
        build_mismatch_rule(
            "lines_allowed", "total_allowed_amount", rounding_tolerance
        ),
        build_mismatch_rule("lines_paid", "total_paid_amount", rounding_tolerance),
        build_mismatch_rule("balance", "total_billed_amount"),
        *(
            build_mismatch_rule(name, column, applies=has_remittance)
            for name, column, _ in _REMITTED_AMOUNTS
        ),
    ]
    difference = (F.col("actual") - F.col("expected")).cast(MONEY)
    return evaluate_rules(claim_amounts, ["claim_key"], rules).withColumn(
        "difference", difference
    )


def audit_lifecycle(
    claims: DataFrame,
    acknowledgments: DataFrame,
    payments: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    has_copies: bool = True,
) -> DataFrame:
    """Find claims whose response counts or date order violate the billing lifecycle.

    A claim should have one 999, one 277CA unless the 999 rejected it, and one remittance if it was
    adjudicated. Service precedes submission, and submission precedes every response. `observed` is
    the actual count, or the number of days by which two dates are out of order.
    """
    ack_summary = group_by_claim(
        acknowledgments, replace(ACKNOWLEDGMENTS, redelivered=has_copies)
    ).agg(
        F.count_if(F.col("transaction_type") == terms.SYNTAX_ACK).alias("ack999_count"),
        F.count_if(F.col("transaction_type") == terms.CONTENT_ACK).alias(
            "ack277_count"
        ),
        has_acknowledgment(terms.SYNTAX_ACK, terms.REJECTED).alias("bad_syntax"),
        F.min("acknowledgment_date").alias("first_acknowledged"),
    )
    remittance_summary = group_by_claim(
        payments, replace(PAYMENTS, redelivered=has_copies)
    ).agg(
        F.count("*").alias("remittance_count"),
        F.min("payment_date").alias("first_paid"),
    )
    claim_history = (
        claims.select(
            "claim_key",
            "claim_status",
            calendar.day_of("service_date_key").alias("served"),
            calendar.day_of("submission_date_key").alias("submitted"),
        )
        .join(ack_summary, "claim_key", "left")
        .join(remittance_summary, "claim_key", "left")
    )

    def build_count_rule(rule_name: str, expected: Column | int):
        actual = F.coalesce(rule_name, F.lit(0))
        return finding_rule(
            actual != expected, rule_name=F.lit(rule_name), observed=actual
        )

    def build_date_order_rule(rule_name: str, start_date: Column, end_date: Column):
        gap_days = F.datediff(start_date, end_date).cast("bigint")
        return finding_rule(gap_days > 0, rule_name=F.lit(rule_name), observed=gap_days)

    first_response_date = F.least("first_acknowledged", "first_paid")
    rules = [
        build_count_rule("ack999_count", 1),
        build_count_rule("ack277_count", F.when(F.col("bad_syntax"), 0).otherwise(1)),
        build_count_rule("remittance_count", F.when(is_adjudicated(), 1).otherwise(0)),
        build_date_order_rule(
            "submitted_before_service", F.col("served"), F.col("submitted")
        ),
        build_date_order_rule(
            "answered_before_submission", F.col("submitted"), first_response_date
        ),
    ]
    return evaluate_rules(claim_history, ["claim_key"], rules)


def check_specialty_codes(
    claim_lines: DataFrame,
    claims: DataFrame,
    providers: DataFrame,
    medical_codes: DataFrame,
    billing_rules: DataFrame,
) -> DataFrame:
    """Find lines whose procedure or diagnosis category is not allowed for the provider's specialty.

    Rule items missing from `medical_codes` are ignored. A specialty with no valid items for a rule
    type is unrestricted for that type.
    """
    rule_keys = ["rule_name", "specialty"]
    code_values = medical_codes.selectExpr(
        "code_key",
        "stack(2, 'specialty_procedure', code, 'specialty_diagnosis', category)"
        " AS (rule_name, billed_value)",
    ).filter("billed_value IS NOT NULL")
    allowed_values = billing_rules.select(
        *alias_columns(
            rule_name="rule_type", specialty="applies_to", billed_value="item"
        )
    ).join(code_values, ["rule_name", "billed_value"], "left_semi")
    claim_providers = claims.select("claim_key", "provider_key")
    billed_values = (
        skew_join(claim_lines, claim_providers, "claim_key", CLAIM_LINES.key)
        .join(providers.select("provider_key", "specialty"), "provider_key")
        .selectExpr(
            "claim_line_key",
            "specialty",
            "stack(2, 'specialty_procedure', procedure_code_key,"
            " 'specialty_diagnosis', diagnosis_code_key) AS (rule_name, code_key)",
        )
        .join(code_values, ["rule_name", "code_key"])
    )
    return (
        billed_values.join(allowed_values, [*rule_keys, "billed_value"], "left_anti")
        .join(allowed_values, rule_keys, "left_semi")
        .select("claim_line_key", *rule_keys, "billed_value")
        .distinct()
    )


def check_contract_ratios(
    claims: DataFrame,
    payers: DataFrame,
    billing_rules: DataFrame,
    tolerance: Decimal = CENT,
) -> DataFrame:
    """Find paid claims whose allowed or patient amount is outside the payer type's contract range."""
    contract_ranges = current_rules(
        billing_rules, "contract_range", ["applies_to"], list(DEFAULT_CONTRACT_RANGE)
    ).withColumnRenamed("applies_to", "payer_type")
    claims_with_ranges = (
        claims.filter(is_paid())
        .join(payers.select("payer_key", "payer_type"), "payer_key", "left")
        .join(contract_ranges, "payer_type", "left")
    )

    def build_range_rule(prefix: str, amount_col: str, base_col: str):
        actual = F.col(amount_col)
        low, high = (
            F.col(base_col) * F.coalesce(bound, F.lit(DEFAULT_CONTRACT_RANGE[bound]))
            for bound in (f"{prefix}_lo", f"{prefix}_hi")
        )
        return finding_rule(
            (actual < low - tolerance) | (actual > high + tolerance),
            rule_name=F.lit(f"{prefix}_ratio"),
            actual=actual,
            low_amount=low,
            high_amount=high,
        )

    rules = [
        build_range_rule("allowed", "total_allowed_amount", "total_billed_amount"),
        build_range_rule("patient", "patient_responsibility", "total_allowed_amount"),
    ]
    return evaluate_rules(claims_with_ranges, ["claim_key"], rules)


def duplicate_claims(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Find duplicate claims with the same patient, provider, service date and set of procedures.

    Each duplicate references the first claim in its group, so a group of n yields n - 1 rows rather
    than all pairs. Rejected claims are excluded because resubmitting them is valid. The collected
    procedure set is bounded by the size of the code list, regardless of a claim's line count.
    """
    procedure_sets = (
        claim_lines.filter("procedure_code_key IS NOT NULL")
        .groupBy("claim_key")
        .agg(F.sort_array(F.collect_set("procedure_code_key")).alias("procedures"))
    )
    visits = claims.filter(~is_rejected()).join(procedure_sets, "claim_key")
    visit_keys = ["patient_key", "provider_key", "service_date_key", "procedures"]
    return (
        with_group_min_key(
            visits, visit_keys, "claim_key", leader="first_claim_key", size="group_size"
        )
        .filter("group_size > 1 AND claim_key != first_claim_key")
        .select("claim_key", "first_claim_key", "group_size", "total_paid_amount")
    )
