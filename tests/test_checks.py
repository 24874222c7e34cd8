"""Test that each check passes on a clean star schema and reports only the injected fault."""

import pytest

from claimworks.operators import audits
from tests.datasets import build_clean_star
from tests.helpers import values


def reconcile(t):
    return audits.reconcile_amounts(t["claims"], t["claim_lines"], t["payments"])


def lifecycle(t):
    return audits.audit_lifecycle(t["claims"], t["acknowledgments"], t["payments"])


def specialty(t):
    names = ("claim_lines", "claims", "providers", "medical_codes", "billing_rules")
    return audits.check_specialty_codes(*(t[name] for name in names))


def ratios(t):
    return audits.check_contract_ratios(t["claims"], t["payers"], t["billing_rules"])


@pytest.mark.parametrize("check", [reconcile, lifecycle, specialty, ratios])
def test_clean_star_schema_has_no_findings(spark, check):
    assert values(check(build_clean_star(spark))) == []


@pytest.mark.parametrize(
    ("check", "name", "fault", "expected"),
    [
        (reconcile, "claim_lines", {"charge_amount": "100.01"}, []),
        (
            reconcile,
            "claim_lines",
            {"charge_amount": "100.02"},
            [(1, "lines_billed", "100.02", "100.00", "-0.02")],
        ),
        (
            reconcile,
            "payments",
            {"paid_amount": None},
            [(1, "remit_paid", None, "42.00", None)],
        ),
        (
            lifecycle,
            "acknowledgments",
            {"status": "Rejected"},
            [(1, "ack277_count", 1)],
        ),
        (
            lifecycle,
            "claims",
            {"claim_status": "Pending"},
            [(1, "remittance_count", 1)],
        ),
        (
            lifecycle,
            "payments",
            {"payment_date": "2024-03-01"},
            [(1, "answered_before_submission", 3)],
        ),
        (
            specialty,
            "claim_lines",
            {"procedure_code_key": 2},
            [(1, "specialty_procedure", "Skin", "D1")],
        ),
        (specialty, "billing_rules", {"item": "not a listed code"}, []),
        (ratios, "claims", {"total_allowed_amount": "60.01"}, []),
        (
            ratios,
            "claims",
            {"total_allowed_amount": "60.02"},
            [(1, "allowed_ratio", "60.02", "40.000000", "60.000000")],
        ),
    ],
)
def test_injected_fault_produces_expected_findings(spark, check, name, fault, expected):
    assert values(check(build_clean_star(spark, **{name: fault}))) == expected
