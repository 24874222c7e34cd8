"""Test the follow-up worklists against hand-computed results."""

from claimworks.operators import follow_up
from tests.helpers import table, values


def test_rejection_is_abandoned_unless_visit_has_accepted_claim(spark):
    def make_claim(patient_key, status):
        visit = {
            "patient_key": patient_key,
            "provider_key": 1,
            "service_date_key": 20251221,
        }
        return visit | {"claim_status": status}

    claims = table(
        spark,
        "claims",
        make_claim(1, "999 Rejected"),
        make_claim(1, "Pending"),
        make_claim(2, "999 Rejected"),
        make_claim(2, "277CA Rejected"),
        make_claim(None, "999 Rejected"),
        make_claim(None, "Paid"),
    )
    line = {"claim_line_key": 1, "claim_key": 4, "charge_amount": 80}
    actual = follow_up.find_abandoned_rejections(
        claims, table(spark, "claim_lines", line, line)
    )
    assert values(actual.drop("payer_key")) == [
        (4, "277CA Rejected", 2, 10, "80.00"),
        (5, "999 Rejected", 1, 10, "0.00"),
    ]


def test_latest_attempt_is_selected_by_submission_date(spark):
    visit = {"patient_key": 1, "provider_key": 1, "service_date_key": 20251201}
    submissions = (
        {"submission_date_key": date_key} for date_key in (20251209, 20251202, 20259999)
    )
    rejected = visit | {"claim_status": "999 Rejected"}
    claims = table(
        spark, "claims", *(rejected | submission for submission in submissions)
    )
    actual = follow_up.find_abandoned_rejections(claims, table(spark, "claim_lines"))
    assert values(actual, "claim_key", "attempts") == [(1, 3)]


def test_credit_balances_include_second_payments_but_not_duplicate_rows_or_reversals(
    spark,
):
    claim = {"total_allowed_amount": 100, "patient_responsibility": 20}
    remittances = [
        (1, 1, 80),
        (2, 1, 80),
        (3, 2, 80),
        (3, 2, 80),
        (4, 3, 90),
        (5, 3, -90),
    ]
    columns = ("payment_key", "claim_key", "paid_amount")
    payments = table(
        spark, "payments", *(dict(zip(columns, row)) for row in remittances)
    )
    actual = follow_up.find_credit_balances(
        table(spark, "claims", claim, claim, claim), payments
    )
    assert values(actual, "claim_key", "net_paid", "overpaid_amount") == [
        (1, "160.00", "80.00")
    ]


def test_reports_batch_only_if_most_claims_were_rejected(spark):
    claims = table(
        spark, "claims", *({"interchange_id": batch} for batch in "AAAABBBBBB")
    )
    reasons = [
        (1, "022"),
        (2, "022"),
        (3, "001"),
        (3, "001"),
        (5, "1"),
        (6, "1"),
        (7, "1"),
    ]
    rejection = {"transaction_type": "999", "status": "Rejected"}
    acks = (
        rejection | {"claim_key": key, "rejection_reason_code": code}
        for key, code in reasons
    )
    actual = follow_up.find_rejected_batches(
        claims, table(spark, "acknowledgments", *acks)
    )
    assert values(actual) == [("A", 4, 3, "022", 0.75)]
