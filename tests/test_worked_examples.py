"""Query edge-case tests using small synthetic inputs and hand-calculated expected results."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from claimworks import schema
from claimworks.queries.catalog import named_queries
from tests.helpers import INPUT_TABLES, make_arrow_table, assert_same_rows, values

PAYER = ("payer_key", (1,))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on `("column names", row, ...)` tables. Omitted keys auto-increment from 1."""

    def run_query(name, where="true", **table_data):
        for table in map(schema.TABLES.get, INPUT_TABLES):
            header, *rows = table_data.get(table.name, ("",))
            row_dicts = (dict(zip(header.split(), row)) for row in rows)
            records = [
                {table.key: key} | row for key, row in enumerate(row_dicts, start=1)
            ]
            pq.write_table(
                make_arrow_table(table.ddl, records), tmp_path / f"{table.name}.parquet"
            )
        return values(named_queries()[name](spark, str(tmp_path)).filter(where))

    return run_query


def make_patient_record(exported_at, member_id, payer_key):
    return (
        "patients",
        exported_at,
        f"1,P1,Ann,Example,1980-05-05,F,,,,,,{member_id},{payer_key}",
    )


def test_claim_value_totals(run):
    claims = (
        "total_billed_amount total_paid_amount",
        (100, 50),
        (100, None),
        (None, -10),
    )
    assert run("claim_value_totals", claims=claims) == [
        ("200.00", None, "40.00", None, 0.2)
    ]


def test_lifecycle_funnel(run):
    accepted = [
        (key, ack_type, "Accepted")
        for key in range(1, 6)
        for ack_type in ("999", "277CA")
    ]
    assert run(
        "lifecycle_funnel",
        claims=("", *[()] * 8),
        acknowledgments=(
            "claim_key transaction_type status",
            *accepted,
            (5, "999", "Rejected"),
        ),
        payments=("claim_key paid_amount", (1, 5), (2, 5), (2, -5), (5, 9)),
    ) == [
        (1, "submitted", 8, None),
        (2, "999 accepted", 4, 50.0),
        (3, "277CA accepted", 4, 100.0),
        (4, "adjudicated", 2, 50.0),
        (5, "paid", 1, 50.0),
    ]


def test_payer_scorecard(run):
    assert run(
        "payer_scorecard",
        payers=(
            "payer_name denial_rate avg_days_to_payment",
            ("A", "0.25", 20),
            ("B",),
        ),
        claims=(
            "payer_key claim_status",
            (1, "Denied"),
            (1, "Paid"),
            (1, "Pending"),
            (1, "DENIED"),
        ),
        payments=(
            "payment_key claim_key days_to_payment",
            (1, 1, 10),
            (1, 1, 10),
            (2, 3, 40),
        ),
    ) == [(1, "A", 2, 0.5, "0.2500", 0.25, 25.0, 20, 5.0), (2, "B", 0, *[None] * 6)]


def test_reason_mix(run):
    acks = [(1, "999", "Rejected", reason) for reason in ("A", "A", "A", None)]
    assert run(
        "reason_mix",
        payers=("payer_type", ("T",)),
        claims=PAYER,
        acknowledgments=(
            "claim_key transaction_type status rejection_reason_code",
            *acks,
        ),
        payments=("claim_key denial_category", (1, ""), (1, None), (9, "X")),
    ) == [
        ("T", "999", None, 1, 25.0),
        ("T", "999", "A", 3, 75.0),
        ("T", "denial", "", 1, 100.0),
    ]


def test_patient_mix(run):
    birth_dates = [
        (date(2026, 1, 1) - timedelta(age),)
        for age in (-1, 6_569, 6_570, 23_724, 23_725)
    ]
    actual = run(
        "patient_mix",
        "attribute = 'age_band'",
        patients=("date_of_birth", *birth_dates),
    )
    expected = [
        (None, 1, 20.0),
        ("18-64", 2, 40.0),
        ("65+", 1, 20.0),
        ("under 18", 1, 20.0),
    ]
    assert [row[1:] for row in actual] == expected


def test_service_line_mix(run):
    lines = [(1, 1, 3, 10, ""), (1, 1, -1, None, None), (None, 9)]
    assert run(
        "service_line_mix",
        providers=("specialty", ("Skin",)),
        medical_codes=("category", ("Visit",)),
        claims=("provider_key", (1,)),
        claim_lines=(
            "claim_key procedure_code_key units charge_amount modifier1",
            *lines,
        ),
    ) == [
        (None, None, 1, 0, None, None, 0, 0),
        ("Skin", "Visit", 2, 1, 2, "10.00", 0.5, 0),
    ]


def test_check_extract_records(run):
    csv_lines = ["patient_key,x", "1,2", "1,NaN,Ann,Example,1987-02-30,😀,,,ABC,,,,"]
    records = ("extract_name csv_text", *(("patients", line) for line in csv_lines))
    assert run("check_extract_records", extract_records=records) == [
        (2, "csv_text", "patients", "field_count", None),
        (3, "date_of_birth", "patients", "unreadable", "1987-02-30"),
        (3, "patient_id", "patients", "required", None),
        (3, "state", "patients", "too_long", "ABC"),
    ]


def test_duplicate_claims(run):
    claims = [
        (1, 1, 20240101, status, 7) for status in ("999 Rejected", "Paid", None, "Paid")
    ]
    assert run(
        "duplicate_claims",
        claims=(
            "patient_key provider_key service_date_key claim_status total_paid_amount",
            *claims,
        ),
        claim_lines=(
            "claim_key procedure_code_key",
            (1, 5),
            (2, 5),
            (3, 5),
            (3, 5),
            (4, 5),
            (4, 6),
        ),
    ) == [(3, 2, 2, "7.00")]


def test_check_eligibility(run):
    records = make_patient_record("2024-03-01 23:59:59", "", 2), make_patient_record(
        "2024-03-03", "", ""
    )
    claims = [(1, 20240229, 1), (1, 20240301, 1), (1, 20240302, 2), (1, 20240303, 2)]
    assert run(
        "check_eligibility",
        claims=("patient_key service_date_key payer_key", *claims),
        extract_records=("extract_name exported_at csv_text", *records),
    ) == [(2, "other_payer", 1, 2, 1), (4, "no_coverage", 2, None, 2)]


def test_open_claims_aging(run):
    submissions = [
        (1, day, 10) for day in (20251201, 20251130, 20250902, 20250901, 20250901)
    ]
    assert run(
        "open_claims_aging",
        payers=PAYER,
        claims=("payer_key submission_date_key total_billed_amount", *submissions),
        payments=(
            "claim_key payment_date",
            (1, None),
            (2, "2026-01-01"),
            (5, "2025-12-31"),
        ),
    ) == [
        (1, "0-30 days", 1, "10.00", 30),
        (1, "120+ days", 1, "10.00", 121),
        (1, "31-60 days", 1, "10.00", 31),
        (1, "91-120 days", 1, "10.00", 120),
    ]


def test_daily_receivables(run):
    assert run(
        "daily_receivables",
        "balance_date IN ('2024-01-01', '2024-01-02', '2024-03-30', '2024-03-31')",
        payers=PAYER,
        claims=(
            "payer_key submission_date_key total_billed_amount",
            *[(1, 20240101, 10)] * 2,
        ),
        payments=("claim_key payment_date", (1, "2024-01-02")),
    ) == [
        (1, "2024-01-01", 2, "20.00", 90.0),
        (1, "2024-01-02", 1, "10.00", 45.0),
        (1, "2024-03-30", 1, "10.00", 45.0),
        (1, "2024-03-31", 1, "10.00", None),
    ]


def test_payment_lag_triangle(run):
    payments = [
        (1, day, 25) for day in ("2025-09-30", "2025-10-01", "2025-12-31", "2026-01-01")
    ]
    assert run(
        "payment_lag_triangle",
        claims=("service_date_key total_billed_amount", (20251031, 100)),
        payments=("claim_key payment_date paid_amount", *payments),
    ) == [
        ("2025-10-01", 0, "25.00", "25.00", 0.25),
        ("2025-10-01", 1, "0.00", "25.00", 0.25),
        ("2025-10-01", 2, "25.00", "50.00", 0.5),
    ]


def test_payment_survival_curve(run):
    assert run(
        "payment_survival_curve",
        payers=PAYER,
        claims=("payer_key submission_date_key", *[(1, 20251201)] * 3, (1, 20251226)),
        payments=(
            "claim_key payment_date",
            (1, "2025-12-06"),
            (2, "2025-12-07"),
            (3, "2025-11-30"),
        ),
    ) == [(1, 5, 4, 1, 0.75), (1, 6, 2, 1, pytest.approx(0.375))]


def test_remittance_deposits(run):
    rows = [
        ("01", 1, 50, "EFT"),
        ("01", 9, -20, None),
        ("1", 1, None, "EFT"),
        ("1", 1, 5, "CHK"),
    ]
    payments = (
        "check_eft_number claim_key paid_amount payment_method",
        *rows,
        (None, 1, 7),
    )
    assert run("remittance_deposits", claims=PAYER, payments=payments) == [
        ("01", 2, None, "30.00", "-20.00", "-20.00", False),
        ("1", 2, None, "5.00", "0.00", "0.00", True),
    ]


def test_denial_trend_by_payer(run):
    statuses = {
        20240115: "Denied",
        20240315: "Paid",
        20240415: "Paid",
        20250115: "Paid",
    }
    claims = (
        "payer_key service_date_key claim_status",
        *((1, *entry) for entry in statuses.items()),
    )
    assert run("denial_trend_by_payer", payers=PAYER, claims=claims) == [
        (1, "2024-01-01", 1, 1, 1.0, 1.0, None),
        (1, "2024-03-01", 1, 0, 0.0, 0.5, None),
        (1, "2024-04-01", 1, 0, 0.0, 0.0, None),
        (1, "2025-01-01", 1, 0, 0.0, 0.0, 1.0),
    ]


def test_denial_recovery(run):
    denials = [(key, "2024-01-02", 0, "Coding") for key in (1, 2, 3)]
    non_denials = [
        (1, "2024-01-12", 40),
        (2, "2024-01-05", 9),
        (2, "2024-01-06", -9),
        (3, "2024-01-01"),
    ]
    payments = (
        "claim_key payment_date paid_amount denial_category",
        *denials,
        *non_denials,
    )
    assert run("denial_recovery", payments=payments) == [
        ("Coding", 2, 1, "40.00", 0.5, 10.0)
    ]


def test_top_denied_procedures(run):
    lines = [(1, code, 10) for code in range(1, 12)] + [
        (1, 11, 1),
        (2, 11, 99),
        (2, 12, 99),
    ]
    assert run(
        "top_denied_procedures",
        payers=PAYER,
        medical_codes=("code", *((f"P{code}",) for code in range(1, 13))),
        claims=("payer_key claim_status", (1, "Denied"), (1, "Paid")),
        claim_lines=("claim_key procedure_code_key charge_amount", *lines),
    ) == [
        (1, 1, "P11", 3, 2, "11.00"),
        *((1, n + 1, f"P{n}", 1, 1, "10.00") for n in range(1, 10)),
    ]


def test_underpaid_lines(run):
    six_peers = [(1, 1, 1, amount) for amount in ("69.99", 70, 100, 200, 200, 200)]
    four_peers = [(1, 1, 2, amount) for amount in (1, 100, 100, 100)]
    assert run(
        "underpaid_lines",
        claims=("payer_key claim_status", (1, "Paid")),
        claim_lines=(
            "claim_key procedure_code_key units allowed_amount",
            *six_peers,
            *four_peers,
        ),
    ) == [(1, 1, 1, 1, "69.99", "100.00", 6, "30.01")]


def test_payer_fee_schedule(run):
    lines = [(1, 7, 2, amount) for amount in (10, 20, 30, 40, 50, 60)] + [(2, 7, 2, 99)]
    (row,) = run(
        "payer_fee_schedule",
        claims=("payer_key claim_status", (1, "Paid"), (1, "Denied")),
        claim_lines=("claim_key procedure_code_key units allowed_amount", *lines),
    )
    assert row[:3] == (1, 7, 2) and set(row[3:]) == {6, "10.00", "30.00", "60.00"}


def test_acknowledgment_turnaround(run):
    # The claim is submitted on the Wednesday before the Fourth of July.
    acks = [(1, "999", f"2024-07-0{day}") for day in (2, 4, 6, 7, 8)]
    assert run(
        "acknowledgment_turnaround",
        payers=PAYER,
        claims=("payer_key submission_date_key", (1, 20240703)),
        acknowledgments=("claim_key transaction_type acknowledgment_date", *acks),
    ) == [(1, "999", 4, 1.0, 2, 2)]


def test_provider_productivity(run):
    assert run(
        "provider_productivity",
        providers=("", (), (), ()),
        medical_codes=("rvu", ("1.5",)),
        claims=(
            "provider_key service_date_key",
            *((key, 20240229) for key in (1, 2, 3)),
        ),
        claim_lines=(
            "claim_key procedure_code_key units",
            (1, 1, 1),
            (2, 1, None),
            (3, 9, 5),
        ),
    ) == [
        (1, "2024-02-01", None, 1, 0, "1.500", 1),
        (2, "2024-02-01", None, 1, 0, "1.500", 1),
        (3, "2024-02-01", None, 1, 0, "0.000", 3),
    ]


def test_care_episodes(run):
    # The gaps between visits are 30 and 31 days.
    visits = [(1, 20240101, 1, 10), (1, 20240131, 2, None), (1, 20240302, None, 5)]
    claims = ("patient_key service_date_key provider_key total_billed_amount", *visits)
    assert run("care_episodes", claims=claims) == [
        (1, 1, "2024-01-01", "2024-01-31", 2, 2, "10.00", "0.00"),
        (1, 2, "2024-03-02", "2024-03-02", 1, 0, "5.00", "0.00"),
    ]


def test_approx_frequent_code_pairs(run):
    lines = [(1, 1)] * 2_996 + [(1, 2)] * 3 + [(2, 2), (2, None)]
    claim_lines = ("procedure_code_key diagnosis_code_key", *lines)
    actual = run("approx_frequent_code_pairs", claim_lines=claim_lines)
    assert actual == [(1, 1, 2_996, 3_000), (1, 2, 3, 3_000)]


def test_patient_coverage_history(run):
    versions = [(5, "M", ""), (1, "X", 9), (1, "M", 1), (3, "M", 1), (7, "M", "NaN")]
    records = [
        make_patient_record(f"2024-01-0{day}", *coverage) for day, *coverage in versions
    ]
    extract_records = ("extract_name exported_at csv_text", *records)
    assert run("patient_coverage_history", extract_records=extract_records) == [
        (1, 1, 1, "M", "2024-01-01 00:00:00", "2024-01-05 00:00:00"),
        (1, 2, None, "M", "2024-01-05 00:00:00", None),
    ]


def test_revenue_waterfall(run):
    header = """payer_key claim_status total_billed_amount total_allowed_amount total_paid_amount
        patient_responsibility"""
    claims = (
        header,
        (1, "Partial Pay", 100, 60, 35, 10),
        (1, "Denied", 20, 9),
        (1, None, 7),
    )
    expected_amounts = ("127.00", "7.00", "20.00", "40.00", "15.00", "10.00", "35.00")
    assert run("revenue_waterfall", payers=PAYER, claims=claims) == [
        (1, *expected_amounts)
    ]


def test_clean_claim_rate(run):
    payments = [(1, 1), (2, 2, "Coding"), (3, 3), (4, 3), (5, 4), (5, 4)]
    assert run(
        "clean_claim_rate",
        payers=PAYER,
        claims=("payer_key", *[(1,)] * 5),
        acknowledgments=("claim_key status", (1, "Rejected"), (5, "Accepted")),
        payments=("payment_key claim_key denial_category", *payments),
    ) == [(1, 4, 1, 1, 1, 1, 0.25)]


def test_submission_lag_by_location(run):
    header = "location_key service_date_key submission_date_key claim_status total_billed_amount"
    submissions = {20240109: "Paid", 20240110: "Denied", 20240101: "Denied"}
    claims = (header, *((1, 20240102, *entry, 10) for entry in submissions.items()))
    actual = run(
        "submission_lag_by_location", locations=("location_name", ("A",)), claims=claims
    )
    assert actual == [(1, "A", 2, 7.5, 1, "10.00", 0.0, 1.0)]


def test_resubmission_chains(run):
    # Claims 1 to 20 form a chain that forks at its end, 22 to 24 reach a cycle, and 25 is isolated.
    chain_edges = [
        (5, 25),
        *((key + 1, key) for key in range(1, 20)),
        (21, 19),
        (5, 5),
        (5, 99),
    ]
    cycle_edges = [(22, 23), (23, 22), (24, 23)]
    claims = [("Denied", 20240100 + key, key) for key in range(1, 26)] + [("Paid",)]
    payments = [(3, 0, "2024-01-05"), (20, 30, "2024-02-01"), (21, -5, "2024-01-30")]
    assert run(
        "resubmission_chains",
        claim_replacements=("claim_key replaced_claim_key", *chain_edges, *cycle_edges),
        claims=("claim_status submission_date_key total_billed_amount", *claims),
        payments=("claim_key paid_amount payment_date", *payments),
    ) == [
        (1, 21, 21, 21, "Denied", "21.00", "25.00", 20, 31),
        (25, 25, 1, 1, "Denied", "25.00", "0.00", 0, None),
    ]


def test_revenue_change_drivers(run):
    claims = [(1, "Paid", 20241231), (1, "Paid", 20250101), (2, "Paid", 20250101)]
    lines = [(1, 1, 1, 10), (2, 1, 1, 20), (2, 1, 2, 30), (2, 1, 1, 0), (3, 1, 1, 5)]
    actual = run(
        "revenue_change_drivers",
        claims=("payer_key claim_status service_date_key", *claims),
        claim_lines=("claim_key procedure_code_key units allowed_amount", *lines),
    )
    assert_same_rows(
        actual, [(1, "10.00", "50.00", 2, 2, 1.25), (2, "0.00", "5.00", *[None] * 3)]
    )
