"""Test denial pattern detection against hand-computed results."""

import pytest

from claimworks.operators.denial_patterns import find_denial_patterns
from claimworks.queries import analyses, expected_sql
from tests.helpers import assert_matches_sql, table, values


def claims_of(spark, denial_counts: dict[tuple[int, int], int]):
    """Build 20 claims per (payer, provider) pair, plus one unadjudicated claim."""
    rows = (
        {
            "payer_key": payer,
            "provider_key": provider,
            "prior_auth_number": "A1",
            "claim_status": "Denied" if i < num_denied else "Paid",
        }
        for (payer, provider), num_denied in denial_counts.items()
        for i in range(20)
    )
    return table(spark, "claims", *rows, {"payer_key": 1, "claim_status": "DENIED"})


def test_reports_pair_when_neither_attribute_alone_has_elevated_denial_rate(spark):
    claims = claims_of(spark, {(1, 1): 5, (1, 2): 3, (2, 1): 3, (2, 2): 5})
    # A denial rate of 5/20 is exactly 1.25 times the 4/20 baseline.
    assert values(find_denial_patterns(claims, table(spark, "claim_lines"))) == [
        ("payer=1,provider=1", 2, 20, 5, 0.25, 0.2),
        ("payer=2,provider=2", 2, 20, 5, 0.25, 0.2),
    ]


def test_omits_pair_explained_by_single_attribute(spark):
    claims = claims_of(spark, {(1, 1): 10, (1, 2): 10, (2, 1): 0, (2, 2): 0})
    # The procedure is billed on many lines, but its support is only one claim.
    lines = table(
        spark, "claim_lines", *[{"claim_key": 1, "procedure_code_key": 7}] * 9
    )
    assert values(find_denial_patterns(claims, lines)) == [
        ("payer=1", 1, 40, 20, 0.5, 0.25)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_salting_hot_patterns_preserves_results(spark, rough):
    patterns = analyses.denial_patterns(spark, rough)
    assert_matches_sql(patterns, expected_sql("denial_patterns"), rough)
