"""Claim status predicates. Comparisons are exact, so `DENIED` does not match `Denied`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimworks import terms


def is_denied(status_col: str = "claim_status") -> Column:
    return F.col(status_col) == terms.DENIED


def is_paid(status_col: str = "claim_status") -> Column:
    """Check whether the claim was fully or partially paid."""
    return F.col(status_col).isin(*terms.PAID_STATUSES)


def is_adjudicated(status_col: str = "claim_status") -> Column:
    """Check whether the payer paid, partially paid or denied the claim."""
    return F.col(status_col).isin(*terms.ADJUDICATED_STATUSES)


def is_rejected(status_col: str = "claim_status") -> Column:
    """Check whether either acknowledgment rejected the claim. A null status yields false."""
    return F.coalesce(F.col(status_col).isin(*terms.REJECTED_STATUSES), F.lit(False))
