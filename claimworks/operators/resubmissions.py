"""Outcomes of rejected and denied claims, tracked through their resubmission chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import sum_or_zero
from claimworks.functions.status import is_denied, is_rejected
from claimworks.operators.children import group_by_claim
from claimworks.operators.graph import find_tree_roots
from claimworks.operators.skew import skew_join
from claimworks.schema import CLAIM_REPLACEMENTS, PAYMENTS


def resubmission_chains(
    replacements: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Summarize attempts, outcome, payments and duration per chain with a rejected or denied claim.

    A chain is an original claim and all its direct and indirect replacements. Its final claim is
    the deepest one, with ties broken by highest key. Claims that lead into a cycle are excluded.
    Days are counted from the original claim's submission and are null for dates outside the
    calendar range.
    """
    roots = find_tree_roots(
        _get_latest_replacement_links(replacements, claims)
    ).withColumnRenamed("node", "claim_key")
    claim_payments = group_by_claim(payments, PAYMENTS).agg(
        F.sum("paid_amount").alias("paid"),
        F.min(F.when(F.col("paid_amount") > 0, F.col("payment_date"))).alias(
            "first_cash"
        ),
    )
    submission_date = calendar.day_of("submission_date_key")
    outcome_columns = alias_columns(
        status="claim_status", billed="total_billed_amount", submitted=submission_date
    )
    final_claim = F.max(F.struct("depth", "claim_key", *outcome_columns))
    start_date = F.min(F.when(F.isnull("depth"), submission_date))
    first_payment_date = F.min("first_cash")
    return (
        claims.join(roots, "claim_key", "left")
        .filter("depth IS NULL OR root IS NOT NULL")
        .join(claim_payments, "claim_key", "left")
        .groupBy(F.coalesce("root", "claim_key").alias("first_claim_key"))
        .agg(
            *alias_columns(
                final_claim_key=final_claim["claim_key"],
                attempt_count=F.count("*"),
                refused_count=F.count_if(is_denied() | is_rejected()),
                final_status=final_claim["status"],
                final_billed=final_claim["billed"],
                net_paid=sum_or_zero("paid"),
                days_to_final=F.datediff(final_claim["submitted"], start_date),
                days_to_cash=F.when(
                    calendar.covers(first_payment_date),
                    F.datediff(first_payment_date, start_date),
                ),
            )
        )
        .filter("refused_count > 0")
    )


def _get_latest_replacement_links(
    replacements: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each claim's latest `(node, parent)` link, ignoring self-links and unknown claims."""
    links = replacements.filter("claim_key != replaced_claim_key")
    replacement_key = CLAIM_REPLACEMENTS.key
    for join_key in ("replaced_claim_key", "claim_key"):
        known_claims = claims.select(F.col("claim_key").alias(join_key))
        links = skew_join(
            links, known_claims, join_key, replacement_key, sample_from=replacements
        )
    latest_parent = F.max_by("replaced_claim_key", replacement_key).alias("parent")
    return links.groupBy(F.col("claim_key").alias("node")).agg(latest_parent)
