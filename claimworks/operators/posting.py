"""Update claim headers from corrections, acknowledgments and remittances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import any_of, alias_columns, translate
from claimworks.functions.money import floor_at_zero, sum_or_zero
from claimworks.operators.children import group_by_claim
from claimworks.operators.rows import deduplicate, get_latest_per_key
from claimworks.operators.skew import skew_join
from claimworks.schema import CLAIMS, PAYMENTS
from claimworks.sources.records import VERSION_COLUMNS

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# The claims schema plus row version columns, which make merges idempotent.
MERGED_CLAIMS_DDL = (
    f"{CLAIMS.ddl}, exported_at timestamp_ntz, record_key bigint, merge_action string"
)


def get_latest_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` of each claim's latest payment, by date (nulls are oldest), then by key."""
    order_by = ["payment_date", "payment_key"]
    return get_latest_per_key(
        payments.select("claim_key", *order_by, *columns), ["claim_key"], order_by
    )


def net_remittances(payments: DataFrame) -> DataFrame:
    """Return each claim's remittance count, last payment date and totals net of reversals."""
    return group_by_claim(payments, PAYMENTS).agg(
        F.count("*").alias("remittance_count"),
        F.max("payment_date").alias("last_payment_date"),
        sum_or_zero("paid_amount").alias("net_paid"),
        sum_or_zero("patient_responsibility").alias("net_patient"),
    )


def has_acknowledgment(transaction_type: str, status: str) -> Column:
    """Return an aggregate that is true if any acknowledgment in the group has this type and status."""
    matches = (F.col("transaction_type") == transaction_type) & (
        F.col("status") == status
    )
    return F.count_if(matches) > 0


def resolve_claim_status(
    claims: DataFrame, acknowledgments: DataFrame, payments: DataFrame
) -> DataFrame:
    """Derive each claim's status and status code from payer responses, and add `previous_status`.

    Rejections take precedence. Otherwise a claim is pending until it has a remittance, and then
    the latest remittance determines the status: denied if it has a denial category, partially paid
    if the payment plus patient responsibility is below the allowed amount, and paid otherwise.
    """
    rejections = (
        acknowledgments.filter(F.col("status") == terms.REJECTED)
        .groupBy("claim_key")
        .agg(
            has_acknowledgment(terms.SYNTAX_ACK, terms.REJECTED).alias("bad_syntax"),
            has_acknowledgment(terms.CONTENT_ACK, terms.REJECTED).alias("bad_content"),
        )
    )
    is_underpaid = F.col("paid_amount") + F.col("patient_responsibility") < F.col(
        "allowed_amount"
    )
    decision = (
        F.when(F.col("denial_category").isNotNull(), terms.DENIED)
        .when(is_underpaid, terms.PARTIAL_PAY)
        .otherwise(terms.PAID)
    )
    latest_decisions = get_latest_payments(
        payments.withColumn("decision", decision), "decision"
    )
    status = (
        F.when(F.col("bad_syntax"), terms.SYNTAX_REJECTED)
        .when(F.col("bad_content"), terms.CONTENT_REJECTED)
        .otherwise(F.coalesce("decision", F.lit(terms.PENDING)))
    )
    claims = claims.drop("previous_status")
    return (
        claims.withColumnRenamed("claim_status", "previous_status")
        .join(rejections, "claim_key", "left")
        .join(latest_decisions, "claim_key", "left")
        .withColumn("claim_status", status)
        .withColumn("claim_status_code", translate("claim_status", terms.STATUS_CODES))
        .select(*claims.columns, "previous_status")
    )


def post_remittances(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Update each claim's amounts from its remittance totals, net of reversals.

    Adds `remittance_count`, `previous_paid` and `is_changed`. Amounts are overwritten rather than
    incremented, so posting is idempotent. Claims without a remittance are left unchanged.
    """
    net_paid = F.col("net_paid")
    net_patient = F.col("net_patient")
    posted_amounts = {
        "total_paid_amount": net_paid,
        "patient_responsibility": net_patient,
        "total_adjustment_amount": floor_at_zero(
            F.col("total_billed_amount") - net_paid - net_patient
        ),
    }
    has_remittance = F.col("remittance_count").isNotNull()
    has_changes = any_of(
        ~new.eqNullSafe(F.col(name)) for name, new in posted_amounts.items()
    )
    amounts = {
        name: F.when(has_remittance, new).otherwise(F.col(name))
        for name, new in posted_amounts.items()
    }
    audit_columns = {
        "remittance_count": F.coalesce("remittance_count", F.lit(0)),
        "previous_paid": F.col("total_paid_amount"),
        "is_changed": has_remittance & has_changes,
    }
    claims = claims.drop(*audit_columns)
    return (
        claims.join(net_remittances(payments), "claim_key", "left")
        .withColumns({**amounts, **audit_columns})
        .select(*claims.columns, *audit_columns)
    )


def find_unmatched_payments(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Return deduplicated payments whose claim key is null or matches no claim."""
    unmatched = skew_join(
        payments, claims.select("claim_key"), "claim_key", PAYMENTS.key, "left_anti"
    )
    return deduplicate(unmatched, PAYMENTS)


def as_merge_base(claims: DataFrame) -> DataFrame:
    """Convert claims to an `upsert_claims` target, with null versions that sort before any change."""
    return claims.selectExpr(
        *CLAIMS.columns,
        "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at",
        "CAST(NULL AS BIGINT) AS record_key",
        f"'{KEPT}' AS merge_action",
    )


def upsert_claims(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert full claim records into `target`, keeping the latest version of each claim.

    `target` comes from `as_merge_base` or a previous merge. Every row stores its version, so
    changes can be batched arbitrarily, applied out of order and replayed. A changed row's
    `created_at` is set to its version's `exported_at`.
    """
    latest_changes = get_latest_per_key(changes, ["claim_key"], VERSION_COLUMNS)
    columns = [*VERSION_COLUMNS, *CLAIMS.columns[1:]]
    existing = target.select(
        "claim_key", "merge_action", F.struct(*columns).alias("old")
    )
    incoming = latest_changes.withColumn("created_at", F.col("exported_at")).select(
        "claim_key", F.struct(*columns).alias("new")
    )

    def get_version(side: str) -> Column:
        return F.struct(*(f"{side}.{column}" for column in VERSION_COLUMNS))

    # A missing side of the join has an all-null version, which sorts before any real version.
    is_newer = get_version("new") > get_version("old")
    action = (
        F.when(F.isnull("old"), INSERTED)
        .when(is_newer & (F.col("merge_action") == KEPT), UPDATED)
        .otherwise(F.col("merge_action"))
    )
    latest_record = F.when(is_newer, F.col("new")).otherwise(F.col("old"))
    return (
        existing.join(incoming, "claim_key", "full")
        .select("claim_key", *alias_columns(winner=latest_record, merge_action=action))
        .selectExpr("claim_key", "winner.*", "merge_action")
        .selectExpr(*CLAIMS.columns, *VERSION_COLUMNS, "merge_action")
    )
