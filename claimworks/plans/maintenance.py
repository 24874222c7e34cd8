"""Jobs that update stored claims and patient history with newly arrived data.

Each job writes to its own tables in `output` and never modifies its input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from claimworks.functions.columns import alias_columns
from claimworks.operators import coverage, posting
from claimworks.schema import CLAIMS, PATIENTS
from claimworks.session import run_concurrently
from claimworks.sources import records
from claimworks.sources.storage import QUARANTINE, join_path, store
from claimworks.sources.versioned import VersionedTable


def merge_claim_changes(
    claims: DataFrame, extract_records: DataFrame, output: str
) -> DataFrame:
    """Merge a batch of raw change records into the versioned table `<output>/claims`.

    The first merge starts from `claims` and writes the full table. Later merges start from that
    table and upsert only the affected claims. Readers see the previous version until the new one
    is committed. Invalid records accumulate in `<output>/quarantine`.
    """
    spark = claims.sparkSession
    target = VersionedTable(
        spark, join_path(output, "claims"), posting.MERGED_CLAIMS_DDL, ["claim_key"]
    )
    quarantine = VersionedTable(
        spark, join_path(output, QUARANTINE), records.UNUSABLE_DDL, ["record_key"]
    )
    changes = records.usable_versions(extract_records, CLAIMS)
    if target.next_version():
        changed_keys = changes.select("claim_key").distinct()
        existing = target.read().join(changed_keys, "claim_key", "left_semi")
        commit = target.upsert
    else:
        existing = posting.as_merge_base(claims)
        commit = target.replace
    run_concurrently(
        spark,
        [
            partial(commit, posting.upsert_claims(existing, changes)),
            partial(
                quarantine.upsert, records.unusable_records(extract_records, CLAIMS)
            ),
        ],
    )
    return target.read()


def post_remittances(claims: DataFrame, payments: DataFrame, output: str) -> DataFrame:
    """Write `<output>/claims` with remittances posted, and return the claims that changed.

    Payments with no matching claim go to `<output>/suspense`, so all cash is accounted for.
    """
    posted, _ = run_concurrently(
        claims.sparkSession,
        [
            partial(
                store, posting.post_remittances(claims, payments), output, "claims"
            ),
            partial(
                store,
                posting.find_unmatched_payments(payments, claims),
                output,
                "suspense",
            ),
        ],
    )
    return posted.filter("is_changed").select(
        "claim_key",
        "remittance_count",
        "previous_paid",
        *alias_columns(
            new_paid="total_paid_amount",
            new_patient="patient_responsibility",
            new_adjustment="total_adjustment_amount",
        ),
    )


def refresh_claim_status(
    claims: DataFrame, acknowledgments: DataFrame, payments: DataFrame, output: str
) -> DataFrame:
    """Write `<output>/claims` with derived statuses, and return the claims whose status changed."""
    resolved = store(
        posting.resolve_claim_status(claims, acknowledgments, payments),
        output,
        "claims",
    )
    return resolved.filter("claim_status IS DISTINCT FROM previous_status").select(
        "claim_key", "previous_status", "claim_status", "claim_status_code"
    )


def rebuild_coverage_history(extract_records: DataFrame, output: str) -> DataFrame:
    """Overwrite `<output>/coverage_history`. A rebuild orders late-arriving records correctly."""
    versions = records.usable_versions(extract_records, PATIENTS)
    return store(
        coverage.patient_coverage_history(versions), output, "coverage_history"
    )
