"""Drill-through from a dashboard metric to its underlying claims in a loaded warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks import schema, terms
from claimworks.functions.columns import alias_columns
from claimworks.functions.money import MONEY
from claimworks.operators.children import group_by_claim
from claimworks.operators.rows import resolve_table_definition
from claimworks.operators.skew import skew_join
from claimworks.schema import Table
from claimworks.sources.tables import Warehouse


@dataclass(frozen=True)
class ClaimFilter:
    """Optional filters combined with AND. Dates are inclusive; an empty list matches no claims."""

    served_from: date | None = None
    served_to: date | None = None
    payers: Sequence[int] | None = None
    providers: Sequence[int] | None = None
    statuses: Sequence[str] | None = None

    def claims_of(self, warehouse: Warehouse) -> DataFrame:
        """Return matching claims. Date filters prune partitions; list filters skip row groups."""
        claims = warehouse.claims_served(self.served_from, self.served_to)
        for column, allowed_values in (
            ("payer_key", self.payers),
            ("provider_key", self.providers),
            ("claim_status", self.statuses),
        ):
            if allowed_values is not None:
                claims = claims.filter(F.col(column).isin(list(allowed_values)))
        return claims


def drill_through_claims(
    warehouse: Warehouse, claim_filter: ClaimFilter = ClaimFilter()
) -> DataFrame:
    """Return one row per matching claim, with line and remittance totals and latest 277CA status.

    Date filters do not apply to lines, acknowledgments or remittances, and null amounts count as 0.
    The latest 277CA is selected by date, then by key. Fact tables use bucketed joins to avoid a
    shuffle, and the key range of the matching claims is pushed down to the scan.
    """
    claims = claim_filter.claims_of(warehouse)
    min_key, max_key = claims.agg(F.min("claim_key"), F.max("claim_key")).first()

    def aggregate_by_claim(
        table: Table, condition: str = "true", **aggregates: Column
    ) -> DataFrame:
        df = (
            warehouse[table.name]
            .filter(condition)
            .filter(F.col("claim_key").between(min_key, max_key))
        )
        return group_by_claim(df, resolve_table_definition(warehouse, table)).agg(
            *alias_columns(**aggregates)
        )

    latest_status = F.max_by(
        "status", F.struct("acknowledgment_date", "acknowledgment_key")
    )
    is_277 = f"transaction_type = '{terms.CONTENT_ACK}'"
    for child_summary in (
        aggregate_by_claim(
            schema.CLAIM_LINES,
            line_count=F.count("*"),
            line_charges=F.sum("charge_amount"),
        ),
        aggregate_by_claim(schema.ACKNOWLEDGMENTS, is_277, ack277_status=latest_status),
        aggregate_by_claim(
            schema.PAYMENTS,
            remittance_count=F.count("*"),
            net_paid=F.sum("paid_amount"),
        ),
    ):
        claims = claims.join(child_summary, "claim_key", "left")

    payers = warehouse["payers"].select("payer_key", "payer_name")
    claims_with_payer = skew_join(claims, payers, "payer_key", "claim_key", "left")
    return claims_with_payer.selectExpr(
        "claim_key",
        "claim_id",
        "to_date(string(service_date_key), 'yyyyMMdd') AS service_date",
        "payer_name",
        "provider_key",
        "claim_status",
        "total_billed_amount",
        "coalesce(line_count, 0) AS line_count",
        f"CAST(coalesce(line_charges, 0) AS {MONEY}) AS line_charges",
        "ack277_status",
        "coalesce(remittance_count, 0) AS remittance_count",
        f"CAST(coalesce(net_paid, 0) AS {MONEY}) AS net_paid",
    )
