"""Distribution profiles for claims, payers, patients and services."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks import terms
from claimworks.functions.columns import alias_columns
from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.functions.money import total
from claimworks.functions.ratios import percent, ratio
from claimworks.functions.status import is_adjudicated, is_denied
from claimworks.operators.children import deduplicate_by_claim, group_by_claim
from claimworks.operators.measures import payment_days_per_claim
from claimworks.operators.posting import has_acknowledgment
from claimworks.operators.rows import resolve_table_definition
from claimworks.operators.skew import skew_join
from claimworks.schema import CLAIM_LINES, PAYMENTS
from claimworks.sources.tables import Tables

_DAYS_PER_YEAR = 365


def lifecycle_funnel(tables: Tables) -> DataFrame:
    """Count the claims that pass each of the five lifecycle stages.

    Stages are derived from acknowledgments and remittances, not from the claim header. Passing an
    acknowledgment stage requires an acceptance and no rejection of that transaction type. Each
    stage counts only claims that passed the previous one.
    """

    def is_accepted(transaction_type: str):
        accepted = has_acknowledgment(transaction_type, terms.ACCEPTED)
        return accepted & ~has_acknowledgment(transaction_type, terms.REJECTED)

    ack_flags = (
        tables["acknowledgments"]
        .groupBy("claim_key")
        .agg(
            *alias_columns(
                syntax_ok=is_accepted(terms.SYNTAX_ACK),
                content_ok=is_accepted(terms.CONTENT_ACK),
            )
        )
    )
    remittances = group_by_claim(
        tables["payments"], resolve_table_definition(tables, PAYMENTS)
    ).agg(*alias_columns(answered=F.lit(True), collected=F.sum("paid_amount") > 0))
    claims = (
        tables["claims"]
        .select("claim_key")
        .join(ack_flags, "claim_key", "left")
        .join(remittances, "claim_key", "left")
    )

    stages = {
        "submitted": F.lit(True),
        "999 accepted": F.col("syntax_ok"),
        "277CA accepted": F.col("content_ok"),
        "adjudicated": F.col("answered"),
        "paid": F.col("collected"),
    }
    stage_structs = []
    reached = F.lit(True)
    previous_count = F.lit(None)
    for number, (stage, passed) in enumerate(stages.items(), start=1):
        reached &= passed
        count = F.count_if(reached)
        fields = alias_columns(
            stage_number=F.lit(number),
            stage=F.lit(stage),
            claim_count=count,
            pct_of_previous=percent(count, previous_count),
        )
        stage_structs.append(F.struct(*fields))
        previous_count = count
    return claims.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )


def payer_scorecard(tables: Tables) -> DataFrame:
    """Compare each payer's observed denial rate and days to payment with its expected values.

    Unlike in the standard reports, the denominator includes only adjudicated claims, to match the
    definition of the expected denial rate.
    """
    observed = (
        tables["claims"]
        .join(payment_days_per_claim(tables), "claim_key", "left")
        .groupBy("payer_key")
        .agg(
            *alias_columns(
                adjudicated_claims=F.count_if(is_adjudicated()),
                observed_denial_rate=ratio(
                    F.count_if(is_denied()), F.count_if(is_adjudicated())
                ),
                observed_days=ratio(F.sum("payment_days"), F.sum("timed_payments")),
            )
        )
    )
    return (
        tables["payers"]
        .join(observed, "payer_key", "left")
        .select(
            "payer_key",
            "payer_name",
            F.coalesce("adjudicated_claims", F.lit(0)).alias("adjudicated_claims"),
            "observed_denial_rate",
            F.col("denial_rate").alias("expected_denial_rate"),
            (F.col("observed_denial_rate") - F.col("denial_rate")).alias(
                "denial_rate_gap"
            ),
            "observed_days",
            F.col("avg_days_to_payment").alias("expected_days"),
            (F.col("observed_days") - F.col("avg_days_to_payment")).alias("days_gap"),
        )
    )


def reason_mix(tables: Tables) -> DataFrame:
    """Break down 999 rejections, 277CA rejections and denials by payer type and reason."""
    rejections = (
        tables["acknowledgments"]
        .filter(F.col("status") == terms.REJECTED)
        .filter(F.col("transaction_type").isin(*terms.ACK_TYPES))
        .select(
            "acknowledgment_key",
            "claim_key",
            "transaction_type",
            "rejection_reason_code",
        )
    )
    denials = (
        tables["payments"]
        .filter("denial_category IS NOT NULL")
        .select("payment_key", "claim_key", F.lit("denial"), "denial_category")
    )
    reasons = rejections.union(denials).toDF("row_key", "claim_key", "stage", "reason")
    claim_payers = tables["claims"].select("claim_key", "payer_key")
    stage_total = F.sum("reason_count").over(Window.partitionBy("payer_type", "stage"))
    return (
        skew_join(
            reasons.distinct(),
            claim_payers,
            "claim_key",
            "row_key",
            sample_from=reasons,
        )
        .join(tables["payers"].select("payer_key", "payer_type"), "payer_key")
        .groupBy("payer_type", "stage", "reason")
        .agg(F.count("*").alias("reason_count"))
        .withColumn("pct_of_stage", percent("reason_count", stage_total))
    )


def patient_mix(tables: Tables, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return patient counts and percentages by payer type, age band, gender and state.

    Age is calculated at the end of the as-of date using 365-day years. A missing or future birth
    date gives a null age band.
    """
    age_in_days = F.datediff(F.lit(calendar.as_of), "date_of_birth") + 1
    age_band = (
        F.when(age_in_days >= 65 * _DAYS_PER_YEAR, "65+")
        .when(age_in_days >= 18 * _DAYS_PER_YEAR, "18-64")
        .when(age_in_days >= 0, "under 18")
    )
    payer_types = tables["payers"].selectExpr(
        "payer_key AS primary_payer_key", "payer_type"
    )
    total_patients = F.sum("patient_count").over(Window.partitionBy("attribute"))
    return (
        tables["patients"]
        .join(payer_types, "primary_payer_key", "left")
        .withColumn("age_band", age_band)
        .unpivot(
            [],
            ["payer_type", "age_band", "gender", "state"],
            "attribute",
            "attribute_value",
        )
        .groupBy("attribute", "attribute_value")
        .agg(F.count("*").alias("patient_count"))
        .withColumn("pct_of_total", percent("patient_count", total_patients))
    )


def service_line_mix(tables: Tables) -> DataFrame:
    """Summarize lines, claims, units, charges and modifier use by specialty and procedure category.

    Lines are pre-aggregated by claim and category to avoid a distinct count of claims.
    """
    categories = tables["medical_codes"].select(
        *alias_columns(procedure_code_key="code_key", procedure_category="category")
    )
    claim_totals = (
        deduplicate_by_claim(
            tables["claim_lines"], resolve_table_definition(tables, CLAIM_LINES)
        )
        .join(categories, "procedure_code_key", "left")
        .groupBy("claim_key", "procedure_category")
        .agg(
            F.count("*").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("charge_amount").alias("charges"),
            F.count("modifier1").alias("with_modifier1"),
            F.count("modifier2").alias("with_modifier2"),
        )
    )
    return (
        claim_totals.join(
            tables["claims"].select("claim_key", "provider_key"), "claim_key", "left"
        )
        .join(
            tables["providers"].select("provider_key", "specialty"),
            "provider_key",
            "left",
        )
        .groupBy("specialty", "procedure_category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("claim_key").alias("claim_count"),
            F.sum("units").alias("total_units"),
            total("charges").alias("total_charges"),
            ratio(F.sum("with_modifier1"), F.sum("lines")).alias("modifier1_rate"),
            ratio(F.sum("with_modifier2"), F.sum("lines")).alias("modifier2_rate"),
        )
    )
