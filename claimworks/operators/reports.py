"""The thirteen standard reports on claim volume, value, denials and payment speed.

Facts are aggregated by key before joining to dimensions, so each join processes one row per payer
or provider, and those that share a name are not merged. Columns with `pct` in their name range
from 0 to 100; those ending in `rate` range from 0 to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, alias_columns
from claimworks.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    aging_bucket,
    date_key,
)
from claimworks.functions.money import MONEY, total
from claimworks.functions.ratios import percent, ratio
from claimworks.functions.status import is_denied
from claimworks.operators.days import calendar_attribute
from claimworks.operators.measures import payment_days_per_claim
from claimworks.operators.rows import distinct_rows
from claimworks.schema import PAYMENTS
from claimworks.sources.tables import Tables

CLAIM_SUMMARY = "claim_summary"

# The payment columns used by the reports.
PAYMENT_COLUMNS = (
    "claim_key",
    "days_to_payment",
    "paid_amount",
    "billed_amount",
    "carc",
    "denial_category",
)

_AMOUNT_COLUMNS = {
    "total_billed": "total_billed_amount",
    "total_allowed": "total_allowed_amount",
    "total_paid": "total_paid_amount",
    "total_patient_resp": "patient_responsibility",
}


def claim_summary(tables: Tables, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Aggregate claims by payer, provider, status and service month.

    Each month is keyed by its first day within the calendar range. If `tables` contains this
    summary as `CLAIM_SUMMARY`, the reports read it instead of the claims table.
    """
    month = calendar.month_of("service_date_key")
    month_start_key = F.when(
        month.isNotNull(), date_key(F.greatest(month, F.lit(calendar.first_day)))
    )
    keys = (
        "payer_key",
        "provider_key",
        "claim_status",
        month_start_key.alias("service_date_key"),
    )
    return _aggregate_claims(tables, *keys)


def _aggregate_claims(tables: Tables, *keys: ColumnOrName) -> DataFrame:
    """Aggregate claim counts and amounts by `keys`. Spark prunes those a report does not use."""
    counts = {
        "total_claims": F.count("*"),
        "denied_claims": F.count_if(is_denied()),
        "billed_claims": F.count("total_billed_amount"),
    }
    df, amount_columns = tables["claims"], _AMOUNT_COLUMNS
    if CLAIM_SUMMARY in tables:
        df, amount_columns = tables[CLAIM_SUMMARY], {
            name: name for name in _AMOUNT_COLUMNS
        }
        counts = {name: F.coalesce(F.sum(name), F.lit(0)) for name in counts}
    sums = {name: total(column) for name, column in amount_columns.items()}
    return df.groupBy(*keys).agg(*alias_columns(**counts, **sums))


def _get_payments_with_known_delay(tables: Tables) -> DataFrame:
    """Return deduplicated payments with a payer-reported `days_to_payment`, including denials."""
    return distinct_rows(tables, PAYMENTS, "days_to_payment IS NOT NULL")


def _collection_rate() -> Column:
    return ratio("total_paid", "total_billed").alias("collection_rate")


def _denial_pct() -> Column:
    return percent("denied_claims", "total_claims").alias("denial_pct")


def _unpaid_amount() -> Column:
    return (F.col("total_billed") - F.col("total_paid")).cast(MONEY)


def claims_by_status(tables: Tables) -> DataFrame:
    """Return the claim count and percentage of total per status, most frequent first."""
    counts = _aggregate_claims(tables, "claim_status").select(
        "claim_status", F.col("total_claims").alias("claim_count")
    )
    total_claims = counts.agg(F.sum("claim_count")).scalar()
    return counts.withColumn(
        "pct_of_total", percent("claim_count", total_claims)
    ).orderBy(F.desc("claim_count"), "claim_status")


def monthly_claim_volume(
    tables: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count claims per service month in chronological order, omitting months with no claims."""
    per_day = _aggregate_claims(tables, "service_date_key")
    service_date = calendar.day_of("service_date_key")
    month_columns = [
        calendar_attribute(name, service_date, calendar).alias(name)
        for name in ("year", "month", "month_name")
    ]
    return (
        per_day.filter(service_date.isNotNull())
        .groupBy(*month_columns)
        .agg(F.sum("total_claims").alias("claim_count"))
        .orderBy("year", "month")
    )


def claim_value_totals(tables: Tables) -> DataFrame:
    """Return one row with the billed, allowed, paid and patient totals and the collection rate."""
    return _aggregate_claims(tables).select(*_AMOUNT_COLUMNS, _collection_rate())


def claim_values_by_payer(tables: Tables) -> DataFrame:
    """Return claim count, billed, paid and collection rate per payer, highest billed first."""
    return (
        _aggregate_claims(tables, "payer_key")
        .join(tables["payers"], "payer_key")
        .orderBy(F.desc("total_billed"), "payer_key")
        .select(
            "payer_name",
            "payer_category",
            F.col("total_claims").alias("claim_count"),
            "total_billed",
            "total_paid",
            _collection_rate(),
        )
    )


def claim_values_by_provider(tables: Tables) -> DataFrame:
    """Return claim count, billed, paid and average claim value per provider, highest billed first.

    The average includes the zero billed amounts of rejected claims.
    """
    return (
        _aggregate_claims(tables, "provider_key")
        .join(tables["providers"], "provider_key")
        .orderBy(F.desc("total_billed"), "provider_key")
        .select(
            F.concat("last_name", F.lit(", "), "first_name").alias("provider_name"),
            "specialty",
            F.col("total_claims").alias("claim_count"),
            "total_billed",
            "total_paid",
            ratio("total_billed", "billed_claims").alias("avg_claim_value"),
        )
    )


def denial_rate(tables: Tables) -> DataFrame:
    """Return one row with the denial percentage over all claims, including pending and rejected."""
    denied = F.when(F.col("total_claims") > 0, F.col("denied_claims")).alias(
        "denied_claims"
    )
    return _aggregate_claims(tables).select("total_claims", denied, _denial_pct())


def denial_rate_by_payer(tables: Tables) -> DataFrame:
    """Return the denial percentage per payer, highest first.

    `revenue_lost` is billed minus paid across all the payer's claims, not only the denied ones.
    """
    return (
        _aggregate_claims(tables, "payer_key")
        .join(tables["payers"], "payer_key")
        .select(
            "payer_key",
            "payer_name",
            "payer_category",
            "total_claims",
            "denied_claims",
            _denial_pct(),
            _unpaid_amount().alias("revenue_lost"),
        )
        .orderBy(F.desc("denial_pct"), "payer_key")
        .drop("payer_key")
    )


def denial_rate_by_specialty(tables: Tables) -> DataFrame:
    """Return the denial percentage per specialty, highest first."""
    return (
        _aggregate_claims(tables, "provider_key")
        .join(tables["providers"], "provider_key")
        .groupBy("specialty")
        .agg(*(F.sum(name).alias(name) for name in ("total_claims", "denied_claims")))
        .select("*", _denial_pct())
        .orderBy(F.desc("denial_pct"), "specialty")
    )


def denials_by_carc(tables: Tables) -> DataFrame:
    """Summarize zero-pay or denied remittances by CARC and denial category, most frequent first."""
    return (
        distinct_rows(
            tables, PAYMENTS, "paid_amount = 0 OR denial_category IS NOT NULL"
        )
        .groupBy("carc", "denial_category")
        .agg(
            F.count("*").alias("denial_count"),
            total("billed_amount").alias("billed_at_denial"),
        )
        .orderBy(F.desc("denial_count"), "carc", "denial_category")
    )


def payment_speed(tables: Tables) -> DataFrame:
    """Return one row with the mean, min, max, median and 90th percentile of days to payment.

    The percentiles are exact and interpolated. They are computed from a count per distinct value,
    and a smallint has at most 65,536 distinct values regardless of the number of payments.
    """
    return (
        _get_payments_with_known_delay(tables)
        .agg(
            F.avg("days_to_payment").alias("avg_days_to_payment"),
            F.min("days_to_payment").alias("min_days"),
            F.max("days_to_payment").alias("max_days"),
            F.percentile("days_to_payment", [0.5, 0.9]).alias("percentiles"),
        )
        .withColumns(
            {
                "median_days": F.get("percentiles", 0),
                "p90_days": F.get("percentiles", 1),
            }
        )
        .drop("percentiles")
    )


def payment_speed_by_payer(tables: Tables) -> DataFrame:
    """Return the mean, min and max days to payment per payer, slowest first."""
    return (
        payment_days_per_claim(tables)
        .join(tables["claims"].select("claim_key", "payer_key"), "claim_key")
        .groupBy("payer_key")
        .agg(
            F.sum("timed_payments").alias("payment_count"),
            ratio(F.sum("payment_days"), F.sum("timed_payments")).alias("mean_days"),
            F.min("min_days").alias("min_days"),
            F.max("max_days").alias("max_days"),
        )
        .join(tables["payers"], "payer_key")
        .orderBy(F.desc("mean_days"), "payer_key")
        .select(
            "payer_name",
            "payer_category",
            "payment_count",
            F.col("mean_days").alias("avg_days_to_payment"),
            "min_days",
            "max_days",
        )
    )


def payment_aging(tables: Tables) -> DataFrame:
    """Return the remittance count and total paid per days-to-payment bucket, fastest first.

    This covers received remittances only. For open claims, see `receivables.open_claims_aging`.
    """
    return (
        _get_payments_with_known_delay(tables)
        .groupBy(aging_bucket("days_to_payment").alias("aging_bucket"))
        .agg(
            F.count("*").alias("payment_count"),
            total("paid_amount").alias("total_paid"),
            F.min("days_to_payment").alias("fewest_days"),
        )
        .orderBy("fewest_days")
        .drop("fewest_days")
    )


def kpi_summary(tables: Tables) -> DataFrame:
    """Return a one-row executive summary of claim volume, amounts, denials and payment speed."""
    mean_days = (
        _get_payments_with_known_delay(tables).agg(F.avg("days_to_payment")).scalar()
    )
    return _aggregate_claims(tables).select(
        "total_claims",
        "total_billed",
        "total_paid",
        _unpaid_amount().alias("total_unpaid"),
        _collection_rate(),
        "denied_claims",
        _denial_pct(),
        mean_days.alias("avg_days_to_payment"),
    )


def build_standard_reports(
    tables: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> dict[str, DataFrame]:
    """Build all thirteen reports, keyed by name."""
    return {
        "claims_by_status": claims_by_status(tables),
        "monthly_claim_volume": monthly_claim_volume(tables, calendar),
        "claim_value_totals": claim_value_totals(tables),
        "claim_values_by_payer": claim_values_by_payer(tables),
        "claim_values_by_provider": claim_values_by_provider(tables),
        "denial_rate": denial_rate(tables),
        "denial_rate_by_payer": denial_rate_by_payer(tables),
        "denial_rate_by_specialty": denial_rate_by_specialty(tables),
        "denials_by_carc": denials_by_carc(tables),
        "payment_speed": payment_speed(tables),
        "payment_speed_by_payer": payment_speed_by_payer(tables),
        "payment_aging": payment_aging(tables),
        "kpi_summary": kpi_summary(tables),
    }
