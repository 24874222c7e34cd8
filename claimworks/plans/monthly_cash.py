"""Monthly cash per payer, as reported at month-end close and restated for late remittances."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.functions.money import MONEY, sum_or_zero
from claimworks.operators.cash import book_payments
from claimworks.operators.rows import union_all
from claimworks.sources.storage import checkpoint, exists, join_path, empty_dataframe

_CLOSED = "closed_cash"
_LATE = "late_payments"
_RESTATED = "monthly_cash"
_ON_TIME_PAYMENTS = "closed_payments"
_PAYMENT_COLUMNS = "payment_key bigint, payer_key bigint, paid_amount decimal(12,2)"
_TABLE_DDLS = {
    _ON_TIME_PAYMENTS: _PAYMENT_COLUMNS,
    _CLOSED: f"payer_key bigint, closed_paid {MONEY}",
    _LATE: _PAYMENT_COLUMNS,
    _RESTATED: (
        f"payer_key bigint, closed_paid {MONEY}, late_paid {MONEY}, restated_paid {MONEY}, "
        "late_count bigint"
    ),
}


class MonthlyCash:
    """Maintain four cash tables in one folder, each partitioned by `payment_month`.

    `closed_payments` accumulates on-time payments while a month is open, and `closed_cash` stores
    their totals at close; both are immutable for closed months. `late_payments` holds payments
    that arrived after the close. `monthly_cash` is derived from these three, and only its stale
    partitions are overwritten, so `close` and `merge_late` are idempotent and can be rerun to
    recover from a failure. Both take the output of `book_payments`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def close(self, booked_df: DataFrame, as_of: datetime | None = None) -> None:
        """Append on-time payments for open months, then close the months that ended by `as_of`.

        `as_of` defaults to the latest `received_at` in `booked_df`. The run date is not used, so
        incremental mid-month runs give the same result as a single run at month end.
        """
        self._enter(
            booked_df.filter(~F.col("is_late") & ~self._is_closed()), _ON_TIME_PAYMENTS
        )
        if as_of := as_of or booked_df.agg(F.max("received_at")).first()[0]:
            has_ended = F.col("payment_month") < date(as_of.year, as_of.month, 1)
            self._write(self._open_totals().filter(has_ended), _CLOSED, "overwrite")
        self._restate()

    def merge_late(self, booked_df: DataFrame) -> None:
        """Merge late-arriving payments from `booked_df`, skipping those already recorded.

        An on-time payment also counts as late if it is first ingested after its month has closed.
        """
        self._enter(booked_df.filter(F.col("is_late") | self._is_closed()), _LATE)
        self._restate()

    def read(self) -> DataFrame:
        """Return closed, late and restated cash per month and payer (month-to-date if open)."""
        return self._read(_RESTATED).selectExpr(
            "payment_month", "* EXCEPT (payment_month)"
        )

    def _is_closed(self) -> Column:
        return _in_months(_collect_payment_months(self._read(_CLOSED)))

    def _open_totals(self) -> DataFrame:
        return (
            self._read(_ON_TIME_PAYMENTS)
            .filter(~self._is_closed())
            .groupBy("payment_month", "payer_key")
            .agg(sum_or_zero("paid_amount").alias("closed_paid"))
        )

    def _enter(self, booked_df: DataFrame, table_name: str) -> None:
        """Append payments to `table_name`, skipping those already in either payment table."""
        existing_df = union_all(map(self._read, (_ON_TIME_PAYMENTS, _LATE))).filter(
            _in_months(_collect_payment_months(booked_df))
        )
        new_df = checkpoint(
            booked_df.select(existing_df.columns).join(
                existing_df, "payment_key", "left_anti"
            )
        )
        if not new_df.isEmpty():
            self._write(new_df, table_name, "append")

    def _restate(self) -> None:
        restated_df = checkpoint(
            union_all([self._read(_CLOSED), self._open_totals(), self._read(_LATE)])
            .groupBy("payment_month", "payer_key")
            .agg(
                sum_or_zero("closed_paid").alias("closed_paid"),
                sum_or_zero("paid_amount").alias("late_paid"),
                sum_or_zero(F.coalesce("closed_paid", "paid_amount")).alias(
                    "restated_paid"
                ),
                F.count("payment_key").alias("late_count"),
            )
        )
        if stale_months := _collect_payment_months(restated_df.subtract(self.read())):
            self._write(
                restated_df.filter(_in_months(stale_months)), _RESTATED, "overwrite"
            )

    def _read(self, table_name: str) -> DataFrame:
        path = join_path(self.folder, table_name)
        ddl = f"{_TABLE_DDLS[table_name]}, payment_month date"
        if not exists(self.spark, path):
            return empty_dataframe(self.spark, ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        df.hint("rebalance", "payment_month").write.option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(
            join_path(self.folder, table_name), mode=mode, partitionBy="payment_month"
        )


def _in_months(months: list[date]) -> Column:
    return F.col("payment_month").isin(months)


def _collect_payment_months(df: DataFrame) -> list[date]:
    return [month for (month,) in df.select("payment_month").distinct().collect()]


def restate_monthly_cash(
    payments: DataFrame, claims: DataFrame, output: str, as_of: datetime | None = None
) -> DataFrame:
    """Close the months that had ended by `as_of`, merge late payments, and return the result."""
    booked_df = checkpoint(book_payments(payments, claims))
    monthly_cash = MonthlyCash(payments.sparkSession, output)
    monthly_cash.close(booked_df, as_of)
    monthly_cash.merge_late(booked_df)
    return monthly_cash.read()
