"""Run all data quality checks on the warehouse tables in a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.functions.dates import DEFAULT_CALENDAR, Calendar
from claimworks.operators import audits, constraints
from claimworks.operators.rows import may_have_duplicates, union_all
from claimworks.session import run_concurrently
from claimworks.sources.storage import store
from claimworks.sources.tables import Tables


def run_quality_checks(
    spark: SparkSession,
    tables: Tables,
    output: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write each check's findings to `<output>/<check>` and return counts per table and rule.

    Use the counts to monitor quality across loads and the stored findings for remediation.
    """
    claims = tables["claims"]
    lines = tables["claim_lines"]
    payments = tables["payments"]
    rules = tables["billing_rules"]
    needs_dedup = may_have_duplicates(tables)
    # Check name -> (findings, SQL expression for the table name, SQL expression for the rule name).
    checks = {
        "check_unique": (constraints.check_unique(tables), "table_name", "column_name"),
        "check_references": (
            constraints.check_references(tables, calendar=calendar),
            "table_name",
            "column_name",
        ),
        "check_columns": (
            constraints.check_columns(tables),
            "table_name",
            "column_name || ':' || rule_name",
        ),
        "reconcile_amounts": (
            audits.reconcile_amounts(claims, lines, payments, has_copies=needs_dedup),
            "'claims'",
            "rule_name",
        ),
        "audit_lifecycle": (
            audits.audit_lifecycle(
                claims, tables["acknowledgments"], payments, calendar, needs_dedup
            ),
            "'claims'",
            "rule_name",
        ),
        "check_specialty_codes": (
            audits.check_specialty_codes(
                lines, claims, tables["providers"], tables["medical_codes"], rules
            ),
            "'claim_lines'",
            "rule_name",
        ),
        "check_contract_ratios": (
            audits.check_contract_ratios(claims, tables["payers"], rules),
            "'claims'",
            "rule_name",
        ),
    }

    def store_findings(
        name: str, findings_df: DataFrame, table_expr: str, rule_expr: str
    ) -> DataFrame:
        return store(findings_df, output, name).selectExpr(
            f"'{name}' AS check_name",
            f"{table_expr} AS table_name",
            f"{rule_expr} AS rule_name",
        )

    findings_dfs = run_concurrently(
        spark, (partial(store_findings, name, *check) for name, check in checks.items())
    )
    return (
        union_all(findings_dfs)
        .groupBy("check_name", "table_name", "rule_name")
        .agg(F.count("*").alias("finding_count"))
    )
