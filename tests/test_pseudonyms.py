"""Tests for the pseudonymized copy of the star schema. All secrets and patients are synthetic."""

import hmac
from collections import Counter

import pytest

from claimworks import schema
from claimworks.operators import reports
from claimworks.operators.pseudonyms import (
    IDENTIFIER_COLUMNS,
    generalize_patients,
    patient_token,
)
from claimworks.queries import jobs
from claimworks.sources.tables import open_tables
from tests.helpers import assert_same_rows, connect_duckdb, make_df, table, values

SECRET = "made-up secret"


def compute_hmac_token(key, secret=SECRET):
    return (
        None
        if key is None
        else hmac.new(secret.encode(), b"%d" % key, "sha256").hexdigest()
    )


def compute_expected_demographics(patients, min_group_size):
    demographics, remaining = {}, patients
    for level in (0, 1):
        quasi_identifiers = {
            key: (
                birth_date and birth_date.year // 10**level * 10**level,
                gender,
                state if level else zip_code,
            )
            for key, birth_date, gender, zip_code, state in remaining
        }
        group_sizes = Counter(quasi_identifiers.values())
        demographics |= {
            key: (level, *group)
            for key, group in quasi_identifiers.items()
            if group_sizes[group] >= min_group_size
        }
        remaining = [patient for patient in remaining if patient[0] not in demographics]
    return demographics | {patient[0]: (2, None, None, None) for patient in remaining}


def assert_claims_match_expected(claims, folder, min_group_size):
    connection = connect_duckdb(folder)
    patients_sql = (
        "SELECT patient_key, date_of_birth, gender, zip_code[:3], state FROM patients"
    )
    demographics = compute_expected_demographics(
        connection.sql(patients_sql).fetchall(), min_group_size
    )
    source_claims = connection.sql(
        "SELECT claim_key, patient_key, total_billed_amount FROM claims"
    ).fetchall()
    expected = [
        (
            key,
            compute_hmac_token(patient_key),
            *demographics.get(patient_key, [None] * 4),
            billed,
        )
        for key, patient_key, billed in source_claims
    ]
    assert_same_rows([tuple(row) for row in claims.collect()], expected)


@pytest.mark.parametrize("secret", [SECRET, "é" * 32, "long " * 20])
def test_patient_token_matches_hmac_sha256(spark, secret):
    keys = [None, -1, 0, 7, 2**40]
    df = make_df(spark, "key long", [(key,) for key in keys])
    tokens = df.select("key", patient_token("key", secret))
    assert values(tokens) == [(key, compute_hmac_token(key, secret)) for key in keys]


def test_pseudonymized_claims_match_reference_implementation(spark, folder):
    assert_claims_match_expected(
        jobs.pseudonymize_warehouse(spark, folder, secret=SECRET), folder, 5
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_hot_groups_preserves_results(spark, rough):
    claims = jobs.pseudonymize_warehouse(spark, rough, secret=SECRET, min_group_size=2)
    assert_claims_match_expected(claims, rough, 2)


def test_generalized_group_sizes_exclude_full_detail_patients(spark):
    birth_dates = [
        "1981-01-01",
        "1981-12-31",
        "1982-01-01",
        "1970-01-01",
        "1979-01-01",
        None,
        None,
    ]
    patients = table(
        spark,
        "patients",
        *({"date_of_birth": day, "state": "ZR"} for day in birth_dates),
    )
    assert values(
        generalize_patients(patients, 2), "patient_key", "detail_level", "birth_year"
    ) == [
        (1, 0, 1981),
        (2, 0, 1981),
        (3, 2, None),
        (4, 1, 1970),
        (5, 1, 1970),
        (6, 0, None),
        (7, 0, None),
    ]


def test_rerun_overwrites_output_preserves_amounts_and_drops_identifiers(
    spark, rough, tmp_path
):
    jobs.pseudonymize_warehouse(
        spark, rough, str(tmp_path), "an earlier made-up secret"
    )
    jobs.pseudonymize_warehouse(spark, rough, str(tmp_path), SECRET)
    source_tables = open_tables(spark, rough)
    for table_def in schema.WAREHOUSE_TABLES:
        pseudonymized = spark.read.parquet(str(tmp_path / f"{table_def.name}.parquet"))
        assert not {"patient_key", *IDENTIFIER_COLUMNS} & set(pseudonymized.columns)
        assert pseudonymized.count() == source_tables[table_def.name].distinct().count()

    patients = spark.read.parquet(str(tmp_path / "patients.parquet"))
    assert set(patients.columns) & set(schema.PATIENTS.columns) == {
        "primary_payer_key",
        "gender",
    }
    tokens = [row["patient_token"] for row in patients.collect()]
    assert tokens == sorted(
        compute_hmac_token(key)
        for (key,) in values(source_tables["patients"], "patient_key")
    )
    assert not any(
        SECRET.encode() in path.read_bytes() for path in tmp_path.rglob("part-*")
    )
    pseudonymized_kpis = reports.kpi_summary(open_tables(spark, str(tmp_path)))
    assert values(pseudonymized_kpis) == values(reports.kpi_summary(source_tables))


def test_rejects_empty_secret_and_overwriting_input_folder(spark, rough):
    with pytest.raises(ValueError, match="secret"):
        jobs.pseudonymize_warehouse(spark, rough, secret="")
    with pytest.raises(ValueError, match="would replace"):
        jobs.pseudonymize_warehouse(spark, rough, f"{rough}/")
