"""Tests that evaluate the models on holdout data and check for data leakage."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimworks.functions.dates import DEFAULT_CALENDAR
from claimworks.models import (
    cash_forecast,
    denial_category,
    denial_risk,
    features,
    payment_delay,
    segments,
    unusual,
)
from claimworks.queries import models, with_shared_sql
from claimworks.sources.tables import open_tables, read_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    table,
    values,
)


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def assert_matches_reference_query(result, statement, folder):
    assert_matches_sql(
        result, with_shared_sql(f"-- with: days, distinct_facts\n{statement}"), folder
    )


def mask_outcomes(claims, condition):
    """Set the adjudication columns to null on claims that match the SQL `condition`."""
    outcome_columns = (
        "claim_status",
        "claim_status_code",
        "total_allowed_amount",
        "total_paid_amount",
        "total_adjustment_amount",
        "patient_responsibility",
    )
    return claims.withColumns(
        {name: F.when(~F.expr(condition), F.col(name)) for name in outcome_columns}
    )


def test_denial_model_scores_every_recent_claim(spark, folder):
    result = models.predict_denials(spark, folder)
    assert_matches_reference_query(
        result.select("claim_key"),
        "SELECT claim_key FROM claims JOIN days ON date_key = submission_date_key"
        " WHERE date_key >= 20250701",
        folder,
    )
    assert all(0 <= probability <= 1 for _, probability in values(result))


def test_denial_model_beats_payer_denial_rate_baseline(spark, large, tmp_path):
    inputs = read_tables(spark, large, "claims", "patients", "payers", "providers")
    run = denial_risk.predict_denials(*inputs, str(tmp_path))

    adjudicated = inputs[0].filter("claim_status IN ('Paid', 'Partial Pay', 'Denied')")
    adjudicated = adjudicated.withColumn(
        "label", F.expr("double(claim_status = 'Denied')")
    )
    training = adjudicated.filter("submission_date_key BETWEEN 20240101 AND 20250630")
    denial_rates = training.groupBy("payer_key").agg(F.avg("label").alias("rate"))
    holdout = adjudicated.join(run.predictions, "claim_key").join(
        denial_rates, "payer_key"
    )
    baseline_auc = (
        denial_risk.area_under_roc(holdout, "rate", "label").first().area_under_roc
    )
    assert run.metrics.first().area_under_roc > baseline_auc + 0.03


def test_denial_model_trains_on_small_sample_without_label_leakage(
    spark, sample, tmp_path
):
    claims, *dimensions = read_tables(
        spark, sample, "claims", "patients", "payers", "providers"
    )
    run = denial_risk.predict_denials(claims, *dimensions, str(tmp_path / "plain"))
    assert run.metrics.first().area_under_roc > 0.58

    masked_claims = mask_outcomes(
        claims, "submission_date_key >= 20250701"
    ).repartition(5)
    masked_run = denial_risk.predict_denials(
        masked_claims, *dimensions, str(tmp_path / "blanked")
    )
    assert values(masked_run.predictions) == values(run.predictions)

    patients, payers, providers = dimensions
    claim_features = features.build_submission_features(
        claims, payers, providers, DEFAULT_CALENDAR, patients
    )
    saved_model = PipelineModel.load(str(tmp_path / "plain" / "model"))
    rescored = denial_risk.score_denial_risk(
        saved_model, claim_features.filter("submitted >= '2025-07-01'")
    )
    assert values(rescored, "claim_key", "denial_probability") == values(
        run.predictions
    )


def test_area_under_roc_counts_ties_as_half(spark):
    scored = make_df(
        spark, "score double, label double", [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]
    )
    assert values(denial_risk.area_under_roc(scored, "score", "label")) == [(4, 0.875)]


def test_delay_model_assigns_claim_level_prediction_to_every_recent_payment(
    spark, folder
):
    result = models.predict_days_to_payment(spark, folder)
    assert_matches_reference_query(
        result.select("payment_key", "claim_key"),
        "SELECT payment_key, claim_key FROM remits JOIN claims USING (claim_key)"
        " WHERE payment_date >= '2025-07-01'",
        folder,
    )
    predictions = set(values(result, "claim_key", "predicted_days"))
    assert len(predictions) == len(dict(predictions))
    assert all(math.isfinite(days) and days >= 0 for _, days in predictions)


@pytest.mark.parametrize("size", ["sample", "large"])
def test_delay_model_beats_median_baseline(spark, request, size, tmp_path):
    folder = request.getfixturevalue(size)
    payments, claims, *dimensions = read_tables(
        spark, folder, "payments", "claims", "payers", "providers"
    )
    masked_claims = mask_outcomes(claims, "true")
    metrics = payment_delay.predict_days_to_payment(
        payments, masked_claims, *dimensions, str(tmp_path)
    ).metrics.first()
    assert metrics.mean_absolute_error < 0.75 * metrics.baseline_error


def test_category_model_predicts_known_category_for_every_recent_denial(spark, folder):
    result = models.predict_denial_category(spark, folder)
    denials_sql = (
        "FROM remits JOIN claims USING (claim_key) WHERE denial_category <> ''"
    )
    assert_matches_reference_query(
        result.select("payment_key", "claim_key"),
        f"SELECT payment_key, claim_key {denials_sql} AND payment_date >= '2025-07-01'",
        folder,
    )
    training = open_tables(spark, folder)["payments"].filter(
        "payment_date < '2025-07-01'"
    )
    known_categories = {
        category for (category,) in values(training, "denial_category") if category
    }
    for category, confidence in values(result, "predicted_category", "confidence"):
        assert category in known_categories and 0 < confidence <= 1


@pytest.mark.parametrize("size", ["sample", "large"])
def test_category_model_beats_majority_class_baseline(spark, request, size, tmp_path):
    payments, claims, *dimensions = read_tables(
        spark,
        request.getfixturevalue(size),
        "payments",
        "claims",
        "patients",
        "payers",
        "providers",
    )
    masked_claims = mask_outcomes(claims, "true")
    run = denial_category.predict_denial_category(
        payments, masked_claims, *dimensions, str(tmp_path)
    )
    metrics = run.metrics.first()
    assert metrics.accuracy > metrics.baseline_accuracy + 0.10


@pytest.mark.parametrize(
    ("first_date", "expected"),
    [("2025-01-01", ("Late", 1.0)), ("2025-07-01", (None, None))],
)
def test_category_model_handles_one_or_zero_training_categories(
    spark, tmp_path, first_date, expected
):
    payments = table(
        spark,
        "payments",
        {"claim_key": 1, "payment_date": first_date, "denial_category": "Late"},
        {"claim_key": 1, "payment_date": "2025-08-01", "denial_category": "Other"},
    )
    other_tables = [
        table(spark, name, {}) for name in ("claims", "patients", "payers", "providers")
    ]
    run = denial_category.predict_denial_category(
        payments, *other_tables, str(tmp_path)
    )
    assert values(run.predictions)[-1] == (2, 1, *expected)


def test_forecast_covers_eight_weeks_per_payer(spark, folder):
    result = models.forecast_weekly_cash(spark, folder)
    assert_matches_reference_query(
        result.drop("forecast_paid"),
        """SELECT payer_key, DATE '2025-09-29' + 7 * unnest(range(8))::INTEGER AS week_start,
                  (SELECT coalesce(sum(paid_amount), 0) FROM remits JOIN claims c USING (claim_key)
                   WHERE c.payer_key = payers.payer_key
                     AND payment_date BETWEEN '2025-09-22' AND '2025-09-28') AS last_week_paid
           FROM payers""",
        folder,
    )
    assert all(
        math.isfinite(cash) and cash >= 0 for (cash,) in values(result, "forecast_paid")
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, large, tmp_path):
    payments, claims, payers = read_tables(spark, large, "payments", "claims", "payers")
    run = cash_forecast.forecast_weekly_cash(
        payments, claims, payers, str(tmp_path / "all")
    )
    metrics = run.metrics.first()
    assert metrics.absolute_error < 0.9 * metrics.baseline_error

    point_in_time_run = cash_forecast.forecast_weekly_cash(
        payments.filter("payment_date < '2025-09-29'"),
        mask_outcomes(claims.filter("submission_date_key < 20250929"), "true"),
        payers,
        str(tmp_path / "past"),
    )
    columns = ("payer_key", "week_start", "forecast_paid")
    assert values(point_in_time_run.predictions, *columns) == values(
        run.predictions, *columns
    )


def test_forecast_extrapolates_constant_cash_flow(spark, tmp_path):
    """A payer that is billed 100 weekly and pays 60 two weeks later is forecast at 60 per week."""
    mondays = [
        date.fromordinal(date(2025, 9, 29).toordinal() + 7 * week)
        for week in range(-20, 2)
    ]
    claims = [
        {
            "payer_key": 1,
            "submission_date_key": int(f"{day:%Y%m%d}"),
            "total_billed_amount": 100,
        }
        for day in mondays[:-2]
    ]
    payments = [
        {"claim_key": key, "payment_date": day, "paid_amount": 60}
        for key, day in enumerate(mondays[2:], start=1)
    ]
    run = cash_forecast.forecast_weekly_cash(
        table(spark, "payments", *payments),
        table(spark, "claims", *claims),
        table(spark, "payers", {}),
        str(tmp_path),
    )
    assert values(run.predictions, "forecast_paid") == [(60.0,)] * 8


def test_segmentation_converges_to_compact_clusters(spark, folder):
    with connect_duckdb(folder) as connection:
        counts = connection.sql(
            """SELECT provider_key, category, count(*) FROM (SELECT DISTINCT * FROM claim_lines)
               JOIN claims USING (claim_key) JOIN providers USING (provider_key)
               JOIN medical_codes ON code_key = procedure_code_key
               WHERE category IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    categories = sorted({category for _, category, _ in counts})
    line_counts = defaultdict(lambda: np.zeros(len(categories)))
    for provider, category, count in counts:
        line_counts[provider][categories.index(category)] = count
    profiles = {provider: row / row.sum() for provider, row in line_counts.items()}

    rows = values(models.segment_providers(spark, folder))
    members = defaultdict(list)
    for provider, _, segment, _ in rows:
        members[segment].append(provider)
    centroids = {
        min(group): np.mean([profiles[p] for p in group], axis=0)
        for group in members.values()
    }

    assert len(rows) == len(profiles) and len(centroids) <= 6
    for provider, line_count, segment, distance in rows:
        distances = {
            key: np.linalg.norm(profiles[provider] - centroid)
            for key, centroid in centroids.items()
        }
        assert line_count == line_counts[provider].sum()
        assert distance == pytest.approx(distances[segment])
        assert distance == pytest.approx(min(distances.values()))
    if sum(count for _, _, count in counts) >= 10_000:
        points = np.array(list(profiles.values()))
        assert (
            sum(row[3] ** 2 for row in rows)
            < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_segmentation_is_independent_of_input_partitioning(spark, sample):
    inputs = read_tables(
        spark, sample, "claim_lines", "claims", "providers", "medical_codes"
    )
    repartitioned = [df.repartition(3) for df in inputs]
    assert_same_rows(
        values(segments.segment_providers(*repartitioned)),
        values(segments.segment_providers(*inputs)),
    )


def test_every_claim_has_an_anomaly_score(spark, folder):
    result = models.unusual_claims(spark, folder)
    assert_matches_reference_query(
        result.select("claim_key"), "SELECT claim_key FROM claims", folder
    )
    for score, reason in values(result, "score", "main_reason"):
        assert math.isfinite(score) and score >= 0 and (reason is None) == (score == 0)


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    normal_line = {
        "procedure_code_key": 1,
        "diagnosis_code_key": 3,
        "units": 1,
        "charge_amount": 100,
    }
    anomalies = {
        "procedure": {"procedure_code_key": 2},
        "diagnosis": {"diagnosis_code_key": 4},
        "units": {"units": 40, "charge_amount": 4_000},
        "modifiers": {"modifier1": "ZZ"},
        "charge": {"charge_amount": 900},
    }
    overrides = [*anomalies.values(), *[{}] * 200]
    lines = [
        {**normal_line, **override, "claim_key": key}
        for key, override in enumerate(overrides, start=1)
    ]
    scored = unusual.detect_unusual_claims(
        table(spark, "claims", *[{"provider_key": 1}] * len(lines)),
        table(spark, "claim_lines", *lines),
        table(spark, "providers", {"specialty": "Skin"}),
        table(
            spark,
            "medical_codes",
            *({"code": c, "category": c, "base_charge": 100} for c in "ABCD"),
        ),
        str(tmp_path),
    )
    flagged = values(scored.filter("score > 0"), "claim_key", "main_reason")
    assert flagged == list(enumerate(anomalies, start=1))
