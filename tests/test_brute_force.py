"""Compare iterative, approximate and pairwise queries with brute-force Python implementations."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from claimworks.operators import coding, graph, sampling, similarity
from claimworks.queries import analyses, with_shared_sql
from claimworks.sources.tables import read_tables
from tests.helpers import assert_same_rows, connect_duckdb, make_df, table, values


def query_duckdb(folder, statement):
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_sql(f"-- with: days\n{statement}")).fetchall()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_identity_groups_match_connected_components(spark, folder):
    edges = query_duckdb(
        folder,
        """WITH p AS (SELECT patient_key AS k, date_of_birth AS born,
                             nullif(lower(trim(COLUMNS('name|member|zip'), ' ')), '') FROM patients)
           SELECT a.k, b.k FROM p a JOIN p b USING (born, first_name)
           WHERE a.insurance_member_id = b.insurance_member_id
              OR a.last_name = b.last_name AND a.zip_code[:5] = b.zip_code[:5]""",
    )
    groups = find_connected_components(
        [key for (key,) in query_duckdb(folder, "SELECT patient_key FROM patients")],
        edges,
    )
    expected = [(key, min(group), len(group)) for key, group in groups.items()]
    assert_same_rows(values(analyses.patient_identity_groups(spark, folder)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(300)),
        *((leaf, 1500) for leaf in range(1000, 2000)),
        (-5, -5),
    ]
    components = defaultdict(set)
    df = graph.connected_components(
        make_df(spark, "source bigint, target bigint", edges)
    )
    for node, component in values(df):
        components[component].add(node)
    assert sorted(components.values(), key=len) == [
        {-5},
        set(range(300)),
        set(range(1000, 2000)),
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def find_similar_pairs(candidates):
    scored_pairs = (
        (a, b, edit_distance(name_a, name_b)) for a, b, name_a, name_b in candidates
    )
    return [pair for pair in scored_pairs if pair[2] <= 2]


@pytest.mark.parametrize("crowded_above", [0, 128])
def test_similar_patients_match_brute_force_pairs(spark, folder, crowded_above):
    candidates = query_duckdb(
        folder,
        """WITH p AS (SELECT patient_key AS k, date_of_birth AS born,
                             nullif(lower(trim(first_name, ' ')), '') || ' '
                                 || nullif(lower(trim(last_name, ' ')), '') AS name
                      FROM patients WHERE name IS NOT NULL AND born <> DATE '1900-01-01')
           SELECT a.k, b.k, a.name, b.name FROM p a JOIN p b USING (born) WHERE a.k < b.k""",
    )
    actual = similarity.find_similar_patients(
        *read_tables(spark, folder, "patients"), crowded_above
    )
    assert_same_rows(values(actual), find_similar_pairs(candidates))


@pytest.mark.parametrize("bucket_size", [256, 4])
def test_signature_blocking_finds_all_pairs_of_short_similar_names(
    spark, monkeypatch, bucket_size
):
    monkeypatch.setattr(similarity, "_NAMES_PER_BUCKET", bucket_size)
    rng = random.Random(3)

    def random_name():
        return "".join(rng.choices("abé😀", weights=(6, 3, 1, 1), k=rng.randint(1, 6)))

    names = [(random_name(), random_name()) for _ in range(400)]
    patients = table(
        spark,
        "patients",
        *(
            {"first_name": a, "last_name": b, "date_of_birth": "1980-05-05"}
            for a, b in names
        ),
    )
    full_names = enumerate(map(" ".join, names), start=1)
    expected = find_similar_pairs(
        (a, b, x, y) for (a, x), (b, y) in combinations(full_names, 2)
    )
    assert_same_rows(
        values(similarity.find_similar_patients(patients, crowded_above=0)), expected
    )


def test_identical_names_are_paired_once_across_tiles(spark):
    patient = {"first_name": "Ann", "last_name": "Lee", "date_of_birth": "1980-05-05"}
    pairs = similarity.find_similar_patients(
        table(spark, "patients", *[patient] * 1_200)
    )
    assert pairs.count() == pairs.distinct().count() == math.comb(1_200, 2)


def test_provider_page_rank_matches_power_iteration(spark, folder):
    visits = query_duckdb(
        folder,
        """SELECT patient_key, provider_key
           FROM claims JOIN providers USING (provider_key) JOIN days ON date_key = service_date_key
           WHERE patient_key IS NOT NULL ORDER BY patient_key, day, claim_key""",
    )
    edges = [(a[1], b[1]) for a, b in pairwise(visits) if a[0] == b[0] and a[1] != b[1]]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    providers = [
        key for (key,) in query_duckdb(folder, "SELECT provider_key FROM providers")
    ]
    score = {key: 1 / len(providers) for key in providers}
    for _ in range(20):
        dangling_mass = sum(score[key] for key in providers if not out_degree[key])
        contributions = {key: dangling_mass / len(providers) for key in providers}
        for source, target in edges:
            contributions[target] += score[source] / out_degree[source]
        score = {
            key: 0.15 / len(providers) + 0.85 * contributions[key] for key in providers
        }

    expected = [(key, in_degree[key], out_degree[key], score[key]) for key in providers]
    assert_same_rows(values(analyses.provider_flow_rank(spark, folder)), expected)


def test_page_rank_sums_to_one_without_dangling_nodes(spark):
    nodes = make_df(spark, "node bigint", [(1,), (2,), (3,)])
    edges = make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(1, 2, 1), (2, 1, 1), (3, 1, 4)],
    )
    scores = dict(values(graph.page_rank(nodes, edges, iterations=3, damping=0.85)))
    assert sum(scores.values()) == pytest.approx(1)
    assert scores[3] == pytest.approx(0.05)


def test_denial_factors_match_claim_level_fit(spark, folder):
    claims = query_duckdb(
        folder,
        """SELECT payer_key, provider_key, claim_status = 'Denied'
           FROM claims JOIN payers USING (payer_key) JOIN providers USING (provider_key)
           WHERE claim_status IN ('Paid', 'Partial Pay', 'Denied')""",
    )
    counterparties = defaultdict(list)
    denials = Counter()
    for payer, provider, is_denied in claims:
        pair = ("payer", payer), ("provider", provider)
        for party, counterparty in (pair, pair[::-1]):
            counterparties[party].append(counterparty)
            denials[party] += is_denied
    base_rate = sum(claim[2] for claim in claims) / max(len(claims), 1)
    factor = dict.fromkeys(counterparties, 1.0)
    for _ in range(15):
        for party in sorted(counterparties):
            expected_denials = base_rate * sum(
                factor[counterparty] for counterparty in counterparties[party]
            )
            factor[party] = (1 + denials[party]) / (1 + expected_denials)

    expected = [
        (*party, len(counterparties[party]), denials[party], factor[party])
        for party in counterparties
    ]
    assert_same_rows(values(analyses.adjusted_denial_factors(spark, folder)), expected)


def test_procedure_bundles_match_intersections_of_claim_sets(spark, folder):
    claims_by_procedure = defaultdict(set)
    for claim, procedure in query_duckdb(
        folder, "SELECT claim_key, procedure_code_key FROM claim_lines"
    ):
        if claim is not None and procedure is not None:
            claims_by_procedure[procedure].add(claim)
    baskets = set().union(*claims_by_procedure.values())

    def mine_itemsets(itemset, claims):
        if len(itemset) >= 2:
            expected_support = math.prod(
                len(claims_by_procedure[item]) / len(baskets) for item in itemset
            )
            lift = len(claims) / len(baskets) / expected_support
            yield ",".join(map(str, itemset)), len(itemset), len(claims), lift
        for candidate in claims_by_procedure:
            if len(itemset) < 5 and (not itemset or candidate > itemset[-1]):
                shared_claims = claims & claims_by_procedure[candidate]
                if len(shared_claims) >= max(5, len(baskets) / 1000):
                    yield from mine_itemsets([*itemset, candidate], shared_claims)

    assert_same_rows(
        values(analyses.procedure_bundles(spark, folder)),
        list(mine_itemsets([], baskets)),
    )


def test_bundles_respect_max_size_for_identical_large_claims(spark):
    lines = [
        {"claim_key": c, "procedure_code_key": p} for c in range(5) for p in range(40)
    ]
    bundles = coding.procedure_bundles(table(spark, "claim_lines", *lines), max_size=3)
    assert values(bundles.groupBy("set_size").count()) == [(2, 780), (3, 9880)]


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    observed = defaultdict(list)
    for payer, days, paid in query_duckdb(
        folder,
        """SELECT payer_key, days_to_payment, paid_amount FROM (SELECT DISTINCT * FROM payments)
           JOIN claims USING (claim_key) JOIN payers USING (payer_key)""",
    ):
        for measure, value in (("days_to_payment", days), ("paid_amount", paid)):
            if value is not None:
                observed[measure, payer].append(float(value))
                observed[measure, None].append(float(value))

    rows = values(analyses.approx_payment_percentiles(spark, folder))
    assert Counter(row[:2] for row in rows) == Counter(observed.keys())
    for measure, payer, count, *estimates in rows:
        sorted_values = sorted(observed[measure, payer])
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(sorted_values, estimate) / count <= quantile + 0.005
            assert bisect_right(sorted_values, estimate) / count >= quantile - 0.005


def test_approx_distinct_patients_are_within_tolerance_at_every_cube_level(
    spark, folder
):
    exact = query_duckdb(
        folder,
        """SELECT payer_key, month_start::VARCHAR, count(*), count(DISTINCT patient_key)
           FROM claims JOIN payers USING (payer_key) JOIN days ON date_key = service_date_key
           WHERE patient_key IS NOT NULL
           GROUP BY CUBE (payer_key, month_start) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row[3]
        for row in values(analyses.approx_distinct_patients(spark, folder))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.03, abs=1
    )


def test_audit_sample_meets_exact_quota_per_stratum(spark, folder):
    strata = query_duckdb(
        folder,
        """SELECT payer_key, claim_status, list(claim_key) FROM claims JOIN payers USING (payer_key)
           WHERE claim_status IN ('Paid', 'Partial Pay') GROUP BY ALL""",
    )
    sampled_keys = defaultdict(list)
    for key, payer, status, size, weight in values(
        analyses.claim_audit_sample(spark, folder)
    ):
        sampled_keys[payer, status, size, weight].append(key)

    assert len(sampled_keys) == len(strata)
    for payer, status, keys in strata:
        quota = min(len(keys), max(30, math.ceil(len(keys) / 100)))
        sample = sampled_keys[payer, status, len(keys), len(keys) / quota]
        assert len(sample) == len(set(sample) & set(keys)) == quota


def test_audit_sample_is_uniform_deterministic_and_seed_dependent(spark):
    claims = spark.range(200_001).selectExpr(
        "id AS claim_key", "1L AS payer_key", "'Paid' AS claim_status"
    )
    payers = table(spark, "payers", {})

    def sample_claim_keys(df, seed):
        return [
            key
            for (key,) in values(
                sampling.sample_claims_for_audit(df, payers, seed), "claim_key"
            )
        ]

    sample = sample_claim_keys(claims, 42)
    assert len(sample) == 2_001
    assert sum(sample) / len(sample) == pytest.approx(100_000, rel=0.05)
    assert sample_claim_keys(claims.repartition(5), 42) == sample
    assert len(set(sample_claim_keys(claims, 43)) & set(sample)) < 100
