WITH counted AS (
    SELECT *, claim_status = 'Denied' AS denied FROM claims
    WHERE claim_status IN ('Paid', 'Partial Pay', 'Denied')
), traits AS (
    SELECT DISTINCT * FROM (
        SELECT claim_key, denied, unnest([
            'payer=' || payer_key, 'provider=' || provider_key, 'location=' || location_key,
            'procedure=' || procedure_code_key, 'diagnosis=' || diagnosis_code_key,
            if(coalesce(prior_auth_number, '') = '', 'no_auth', NULL)
        ]) AS trait
        FROM counted LEFT JOIN claim_lines USING (claim_key)
    ) WHERE trait IS NOT NULL
), pairs AS (
    SELECT claim_key, a.denied, a.trait AS one, b.trait AS two
    FROM traits a JOIN traits b USING (claim_key) WHERE a.trait < b.trait
), held AS (
    SELECT []::VARCHAR[] AS members, denied FROM counted
    UNION ALL SELECT [trait], denied FROM traits
    UNION ALL SELECT [one, two], denied FROM pairs
    UNION ALL SELECT [one, two, trait], pairs.denied
    FROM pairs JOIN traits USING (claim_key) WHERE two < trait
), rated AS (
    SELECT members, count(*) AS claim_count, count(*) FILTER (denied) AS denied_claims
    FROM held GROUP BY members HAVING 1000 * count(*) >= (SELECT count(*) FROM counted)
)
SELECT array_to_string(p.members, ',') AS pattern, len(p.members)::INTEGER AS trait_count,
       p.claim_count, p.denied_claims, p.denied_claims / p.claim_count AS denial_rate,
       max(part.denied_claims / part.claim_count) AS base_rate
FROM rated p
JOIN rated part ON len(part.members) < len(p.members) AND list_has_all(p.members, part.members)
WHERE p.denied_claims >= 5
GROUP BY p.members, p.claim_count, p.denied_claims
HAVING bool_and(4 * p.denied_claims * part.claim_count >= 5 * part.denied_claims * p.claim_count)
