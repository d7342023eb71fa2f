WITH candidates AS (
    SELECT fetched_at, supplier_duns, item_pos, unnest([supplier_duns, buyer_duns]) AS duns,
           unnest([supplier, buyer]) AS name, unnest(['supplier', 'buyer']) AS party_type
    FROM ${valid_receipts}
)
SELECT duns, name, party_type, false AS is_new FROM parties
UNION ALL
(SELECT DISTINCT ON (duns) duns, name, party_type, true
 FROM candidates ANTI JOIN parties USING (duns)
 WHERE duns IS NOT NULL AND name IS NOT NULL
 ORDER BY fetched_at, supplier_duns, party_type DESC, item_pos)
