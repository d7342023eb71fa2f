-- levenshtein counts bytes, so each character of a pair is first replaced by a one-byte stand-in.
WITH unknown AS (
    SELECT ${stripped written} AS name, count(*) AS mentions
    FROM (SELECT unnest([supplier, buyer]) AS written FROM invoices)
    GROUP BY ALL
), wanted AS MATERIALIZED (
    FROM unknown ANTI JOIN parties USING (name) WHERE name NOT IN ('', 'UNKNOWN_BUYER')
), compared AS (
    SELECT w.name, p.duns, p.name AS party_name,
           array_to_string(list_distinct(regexp_extract_all(lower(w.name || p.name), '[^ -~]')), '') AS wide,
           array_to_string([chr(code::INT) FOR code IN range(1, 32)], '') AS narrow,
           levenshtein(translate(lower(w.name), wide, narrow), translate(lower(p.name), wide, narrow))::INT AS distance
    FROM wanted w JOIN parties p ON abs(length(w.name) - length(p.name)) <= 2
)
SELECT DISTINCT ON (name) name, mentions, duns AS suggested_duns, party_name AS suggested_name, distance
FROM wanted LEFT JOIN (FROM compared WHERE distance <= 2) USING (name)
ORDER BY distance, duns DESC
