SELECT * EXCLUDE (label) REPLACE (
    label AS submission_type,
    if(label <> submission_type, TIMESTAMPTZ '2026-06-01 00:00:00+00', last_updated) AS last_updated
)
FROM (
    SELECT *, CASE submission_type IN ('B2B', 'AUTO') WHEN true THEN 'AUTO' WHEN false THEN 'Direct Entry' END AS label
    FROM invoices
)
