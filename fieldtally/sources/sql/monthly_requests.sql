SELECT duns, month::DATE AS start_date, least(last_day(month), DATE '2026-05-25') AS end_date
FROM (SELECT *, unnest(range(DATE '2025-01-01', DATE '2026-05-25', INTERVAL 1 MONTH)) AS month FROM parties)
WHERE party_type = 'supplier'
