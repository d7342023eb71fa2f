SELECT duns, DATE '2026-05-25' - 7 AS start_date, NULL::DATE AS end_date FROM parties WHERE party_type = 'supplier'
