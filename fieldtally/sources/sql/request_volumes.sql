SELECT duns, start_date, end_date, count(item_pos) AS receipt_count, count(DISTINCT receipt_id) AS ticket_count
FROM ${$1} LEFT JOIN ${cleaned_receipts} ON ${is_requested}
GROUP BY ALL
