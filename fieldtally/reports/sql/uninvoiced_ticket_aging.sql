SELECT supplier, buyer,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61_to_90'
            WHEN age > 30 THEN '31_to_60' ELSE 'up_to_30' END AS age_band,
       count(*) AS ticket_count, sum(total_amount)::DECIMAL(22, 2) AS ticket_amount
FROM (SELECT *, ${whole_days approved_timestamp '2026-03-02'::TIMESTAMP} AS age FROM tickets)
WHERE ticket_status = 'APPROVED'
  AND invoice_number IS NULL
  AND receipt_id NOT IN (SELECT receipt_id FROM invoice_links WHERE invoice_number <> '')
GROUP BY ALL
