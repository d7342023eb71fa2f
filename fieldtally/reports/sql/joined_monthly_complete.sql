SELECT coalesce(i.supplier, t.supplier) AS supplier,
       coalesce(i.month, t.month) AS month,
       coalesce(i.submission_type, t.submission_source) AS submission_type,
       invoice_count, invoice_amount, ticket_count, ticket_amount
FROM ${invoice_monthly} i
FULL JOIN ${ticket_monthly_scorecard} t
       ON i.supplier IS NOT DISTINCT FROM t.supplier
      AND i.month IS NOT DISTINCT FROM t.month
      AND i.submission_type IS NOT DISTINCT FROM t.submission_source
