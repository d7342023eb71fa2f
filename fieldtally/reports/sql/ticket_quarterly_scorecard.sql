SELECT supplier, quarter, submission_source, tickets AS ticket_count, amount AS ticket_amount,
       ${rounded_ratio creation_tenths tickets*10} AS avg_submission_lag_days,
       ${rounded_ratio approval_tenths tickets*10} AS avg_approved_days,
       cancellations AS canceled, ${rounded_ratio cancellations*100 tickets} AS canceled_pct,
       disputes AS disputed, ${rounded_ratio disputes*100 tickets} AS disputed_pct,
       undisputed AS approved_without_dispute,
       ${rounded_ratio undisputed*100 tickets} AS approved_without_dispute_pct
FROM (
    SELECT supplier, date_trunc('quarter', month)::DATE AS quarter, submission_source,
           sum(ticket_count)::BIGINT AS tickets,
           sum(ticket_amount)::DECIMAL(22, 2) AS amount,
           sum((avg_submission_lag_days * 10)::BIGINT * ticket_count) AS creation_tenths,
           sum((avg_approved_days * 10)::BIGINT * ticket_count) AS approval_tenths,
           sum(canceled)::BIGINT AS cancellations,
           sum(disputed)::BIGINT AS disputes,
           sum(approved_without_dispute)::BIGINT AS undisputed
    FROM ${ticket_monthly_scorecard}
    GROUP BY ALL
)
