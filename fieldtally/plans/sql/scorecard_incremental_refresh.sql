WITH loaded AS MATERIALIZED ${loaded_tickets newest},
     published AS MATERIALIZED ${ticket_monthly_scorecard},
     refreshed AS (WITH tickets AS (FROM loaded) FROM ${ticket_monthly_scorecard})
SELECT supplier, month, submission_source,
       if(EXISTS (FROM published p
                  WHERE p.supplier IS NOT DISTINCT FROM changed.supplier
                    AND p.month IS NOT DISTINCT FROM changed.month
                    AND p.submission_source IS NOT DISTINCT FROM changed.submission_source),
          'update', 'insert') AS change,
       * EXCLUDE (supplier, month, submission_source)
FROM (FROM refreshed EXCEPT FROM published) changed
