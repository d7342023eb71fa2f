CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
     THEN timezone('UTC', try_cast(left($1, 19) AS TIMESTAMP)
                          + to_seconds(regexp_matches($1, '\.[5-9]')::INT)
                          - to_minutes(CASE substr($1, 20)[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                                       * coalesce(try_cast($1[-5:-4] AS INT) * 60 + try_cast($1[-2:] AS INT), 0)))
END
