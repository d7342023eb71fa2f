CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') THEN try_cast($1 AS DATE) END
