CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN try_cast(round(try_cast(trim($1) AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2))
END
