WITH RECURSIVE pairs AS (
    SELECT duns, nullif(name, '') AS name
    FROM (SELECT duns, name FROM parties
          UNION SELECT supplier_duns, supplier FROM tickets
          UNION SELECT buyer_duns, buyer FROM tickets)
    WHERE duns IS NOT NULL
), reached(origin, duns) AS (
    SELECT duns, duns FROM pairs
    UNION
    SELECT origin, there.duns FROM reached JOIN pairs here USING (duns) JOIN pairs there USING (name)
)
SELECT origin AS duns, min(pairs.duns) AS group_id,
       count(DISTINCT pairs.duns) AS group_size, count(DISTINCT name) AS name_count
FROM reached JOIN pairs USING (duns)
GROUP BY origin
