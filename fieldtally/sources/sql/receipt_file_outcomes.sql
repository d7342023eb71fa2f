SELECT *,
       CASE WHEN NOT json_valid(body) THEN 'broken'
            WHEN json(body)::VARCHAR IN ('null', '[]', '{}') THEN 'empty'
            WHEN json_type(body) <> 'ARRAY' THEN 'broken'
            WHEN list_distinct(json_type(body, '$[*]')) = ['OBJECT'] THEN 'readable'
            ELSE 'broken' END AS outcome
FROM receipt_files
