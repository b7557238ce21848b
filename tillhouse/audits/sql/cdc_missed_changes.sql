WITH taken AS (
    SELECT * FROM seen_rows s
    WHERE updated_at > (
        SELECT coalesce(max(updated_at), '-infinity') FROM seen_rows e
        WHERE e.table_name = s.table_name AND e.run < s.run
    )
), bronze AS (
    SELECT DISTINCT ON (table_name, id) * FROM taken ORDER BY run DESC
)
SELECT table_name, id AS row_id, if(b.content IS NULL, 'missing', 'stale') AS problem,
       s.updated_at AS source_updated_at, b.updated_at AS bronze_updated_at
FROM seen_rows s LEFT JOIN bronze b USING (table_name, id)
WHERE s.run = 3 AND s.content IS DISTINCT FROM b.content
