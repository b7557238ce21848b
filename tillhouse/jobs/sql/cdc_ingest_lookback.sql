-- A lookback can move a cursor back, so each run is spelled out.
WITH bronze_1 AS (
    SELECT *, NULL::VARCHAR AS stored, NULL::TIMESTAMP AS cursor FROM seen_rows WHERE run = 1
), taken_2 AS (
    SELECT s.*, b.content AS stored, cursor
    FROM seen_rows s
    LEFT JOIN (SELECT table_name, max(updated_at) AS cursor FROM bronze_1 GROUP BY ALL) USING (table_name)
    LEFT JOIN (SELECT table_name, id, content FROM bronze_1) b USING (table_name, id)
    WHERE s.run = 2 AND (cursor IS NULL OR s.updated_at > cursor - INTERVAL 72 HOURS)
), bronze_2 AS (
    SELECT DISTINCT ON (table_name, id) * FROM (FROM bronze_1 UNION ALL FROM taken_2) ORDER BY run DESC
), taken_3 AS (
    SELECT s.*, b.content AS stored, cursor
    FROM seen_rows s
    LEFT JOIN (SELECT table_name, max(updated_at) AS cursor FROM bronze_2 GROUP BY ALL) USING (table_name)
    LEFT JOIN (SELECT table_name, id, content FROM bronze_2) b USING (table_name, id)
    WHERE s.run = 3 AND (cursor IS NULL OR s.updated_at > cursor - INTERVAL 72 HOURS)
), taken AS (
    FROM bronze_1 UNION ALL FROM taken_2 UNION ALL FROM taken_3
)
SELECT r.run_at, r.table_name,
       count(id) FILTER (t.run = r.run AND stored IS NULL) AS inserted,
       count(id) FILTER (t.run = r.run AND stored != content) AS changed,
       count(id) FILTER (t.run = r.run AND stored = content) AS unchanged,
       count(id) FILTER (t.run = r.run AND stored IS DISTINCT FROM content AND updated_at <= cursor) AS recovered,
       count(DISTINCT id) AS bronze_rows
FROM table_runs r LEFT JOIN taken t ON t.table_name = r.table_name AND t.run <= r.run
GROUP BY ALL
