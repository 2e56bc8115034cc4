-- Delivered files reconciled against the manifest.
WITH l AS (
    SELECT source_file, CAST(count(DISTINCT line_no) AS BIGINT) AS landed_lines, CAST(count(*) AS BIGINT) AS nrows,
           min(batch_id) AS line_batch
    FROM weekly_feed GROUP BY 1
)
SELECT COALESCE(f.source_file, l.source_file) AS source_file, COALESCE(f.batch_id, l.line_batch) AS batch_id,
       f.declared_lines, COALESCE(l.landed_lines, 0) AS landed_lines,
       COALESCE(l.nrows, 0) - COALESCE(l.landed_lines, 0) AS repeated_lines,
       CASE WHEN COALESCE(l.landed_lines, 0) = 0 THEN 'missing'
            WHEN f.declared_lines IS NULL THEN 'unlisted'
            WHEN l.landed_lines < f.declared_lines THEN 'short'
            WHEN l.landed_lines > f.declared_lines THEN 'over' ELSE 'complete' END AS status
FROM feed_files f FULL JOIN l ON l.source_file = f.source_file
