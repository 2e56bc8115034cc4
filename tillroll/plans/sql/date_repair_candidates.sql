-- Proposed week for a store's single unparsed-date row, checked against neighbours.
WITH g AS (SELECT store_id, min(missing_date) AS proposed_date FROM cadence_gaps GROUP BY 1 HAVING count(*) = 1),
u AS (
    SELECT store_id, min(source_file) AS source_file, min(line_no) AS line_no, min(cpi) AS cpi,
           min(unemployment_rate) AS unemployment_rate
    FROM stage_sales WHERE store_id IS NOT NULL AND partition_date IS NULL GROUP BY 1 HAVING count(*) = 1
),
k AS (SELECT * FROM stage_sales WHERE store_id IS NOT NULL AND partition_date IS NOT NULL)
SELECT g.store_id, g.proposed_date, u.source_file, u.line_no,
       (u.cpi BETWEEN least(b.cpi, a.cpi) AND greatest(b.cpi, a.cpi))
       AND (u.unemployment_rate BETWEEN least(b.unemployment_rate, a.unemployment_rate)
                                    AND greatest(b.unemployment_rate, a.unemployment_rate)) AS corroborated
FROM g JOIN u USING (store_id)
LEFT JOIN k b ON b.store_id = g.store_id AND b.partition_date = g.proposed_date - 7
LEFT JOIN k a ON a.store_id = g.store_id AND a.partition_date = g.proposed_date + 7
