-- uses: split_lines
SELECT feed, file_name, count(*) AS line_count, count(reason) AS bad_count, count(reason) = 0 AS accepted,
       min(raw_line) FILTER (reason IS NOT NULL) AS example_line,
       CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS loaded_count
FROM split_lines
GROUP BY feed, file_name
