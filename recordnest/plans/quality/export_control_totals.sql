-- uses: split_lines, parent_keys
WITH partnered AS (
    SELECT feed, feed = parent_feed AS is_parent,
           count(*) OVER (PARTITION BY parent_feed, parent_key)
               - count(*) OVER (PARTITION BY parent_feed, parent_key, feed = parent_feed) AS partners
    FROM parent_keys
)
SELECT name AS feed,
       (SELECT count(*) FROM split_lines WHERE feed = name) AS line_count,
       (SELECT count(reason) FROM split_lines WHERE feed = name) AS bad_count,
       (SELECT count(*) FROM partnered WHERE feed = name AND partners = 0) AS unmatched_count,
       (SELECT coalesce(sum(CASE WHEN is_parent THEN 1 ELSE partners END), 0)::BIGINT
        FROM partnered WHERE feed = name) AS exported_count
FROM unnest(['counterparty_lines', 'rating_lines', 'person_lines', 'knowledge_lines', 'interest_lines']) feeds(name)
