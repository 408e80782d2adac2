-- uses: parent_keys
SELECT k.parent_feed AS feed, parent_key,
       count(*) FILTER (k.feed = k.parent_feed) AS line_count,
       count(DISTINCT tokens[2:3]) FILTER (k.feed = k.parent_feed) AS variant_count,
       count(*) FILTER (k.feed <> k.parent_feed) AS child_count,
       (line_count - 1) * child_count AS extra_children
FROM parent_keys k
GROUP BY k.parent_feed, parent_key
HAVING line_count > 1
