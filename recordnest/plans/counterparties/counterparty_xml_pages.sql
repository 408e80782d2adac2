-- uses: escaped_lines
WITH numbered AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY tokens[2:5]) - 1 AS number,
           format('<rating><type>{}</type><grade>{}</grade><validFrom>{}</validFrom><validTill>{}</validTill></rating>',
                  escaped[2], escaped[3], escaped[4], escaped[5]) AS item
    FROM escaped_lines
    WHERE feed = 'rating_lines'
), pages AS (
    SELECT id, (number // 100 + 1)::INTEGER AS page, (count(*) OVER (PARTITION BY id))::INTEGER AS page_count,
           count(*) AS rating_count, '<ratings>' || string_agg(item, '' ORDER BY number) || '</ratings>' AS items
    FROM numbered
    GROUP BY id, page
)
SELECT id, coalesce(page, 1) AS page, coalesce(page_count, 1) AS page_count, coalesce(rating_count, 0) AS rating_count,
       format('<counterparty><id>{}</id><name>{}</name><type>{}</type>', escaped[1], escaped[2], escaped[3])
           || format('<page>{}</page><pageCount>{}</pageCount>', coalesce(page, 1), coalesce(page_count, 1))
           || coalesce(items, '<ratings/>') || '</counterparty>' AS xml
FROM escaped_lines LEFT JOIN pages USING (id)
WHERE feed = 'counterparty_lines'
