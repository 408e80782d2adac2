-- Each valid counterparty line as a fragment, once with all ratings and once with those known in its month.
-- uses: escaped_lines
WITH dated AS (
    SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS delivery_month FROM escaped_lines
), parents AS (
    SELECT *, unnest([false, true]) AS as_of_month FROM dated WHERE feed = 'counterparty_lines'
), nested AS (
    SELECT *, coalesce((
        SELECT list(format(
            '<rating><type>{}</type><grade>{}</grade><validFrom>{}</validFrom><validTill>{}</validTill></rating>',
            r.escaped[2], r.escaped[3], r.escaped[4], r.escaped[5]) ORDER BY r.tokens[2:5])
        FROM dated r
        WHERE r.feed = 'rating_lines' AND r.id = p.id AND (NOT p.as_of_month OR r.delivery_month <= p.delivery_month)
    ), []) AS items
    FROM parents p
)
SELECT as_of_month, delivery_month, received_at, tokens, id, len(items) AS rating_count,
       format('<counterparty><id>{}</id><name>{}</name><type>{}</type>{}</counterparty>',
              escaped[1], escaped[2], escaped[3],
              CASE WHEN len(items) = 0 THEN '<ratings/>'
                   ELSE '<ratings>' || array_to_string(items, '') || '</ratings>' END) AS xml
FROM nested
