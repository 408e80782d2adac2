-- uses: load_counterparties
WITH RECURSIVE borne AS (
    SELECT DISTINCT counterparty_id,
           trim(regexp_replace(translate(counterparty_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM (SELECT * FROM counterparties UNION ALL SELECT * FROM load_counterparties)
), reached AS (
    SELECT DISTINCT counterparty_id, counterparty_id AS other FROM borne
    UNION
    SELECT r.counterparty_id, b.counterparty_id
    FROM reached r JOIN borne a ON a.counterparty_id = r.other JOIN borne b ON b.name = a.name AND b.name <> ''
)
SELECT counterparty_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY counterparty_id
