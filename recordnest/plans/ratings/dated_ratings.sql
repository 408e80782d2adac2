-- The stored ratings with the real dates that their validity texts name, if they do.
SELECT *,
       CASE WHEN length(valid_from) = 10 AND try_cast(valid_from AS DATE)::VARCHAR = valid_from
            THEN try_cast(valid_from AS DATE) END AS first_day,
       CASE WHEN length(valid_till) = 10 AND try_cast(valid_till AS DATE)::VARCHAR = valid_till
            THEN try_cast(valid_till AS DATE) END AS last_day
FROM ratings
