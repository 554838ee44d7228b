SELECT * EXCLUDE (loaded_at), count(*) AS copies, count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ft_posting_f
GROUP BY ALL
HAVING count(*) > 1
