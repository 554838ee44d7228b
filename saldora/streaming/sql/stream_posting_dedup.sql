SELECT DISTINCT * EXCLUDE (loaded_at) FROM ft_posting_f
