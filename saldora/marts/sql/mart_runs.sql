-- The spans of booking days for which the marts are built, and by when postings must be loaded.
SELECT run, first_day::DATE AS first_day, last_day::DATE AS last_day, cut_off::TIMESTAMP AS cut_off
FROM (VALUES
    ('month', '2018-01-01', '2018-01-31', NULL),
    ('month as closed', '2018-01-01', '2018-01-31', '2018-02-01'),
    ('two months', '2018-01-01', '2018-02-28', NULL),
    ('quarter', '2018-01-01', '2018-03-31', NULL),
    ('all days', NULL, NULL, NULL),
    ('all days as closed', NULL, NULL, '2018-04-01')
) AS runs (run, first_day, last_day, cut_off)
