-- CSV cannot tell empty text from null.
-- uses: f101_report
SELECT * REPLACE (nullif(chapter, '') AS chapter, nullif(characteristic, '') AS characteristic)
FROM f101_report
