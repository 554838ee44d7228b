-- uses: fix_opening
SELECT * FROM fix_opening
