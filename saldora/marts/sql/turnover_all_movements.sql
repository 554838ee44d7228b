-- uses: movements_with_rate
SELECT * EXCLUDE (rate) FROM movements_with_rate
