-- uses: checked_counts
SELECT * FROM checked_counts WHERE reason IS NULL
