-- uses: checked_details
SELECT * FROM checked_details WHERE reason IS NULL
