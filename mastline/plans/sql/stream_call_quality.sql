-- uses: monthly_call_quality
SELECT * FROM monthly_call_quality
