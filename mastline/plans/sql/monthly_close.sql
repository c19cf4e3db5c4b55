-- uses: monthly_call_quality, month_completeness
SELECT * FROM monthly_call_quality q
WHERE mmonth = TIMESTAMP '2024-02-01'
  AND 2 = (SELECT count(*) FROM month_completeness m
           WHERE m.mmonth = q.mmonth AND is_complete AND field_name IN ('status_calls', 'status_zerocalls'))
