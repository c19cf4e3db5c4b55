-- uses: described_calls
-- swaps: chosen_records = period_records
SELECT * FROM described_calls
