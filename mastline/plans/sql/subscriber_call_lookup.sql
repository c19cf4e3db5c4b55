-- uses: described_calls
-- swaps: chosen_records = looked_up_records
SELECT * FROM described_calls
