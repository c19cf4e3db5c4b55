-- uses: undoubled_calls
SELECT record_id, subscriber, start_time, msc, rec_type, called_number, duration FROM undoubled_calls
