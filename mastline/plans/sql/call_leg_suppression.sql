-- uses: surviving_calls
SELECT subscriber, id, record_id, rec_type, start_time, end_time, duration FROM surviving_calls
