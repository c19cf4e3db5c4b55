-- uses: surviving_calls, call_sequence_features, cdr_enrich, call_alarm_overlap, call_site_problems
SELECT s.subscriber, s.id, e.msc, e.msisdn, f.prev_b_num, s.rec_type, s.start_time, s.end_time,
       e.imei, e.imsi, e.model, s.duration, s.called_number, s.number_c, s.cause_for_termination,
       e.thelac, e.cellid, s.first_lac, s.first_cellid, e.category, e.longitude, e.latitude, e.site_id,
       e.bs_type, e.bs_band, e.description_full, e.band, a.alarms, p.problem_desc_short, p.problem_desc,
       f.unix_time, f.weight
FROM surviving_calls s
JOIN call_sequence_features f ON f.subscriber = s.subscriber AND f.id = s.id
JOIN (SELECT DISTINCT * FROM cdr_enrich) e ON e.record_id = s.record_id
JOIN (SELECT DISTINCT * FROM call_alarm_overlap) a ON a.record_id = s.record_id
JOIN (SELECT DISTINCT * FROM call_site_problems) p ON p.record_id = s.record_id
