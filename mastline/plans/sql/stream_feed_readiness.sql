-- uses: logged_windows
SELECT report_name, report_time, flag, if(flag = 111, 'READY', 'WAIT') AS status,
       if(flag = 111, greatest(data_at, location_at, voice_at), NULL) AS ready_at
FROM logged_windows
