-- uses: logged_windows
SELECT report_name, report_time, flag,
       nullif(concat_ws(',', if(data_at IS NULL, NULL, 'data'), if(location_at IS NULL, NULL, 'location'),
                        if(voice_at IS NULL, NULL, 'voice')), '') AS feeds,
       if(flag = 111, 'READY', 'WAIT') AS status
FROM logged_windows
