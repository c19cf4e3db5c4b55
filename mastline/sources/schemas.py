"""Explicit schemas for the input tables. Schemas are never inferred from the files."""

SCHEMAS = {
    # Call detail records (CDRs) from voice switches. One call may produce several records.
    "cdrs": """
        record_id bigint, msisdn string, event_date timestamp_ntz, rec_type int, exchange_id string,
        calling_number string, called_number string, orig_calling_number string,
        forwarding_number string, forwarded_to_number string,
        calling_imei string, called_imei string, forwarding_imei string,
        calling_imsi string, called_imsi string, forwarding_imsi string,
        mcz_duration bigint, az_duration bigint, lac bigint, cellid bigint,
        forwarding_first_lac bigint, forwarding_first_ci bigint,
        calling_subs_first_lac bigint, calling_subs_first_ci bigint,
        cause_for_termination string, loaded_at timestamp_ntz""",
    # Location updates.
    "locations": """
        record_id bigint, msisdn string, imei string, lac bigint, cellid bigint,
        date_occurrence timestamp_ntz, loaded_at timestamp_ntz""",
    # Data sessions.
    "sessions": """
        record_id bigint, msisdn string, lac bigint, cellid bigint,
        open_time timestamp_ntz, loaded_at timestamp_ntz""",
    # Customer complaints, with raw, manually entered coordinates.
    "complaints": """
        inquiry_id bigint, site_id bigint, latitude string, longitude string,
        registration_date timestamp_ntz""",
    # Completed feeds, queued tasks, running jobs and job results, distinguished by entry_kind.
    "task_log": """
        entry_id bigint, entry_kind string, report_name string, report_time timestamp_ntz, flag int,
        job_prefix string, status string, job_name string, logged_at timestamp_ntz""",
    # Antenna sectors, one row per (lac, cell_id).
    "cells": """
        site_id bigint, lac bigint, cell_id bigint, bs_type string, band string,
        latitude double, longitude double, azimuth double, width double, avg_ms_bs_distance double""",
    # Handset models, one row per tac.
    "devices": "tac string, device_type string, marketing_name string, model_name string, band string",
    # Call termination causes, one row per clearcode.
    "clear_codes": "clearcode string, category string, description_full string",
    # Site outages. A secondary system may supply the stop time when the primary one does not.
    "alarms": """
        site_id bigint, alarm_time_start timestamp_ntz, alarm_time_stop timestamp_ntz,
        prdv_time_stop_webmap timestamp_ntz""",
    # Known site problems. The row with index 0 and no site holds the "no known problem" descriptions.
    "site_problems": "site bigint, problem_index bigint, problem_desc_short string, problem_desc string",
    # Geographic bounding boxes with their business priority.
    "grid": "box_label string, lat1 double, lat2 double, lon1 double, lon2 double, color_priority bigint",
    # Control table for daily loads.
    "load_days": """
        dday timestamp_ntz, status_calls string, status_zerocalls string,
        is_stats_merged string, is_stats_transfered string""",
}

# Event-time column for each of the three traffic feeds.
FEED_TIMES = {
    "locations": "date_occurrence",
    "sessions": "open_time",
    "cdrs": "event_date",
}
