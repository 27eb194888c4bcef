SELECT user_id, session_start, session_end, total_impressions, total_clicks FROM ${user_sessions}
