-- Sound feed events whose user and campaign are stored.
SELECT * FROM ${sound_ad_events} SEMI JOIN users USING (user_id) SEMI JOIN campaigns USING (campaign_id)
