-- events: caught_up_events
SELECT * EXCLUDE (history_rows) FROM account_overview
