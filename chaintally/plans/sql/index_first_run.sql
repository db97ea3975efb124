-- events: new_token_events
SELECT * FROM account_overview
