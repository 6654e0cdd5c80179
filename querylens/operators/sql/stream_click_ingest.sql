-- Each distinct click once.
SELECT DISTINCT * FROM click_events
