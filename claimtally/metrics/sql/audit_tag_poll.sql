SELECT * FROM tag_events
