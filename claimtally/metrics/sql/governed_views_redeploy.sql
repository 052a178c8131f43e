SELECT metric_view, count(DISTINCT event_id) AS event_count, count(DISTINCT tag_key) AS tag_count,
       count(DISTINCT securable_name) AS securable_count, max(event_time) AS last_event_time
FROM tag_events LEFT JOIN tag_view_map USING (tag_key) GROUP BY metric_view
