-- (repo_id, repo_name) groups with at least 500 star rows.
SELECT repo_id, repo_name, CAST(count(*) AS BIGINT) AS total_stars
FROM funnel_events WHERE event_type = 'WatchEvent'
GROUP BY repo_id, repo_name HAVING count(*) >= 500
