-- (repo_id, repo_name) pairs of repos stored under two or more names.
WITH pairs AS (
    SELECT repo_id, repo_name, count(*) AS events, min(created_at) AS first_seen,
           max(created_at) AS last_seen
    FROM gh_events GROUP BY repo_id, repo_name
),
named AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS names FROM pairs)
SELECT repo_id, repo_name, CAST(events AS BIGINT) AS events, first_seen, last_seen,
       CAST(names AS BIGINT) AS names
FROM named WHERE names >= 2
