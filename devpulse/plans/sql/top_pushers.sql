-- Top 5 pushers by distinct pushes for each of the 50 busiest PR repos.
WITH counts AS (
    SELECT repo_id, repo_name, count(*) AS pr_count
    FROM gh_events WHERE event_type = 'PullRequestEvent'
    GROUP BY repo_id, repo_name
),
top_ids AS (
    SELECT DISTINCT repo_id FROM (
        SELECT repo_id FROM counts
        ORDER BY pr_count DESC, repo_id ASC, repo_name COLLATE "C" ASC LIMIT 50)
),
per_pusher AS (
    SELECT c.repo_id, c.pusher_login, count(DISTINCT c.event_id) AS push_count
    FROM push_commits c WHERE c.repo_id IN (SELECT repo_id FROM top_ids)
    GROUP BY c.repo_id, c.pusher_login
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repo_id
        ORDER BY push_count DESC, pusher_login COLLATE "C" ASC) AS pusher_rank
    FROM per_pusher
)
SELECT repo_id, pusher_login, CAST(push_count AS BIGINT) AS push_count,
       CAST(pusher_rank AS INTEGER) AS pusher_rank
FROM ranked WHERE pusher_rank <= 5
