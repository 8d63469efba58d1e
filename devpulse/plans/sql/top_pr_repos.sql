-- The 50 (repo_id, repo_name) groups with the most pull request events, ranked.
WITH counts AS (
    SELECT repo_id, repo_name, count(*) AS pr_count
    FROM gh_events WHERE event_type = 'PullRequestEvent'
    GROUP BY repo_id, repo_name
),
ranked AS (
    SELECT repo_id, repo_name, pr_count,
           row_number() OVER (ORDER BY pr_count DESC, repo_id ASC, repo_name COLLATE "C" ASC) AS pr_rank
    FROM counts
)
SELECT repo_id, repo_name, CAST(pr_count AS BIGINT) AS pr_count, CAST(pr_rank AS INTEGER) AS pr_rank
FROM ranked WHERE pr_rank <= 50
