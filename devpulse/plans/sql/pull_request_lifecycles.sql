-- Each pull request's author, merger, state and time to merge, found by ranking its events.
WITH pr AS (
    SELECT repo_id, pr_number, created_at, pr_action, actor_login, pr_author_login,
           coalesce(pr_merged, FALSE) AS merged
    FROM gh_events
    WHERE event_type = 'PullRequestEvent' AND pr_number IS NOT NULL
),
authors AS (
    SELECT repo_id, pr_number, pr_author_login AS author
    FROM pr WHERE pr_author_login IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, pr_number ORDER BY created_at, pr_author_login) = 1
),
mergers AS (
    SELECT repo_id, pr_number, actor_login AS merger
    FROM pr WHERE merged AND actor_login IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, pr_number ORDER BY created_at, actor_login) = 1
),
times AS (
    SELECT repo_id, pr_number, bool_or(merged) AS merged,
           min(created_at) FILTER (pr_action = 'opened') AS opened_at,
           min(created_at) FILTER (merged) AS merged_at,
           max(created_at) FILTER (pr_action = 'closed') AS last_closed,
           max(created_at) FILTER (pr_action IN ('opened', 'reopened')) AS last_opened
    FROM pr GROUP BY repo_id, pr_number
)
SELECT t.repo_id, t.pr_number, author, merger,
       CASE WHEN merged THEN 'merged'
            WHEN last_closed IS NULL OR last_opened > last_closed THEN 'open'
            ELSE 'closed' END AS state,
       opened_at, merged_at,
       (epoch_us(merged_at) - epoch_us(opened_at)) / 3600000000.0 AS hours_to_merge
FROM times t
LEFT JOIN authors a ON a.repo_id IS NOT DISTINCT FROM t.repo_id AND a.pr_number = t.pr_number
LEFT JOIN mergers m ON m.repo_id IS NOT DISTINCT FROM t.repo_id AND m.pr_number = t.pr_number
