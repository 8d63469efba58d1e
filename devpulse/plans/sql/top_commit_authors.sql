-- Top 5 commit authors (name, email) by non-forced commits for each of the 50 busiest PR repos.
WITH counts AS (
    SELECT repo_id, repo_name, count(*) AS pr_count
    FROM gh_events WHERE event_type = 'PullRequestEvent'
    GROUP BY repo_id, repo_name
),
top_repos AS (
    SELECT repo_id, repo_name FROM counts
    ORDER BY pr_count DESC, repo_id ASC, repo_name COLLATE "C" ASC LIMIT 50
),
per_author AS (
    SELECT c.repo_id, c.author_name, c.author_email, count(*) AS commit_count
    FROM push_commits c JOIN top_repos t ON c.repo_id = t.repo_id
    WHERE c.forced = FALSE AND c.author_name IS NOT NULL
    GROUP BY c.repo_id, c.author_name, c.author_email
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repo_id
        ORDER BY commit_count DESC, author_name COLLATE "C" ASC,
                 author_email COLLATE "C" ASC NULLS LAST) AS commit_author_rank
    FROM per_author
)
SELECT repo_id, author_name, author_email, CAST(commit_count AS BIGINT) AS commit_count,
       CAST(commit_author_rank AS INTEGER) AS commit_author_rank
FROM ranked WHERE commit_author_rank <= 5
