-- Each busiest PR repo entry with its top authors and top pushers, crossed on repo_id.
WITH counts AS (
    SELECT repo_id, repo_name, count(*) AS pr_count
    FROM gh_events WHERE event_type = 'PullRequestEvent'
    GROUP BY repo_id, repo_name
),
top_repos AS (
    SELECT repo_id, repo_name, pr_count FROM counts
    ORDER BY pr_count DESC, repo_id ASC, repo_name COLLATE "C" ASC LIMIT 50
),
per_author AS (
    SELECT c.repo_id, c.author_name, c.author_email, count(*) AS commit_count
    FROM push_commits c JOIN top_repos t ON c.repo_id = t.repo_id
    WHERE c.forced = FALSE AND c.author_name IS NOT NULL
    GROUP BY c.repo_id, c.author_name, c.author_email
),
authors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id
            ORDER BY commit_count DESC, author_name COLLATE "C" ASC,
                     author_email COLLATE "C" ASC NULLS LAST) AS commit_author_rank
        FROM per_author) WHERE commit_author_rank <= 5
),
per_pusher AS (
    SELECT c.repo_id, c.pusher_login, count(DISTINCT c.event_id) AS push_count
    FROM push_commits c WHERE c.repo_id IN (SELECT repo_id FROM top_repos)
    GROUP BY c.repo_id, c.pusher_login
),
pushers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id
            ORDER BY push_count DESC, pusher_login COLLATE "C" ASC) AS pusher_rank
        FROM per_pusher) WHERE pusher_rank <= 5
)
SELECT t.repo_name, CAST(t.pr_count AS BIGINT) AS pr_count, a.author_name, a.author_email,
       CAST(a.commit_count AS BIGINT) AS commit_count,
       CAST(a.commit_author_rank AS INTEGER) AS commit_author_rank,
       p.pusher_login, CAST(p.push_count AS BIGINT) AS push_count,
       CAST(p.pusher_rank AS INTEGER) AS pusher_rank
FROM top_repos t
LEFT JOIN authors a ON a.repo_id = t.repo_id
LEFT JOIN pushers p ON p.repo_id = t.repo_id
