-- Per star on a popular repo: first fork within 2 days, then first opened PR within 5 days.
WITH popular AS (
    SELECT DISTINCT repo_id FROM (
        SELECT repo_id, repo_name FROM funnel_events WHERE event_type = 'WatchEvent'
        GROUP BY repo_id, repo_name HAVING count(*) >= 500)
),
stars AS (
    SELECT repo_id, actor_login, occurred_at AS starred_at FROM funnel_events
    WHERE event_type = 'WatchEvent' AND repo_id IN (SELECT repo_id FROM popular)
),
forked AS (
    SELECT s.repo_id, s.actor_login, s.starred_at, min(f.occurred_at) AS forked_at
    FROM stars s LEFT JOIN funnel_events f
      ON f.event_type = 'ForkEvent' AND f.repo_id = s.repo_id AND f.actor_login = s.actor_login
     AND f.occurred_at BETWEEN s.starred_at AND s.starred_at + INTERVAL 172800 SECOND
    GROUP BY s.repo_id, s.actor_login, s.starred_at
)
SELECT k.repo_id, k.actor_login, k.starred_at, k.forked_at, min(p.occurred_at) AS pr_at
FROM forked k LEFT JOIN funnel_events p
  ON p.event_type = 'PullRequestEvent' AND p.pr_action = 'opened'
 AND p.repo_id = k.repo_id AND p.actor_login = k.actor_login
 AND p.occurred_at BETWEEN k.forked_at AND k.forked_at + INTERVAL 432000 SECOND
GROUP BY k.repo_id, k.actor_login, k.starred_at, k.forked_at
