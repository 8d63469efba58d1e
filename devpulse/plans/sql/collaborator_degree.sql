-- Repos per contributor and distinct other actors sharing at least one of them.
WITH members AS (SELECT DISTINCT actor_login, repo_id FROM actor_repo_contributions),
repos AS (SELECT actor_login, count(*) AS repos FROM members GROUP BY actor_login),
others AS (
    SELECT a.actor_login, count(DISTINCT b.actor_login) AS collaborators
    FROM members a JOIN members b ON a.repo_id = b.repo_id AND a.actor_login <> b.actor_login
    GROUP BY a.actor_login
)
SELECT r.actor_login AS actor, CAST(r.repos AS BIGINT) AS repos,
       CAST(coalesce(o.collaborators, 0) AS BIGINT) AS collaborators
FROM repos r LEFT JOIN others o ON o.actor_login = r.actor_login
