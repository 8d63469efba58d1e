-- Actors within two collaboration hops of 'tavirook', with the repos that connect them.
WITH seed_rows AS (
    SELECT DISTINCT repo_id, repo_name FROM actor_repo_contributions WHERE actor_login = 'tavirook'
),
d1_rows AS (
    SELECT DISTINCT e.actor_login, e.repo_id FROM actor_repo_contributions e
    WHERE e.repo_id IN (SELECT repo_id FROM seed_rows) AND e.actor_login <> 'tavirook'
),
d1 AS (
    SELECT d.actor_login AS actor, 1 AS distance,
           list_sort(list_distinct(list(s.repo_name))) AS connecting_repos
    FROM d1_rows d JOIN seed_rows s ON s.repo_id = d.repo_id GROUP BY d.actor_login
),
frontier AS (
    SELECT DISTINCT e.repo_id, e.repo_name FROM actor_repo_contributions e
    WHERE e.actor_login IN (SELECT actor_login FROM d1_rows)
),
d2_rows AS (
    SELECT DISTINCT e.actor_login, e.repo_id FROM actor_repo_contributions e
    WHERE e.repo_id IN (SELECT repo_id FROM frontier) AND e.actor_login <> 'tavirook'
      AND e.actor_login NOT IN (SELECT actor_login FROM d1_rows)
),
d2 AS (
    SELECT d.actor_login AS actor, 2 AS distance,
           list_sort(list_distinct(list(f.repo_name))) AS connecting_repos
    FROM d2_rows d JOIN frontier f ON f.repo_id = d.repo_id GROUP BY d.actor_login
)
SELECT actor, CAST(distance AS INTEGER) AS distance, connecting_repos FROM d1
UNION ALL
SELECT actor, CAST(distance AS INTEGER) AS distance, connecting_repos FROM d2
