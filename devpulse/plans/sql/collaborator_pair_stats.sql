-- Unordered actor pairs sharing at least 3 repos, counting joined edge rows.
SELECT a.actor_login AS actor_a, b.actor_login AS actor_b,
       CAST(count(DISTINCT a.repo_id) AS BIGINT) AS shared_repos,
       CAST(count(*) AS BIGINT) AS combined_contributions
FROM actor_repo_contributions a
JOIN actor_repo_contributions b
  ON a.repo_id = b.repo_id AND a.actor_login COLLATE "C" < b.actor_login COLLATE "C"
GROUP BY a.actor_login, b.actor_login
HAVING count(DISTINCT a.repo_id) >= 3
