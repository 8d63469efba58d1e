-- Per contributor: repos, collaborators, merges, favourite languages, working days and interest.
WITH members AS (
    SELECT DISTINCT actor_login AS actor, repo_id FROM actor_repo_contributions
    WHERE actor_login IS NOT NULL AND repo_id IS NOT NULL
),
degree AS (
    SELECT a.actor, count(DISTINCT a.repo_id) AS repos,
           count(DISTINCT b.actor) - 1 AS collaborators
    FROM members a JOIN members b USING (repo_id) GROUP BY a.actor
),
merges AS (
    SELECT pr_author_login AS actor, count(*) AS merged_prs FROM gh_events WHERE pr_merged GROUP BY 1
),
per_language AS (
    SELECT pr_author_login AS actor, pr_language AS language, count(*) AS n
    FROM gh_events
    WHERE event_type = 'PullRequestEvent' AND pr_merged AND NOT is_bot
      AND pr_author_login IS NOT NULL AND pr_language IS NOT NULL
    GROUP BY 1, 2
),
languages AS (
    SELECT actor, list(language ORDER BY n DESC, language)[1:3] AS languages FROM per_language GROUP BY actor
),
days AS (
    SELECT actor_login AS actor, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM gh_events WHERE event_type = 'PushEvent'
    UNION
    SELECT pr_author_login, CAST(created_at AT TIME ZONE 'UTC' AS DATE)
    FROM gh_events WHERE event_type = 'PullRequestEvent' AND pr_action = 'opened'
),
marked AS (
    SELECT actor, day, coalesce(day - lag(day) OVER w <> 1, TRUE) AS starts
    FROM days WHERE actor IS NOT NULL AND day IS NOT NULL
    WINDOW w AS (PARTITION BY actor ORDER BY day)
),
numbered AS (
    SELECT actor, sum(CAST(starts AS INT)) OVER (PARTITION BY actor ORDER BY day) AS run FROM marked
),
runs AS (SELECT actor, run, count(*) AS length FROM numbered GROUP BY actor, run),
work AS (SELECT actor, sum(length) AS working_days, max(length) AS longest_streak FROM runs GROUP BY actor),
interest AS (
    SELECT actor_login AS actor, count(*) AS interest_events
    FROM gh_events WHERE event_type IN ('WatchEvent', 'ForkEvent') GROUP BY 1
)
SELECT actor, repos, collaborators,
       coalesce(merged_prs, 0) AS merged_prs,
       coalesce(languages, []) AS languages,
       CAST(coalesce(working_days, 0) AS BIGINT) AS working_days,
       coalesce(longest_streak, 0) AS longest_streak,
       coalesce(interest_events, 0) AS interest_events
FROM degree
LEFT JOIN merges USING (actor)
LEFT JOIN languages USING (actor)
LEFT JOIN work USING (actor)
LEFT JOIN interest USING (actor)
