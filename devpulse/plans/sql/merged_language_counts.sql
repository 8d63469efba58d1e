-- Merged PR events per author and language (bots tested on the event's actor), with totals.
WITH counted AS (
    SELECT pr_author_login AS actor, pr_language AS language
    FROM gh_events
    WHERE event_type = 'PullRequestEvent' AND pr_merged = TRUE
      AND pr_author_login IS NOT NULL AND pr_language IS NOT NULL AND is_bot = FALSE
),
per_language AS (
    SELECT actor, language, count(*) AS merge_count FROM counted GROUP BY actor, language
)
SELECT actor, language, CAST(merge_count AS BIGINT) AS merge_count,
       CAST(sum(merge_count) OVER (PARTITION BY actor) AS BIGINT) AS author_total
FROM per_language
