-- Top 3 languages by merged PR count for authors with at least 10 counted merges.
WITH counted AS (
    SELECT pr_author_login AS actor, pr_language AS language
    FROM gh_events
    WHERE event_type = 'PullRequestEvent' AND pr_merged = TRUE
      AND pr_author_login IS NOT NULL AND pr_language IS NOT NULL AND is_bot = FALSE
),
per_language AS (
    SELECT actor, language, count(*) AS merge_count FROM counted GROUP BY actor, language
),
ranked AS (
    SELECT actor, language, merge_count,
           sum(merge_count) OVER (PARTITION BY actor) AS author_total,
           row_number() OVER (PARTITION BY actor
                              ORDER BY merge_count DESC, language COLLATE "C" ASC) AS rn
    FROM per_language
)
SELECT actor, language, CAST(merge_count AS BIGINT) AS merge_count
FROM ranked
WHERE author_total >= 10 AND rn <= 3
