WITH daily AS (
    SELECT event_date, gender, os, age, count(*) AS views, count(DISTINCT user_id) AS viewers
    FROM $labelled_events
    WHERE action = 'view' AND time IS NOT NULL AND user_id IS NOT NULL AND os IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT event_date, gender, os, age,
           coalesce(d.views, 0) AS views, coalesce(p.views, 0) AS prior_views,
           coalesce(d.viewers, 0) AS viewers, coalesce(p.viewers, 0) AS prior_viewers
    FROM daily d
    FULL JOIN (SELECT * REPLACE (event_date + 7 AS event_date) FROM daily) p USING (event_date, gender, os, age)
)
SELECT *,
       if(prior_viewers = 0, views, (viewers - prior_viewers) * prior_views / prior_viewers) AS audience_effect,
       rank() OVER (PARTITION BY event_date ORDER BY abs(views - prior_views) DESC)::INTEGER AS driver_rank
FROM compared
WHERE event_date IN (SELECT event_date FROM daily) AND event_date - 7 IN (SELECT event_date FROM daily)
