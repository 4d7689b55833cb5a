WITH touches AS (
    SELECT user_id, raw_event_id, created_at, event_type,
           CASE WHEN event_type = 'page_view' AND session_id IS NOT NULL
                THEN {'at': created_at, 'id': raw_event_id, 'session': session_id} END AS touch
    FROM enriched_history
    WHERE user_id IS NOT NULL AND event_type IN ('page_view', 'purchase')
), seen AS (
    SELECT *, min(touch) OVER so_far AS first_touch, max(touch) OVER so_far AS last_touch
    FROM touches
    WINDOW so_far AS (PARTITION BY user_id ORDER BY created_at, raw_event_id ROWS UNBOUNDED PRECEDING)
)
SELECT raw_event_id, user_id, created_at AS purchased_at,
       first_touch.session AS first_session_id, first_touch.at AS first_touch_at,
       last_touch.session AS last_session_id, last_touch.at AS last_touch_at
FROM seen
WHERE event_type = 'purchase'
