-- The daily history with only the revisions issued up to the day of the first series revision.
WITH first_day AS (SELECT make_timestamp(epoch_us(min(issued_at)))::DATE AS day FROM series_revisions),
early_series AS (
    SELECT * FROM series_revisions WHERE make_timestamp(epoch_us(issued_at))::DATE <= (SELECT day FROM first_day)
),
early_feed AS (
    SELECT * FROM feed_revisions WHERE make_timestamp(epoch_us(issued_at))::DATE <= (SELECT day FROM first_day)
)
SELECT * FROM (
    WITH series_revisions AS (SELECT * FROM early_series), feed_revisions AS (SELECT * FROM early_feed)
    SELECT * FROM {revised daily_history}
)
