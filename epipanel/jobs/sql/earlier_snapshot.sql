-- The snapshot from what was known a day before the newest revision was issued.
WITH cutoff AS (
    SELECT coalesce(max(epoch_us(issued_at)) - 86400000000, epoch_us(TIMESTAMP '9999-12-31')) AS micros
    FROM (SELECT issued_at FROM series_revisions UNION ALL SELECT issued_at FROM feed_revisions)
),
earlier_series AS (SELECT * FROM series_revisions WHERE epoch_us(issued_at) <= (SELECT micros FROM cutoff)),
earlier_reports AS (SELECT * FROM feed_revisions WHERE epoch_us(issued_at) <= (SELECT micros FROM cutoff)),
earlier_feed AS (SELECT * FROM testing_feed WHERE epoch_us(fetched_at) <= (SELECT micros FROM cutoff))
SELECT * FROM (
    WITH series_revisions AS (SELECT * FROM earlier_series), feed_revisions AS (SELECT * FROM earlier_reports),
         testing_feed AS (SELECT * FROM earlier_feed)
    SELECT * FROM {revised daily_history}
)
WHERE date <= (SELECT make_timestamp(micros)::DATE FROM cutoff)
QUALIFY date = max(date) OVER ()
