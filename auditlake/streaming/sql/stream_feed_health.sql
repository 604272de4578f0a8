-- uses: feed_health_daily
SELECT * FROM feed_health_daily
