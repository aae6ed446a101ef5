-- Each version once, after the feed is applied.
SELECT * EXCLUDE (delivery_id, action) FROM {{feed_upsert}}
