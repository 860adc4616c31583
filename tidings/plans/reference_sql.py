"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is a complete query over the raw feeds registered as views named
``post_feed``, ``subscription_feed`` and ``subscriber_feed``. They use ordinary
per-key window functions where the Spark jobs use segmented scans, so they check
the jobs by an independent route. The tests compare each job with its SQL.
"""

# Subscription events accepted by the decoder, one row per distinct seq.
_ACCEPTED_SUBSCRIPTIONS = """
WITH raw AS (SELECT DISTINCT ON (seq) seq, ts, key, value FROM subscription_feed),
txt AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM raw),
obj AS (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS t FROM txt),
accepted AS (
  SELECT seq, ts, decode(key) AS sub_key,
         json_extract_string(t, '$.subscriberId') AS subscriber_id,
         json_extract_string(t, '$.category') AS category,
         json_extract_string(t, '$.status') AS status
  FROM obj
  WHERE key IS NOT NULL AND t IS NOT NULL
    AND json_extract_string(t, '$.subscriberId') IS NOT NULL
    AND json_extract_string(t, '$.category') IS NOT NULL)
"""

# Membership intervals from the accepted events: an entry is present after an
# event unless that event was an exact 'UNSUBSCRIBED'.
_INTERVALS = _ACCEPTED_SUBSCRIPTIONS + """,
marked AS (SELECT *, NOT coalesce(status = 'UNSUBSCRIBED', false) AS is_add FROM accepted),
prev AS (SELECT *, lag(is_add) OVER (PARTITION BY sub_key, subscriber_id, category ORDER BY seq) AS was FROM marked),
moves AS (SELECT *, is_add AND NOT coalesce(was, false) AS is_start FROM prev
          WHERE (is_add AND NOT coalesce(was, false)) OR (NOT is_add AND coalesce(was, false))),
intervals AS (
  SELECT sub_key, subscriber_id, category, seq AS valid_from, ts AS valid_from_ts,
         lead(seq) OVER w AS valid_to, lead(ts) OVER w AS valid_to_ts, is_start
  FROM moves WINDOW w AS (PARTITION BY sub_key, subscriber_id, category ORDER BY seq))
"""

POST_FEED_SCAN_SQL = "SELECT DISTINCT ON (seq) seq, ts, key, value FROM post_feed"

FEED_DUPLICATES_SQL = """
WITH f AS (
  SELECT 'post_feed' AS feed, seq, key, value FROM post_feed
  UNION ALL SELECT 'subscription_feed', seq, key, value FROM subscription_feed
  UNION ALL SELECT 'subscriber_feed', seq, key, value FROM subscriber_feed),
d AS (SELECT DISTINCT ON (feed, seq) feed, seq, key, value FROM f),
totals AS (SELECT feed, count(*) AS total_rows, count(DISTINCT seq) AS distinct_seq FROM f GROUP BY feed),
again AS (SELECT feed, sum(n - 1) AS redelivered
          FROM (SELECT feed, key, value, count(*) AS n FROM d WHERE value IS NOT NULL GROUP BY feed, key, value)
          GROUP BY feed)
SELECT feed, total_rows, distinct_seq, total_rows - distinct_seq AS replayed_copies,
       coalesce(redelivered, 0) AS redelivered
FROM totals LEFT JOIN again USING (feed)
"""

SUBSCRIPTION_SCAN_SQL = _ACCEPTED_SUBSCRIPTIONS + """
SELECT seq, ts, sub_key, subscriber_id, category, status FROM accepted
"""

MEMBERSHIP_INTERVALS_SQL = _INTERVALS + """
SELECT sub_key, subscriber_id, category, valid_from, valid_to FROM intervals WHERE is_start
"""

ACTIVE_SUBSCRIPTIONS_SQL = _INTERVALS + """
SELECT sub_key, CAST(row_number() OVER (PARTITION BY sub_key ORDER BY valid_from) AS INTEGER) AS position,
       subscriber_id, category, valid_from AS since_seq
FROM intervals WHERE is_start AND valid_to IS NULL
"""

TOP_CATEGORIES_BY_SUBSCRIBERS_SQL = _INTERVALS + """,
per_key AS (SELECT sub_key, count(*) AS members, count(DISTINCT subscriber_id) AS subscribers
            FROM intervals WHERE is_start AND valid_to IS NULL GROUP BY sub_key)
SELECT CAST(row_number() OVER (ORDER BY members DESC, sub_key) AS INTEGER) AS rank, sub_key, members, subscribers
FROM per_key ORDER BY members DESC, sub_key LIMIT 10
"""

SUBSCRIPTION_DURATION_SQL = _INTERVALS + """
SELECT sub_key, count(valid_to) AS closed, count(*) - count(valid_to) AS open,
       avg(epoch_us(valid_to_ts) - epoch_us(valid_from_ts)) / 1e6 AS mean_seconds,
       max(epoch_us(valid_to_ts) - epoch_us(valid_from_ts)) / 1e6 AS max_seconds
FROM intervals WHERE is_start GROUP BY sub_key
"""

# Subscriber changes accepted by the decoder: a null value is a delete.
_PROFILE_CHANGE_CTES = """
praw AS (SELECT DISTINCT ON (seq) seq, ts, key, value FROM subscriber_feed WHERE key IS NOT NULL),
ptxt AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM praw),
pobj AS (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS t FROM ptxt),
changes AS (
  SELECT seq, decode(key) AS subscriber_id, value IS NULL AS deleted,
         json_extract_string(t, '$.name') AS name, json_extract_string(t, '$.email') AS email,
         json_extract_string(t, '$.language') AS language, json_extract_string(t, '$.tier') AS tier,
         json_extract_string(t, '$.subscriberId') AS value_subscriber_id,
         CASE WHEN json_type(t, '$.partition') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(t, '$.partition') AS INTEGER)
              WHEN json_type(t, '$.partition') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(t, '$.partition'), '\\s*[+-]?[0-9]+\\s*')
                THEN try_cast(trim(json_extract_string(t, '$.partition')) AS INTEGER) END AS partition
  FROM pobj
  WHERE value IS NULL OR t IS NOT NULL)
"""
_PROFILE_CHANGES = "WITH " + _PROFILE_CHANGE_CTES

SUBSCRIBER_TABLE_SQL = _PROFILE_CHANGES + """
SELECT subscriber_id, seq, name, email, language, tier, partition
FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY seq DESC) AS rn FROM changes)
WHERE rn = 1 AND NOT deleted
"""

SUBSCRIBER_HISTORY_SQL = _PROFILE_CHANGES + """
SELECT subscriber_id, seq AS valid_from, valid_to, coalesce(next_deleted, false) AS ended_by_delete,
       name, email, language, tier, partition
FROM (SELECT *, lead(seq) OVER w AS valid_to, lead(deleted) OVER w AS next_deleted
      FROM changes WINDOW w AS (PARTITION BY subscriber_id ORDER BY seq))
WHERE NOT deleted
"""

ORPHAN_SUBSCRIPTIONS_SQL = _ACCEPTED_SUBSCRIPTIONS + """,
""" + _PROFILE_CHANGE_CTES + """
SELECT subscriber_id, count(*) AS events, min(seq) AS first_seq FROM accepted
WHERE subscriber_id NOT IN (SELECT subscriber_id FROM changes WHERE NOT deleted)
GROUP BY subscriber_id
"""

KEY_VALUE_MISMATCH_SQL = _ACCEPTED_SUBSCRIPTIONS + """,
""" + _PROFILE_CHANGE_CTES + """
SELECT 'subscription' AS feed, seq, sub_key AS key_text, category AS value_field FROM accepted
WHERE sub_key <> category
UNION ALL
SELECT 'subscriber', seq, subscriber_id, value_subscriber_id FROM changes
WHERE NOT deleted AND value_subscriber_id IS NOT NULL AND value_subscriber_id <> subscriber_id
"""

BY_QUERY = {
    "post_feed_scan": POST_FEED_SCAN_SQL,
    "feed_duplicates": FEED_DUPLICATES_SQL,
    "subscription_scan": SUBSCRIPTION_SCAN_SQL,
    "membership_intervals": MEMBERSHIP_INTERVALS_SQL,
    "active_subscriptions": ACTIVE_SUBSCRIPTIONS_SQL,
    "top_categories_by_subscribers": TOP_CATEGORIES_BY_SUBSCRIBERS_SQL,
    "subscription_duration": SUBSCRIPTION_DURATION_SQL,
    "subscriber_table": SUBSCRIBER_TABLE_SQL,
    "subscriber_history": SUBSCRIBER_HISTORY_SQL,
    "orphan_subscriptions": ORPHAN_SUBSCRIPTIONS_SQL,
    "key_value_mismatch": KEY_VALUE_MISMATCH_SQL,
}
