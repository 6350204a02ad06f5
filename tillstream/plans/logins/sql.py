"""The login detectors and reports as DuckDB SQL."""

from tillstream.sources.sql import FEED_RECORDS, period_end


def _with_previous_login_sql(logins: str) -> str:
    return f"""(
    SELECT *, row_number() OVER in_time AS turn, lag(seq) OVER in_time AS previous_seq,
           lag(event_time) OVER in_time AS previous_time,
           coalesce(lag(event_type) OVER in_time = 'fail' AND event_time - previous_time < 2, false)
               AS follows_fail
    FROM {logins} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time, seq))"""


def _fail_pairs_sql(logins: str, message: str) -> str:
    return f"""
    SELECT user_id, previous_seq AS first_seq, seq AS last_seq, previous_time AS first_fail_time,
           event_time AS last_fail_time, '{message}' AS message
    FROM {_with_previous_login_sql(logins)} WHERE event_type = 'fail' AND follows_fail"""


_LOGIN_RECORDS = FEED_RECORDS["login"]
_LOGINS = _with_previous_login_sql("login_log")
_FAILS_WITH_IP = """(
    SELECT * FROM login_log
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip NOT IN ('', 'unknown'))"""

CONSECUTIVE_FAILS = (
    f"(SELECT * FROM {_LOGINS} WHERE event_type = 'fail' AND follows_fail)"
)

FAIL_PAIRS = _fail_pairs_sql(_LOGIN_RECORDS, "login fail in 2 seconds.")

ON_TIME_FAIL_PAIRS = _fail_pairs_sql(
    f"(SELECT * FROM {_LOGIN_RECORDS} QUALIFY max(event_time) OVER (ORDER BY seq) <= event_time + 5)",
    "login fail",
)

FAIL_GROUPS = f"""
WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, count(*) FILTER (event_type <> 'fail') OVER (PARTITION BY user_id ORDER BY turn)
              AS run
    FROM {_with_previous_login_sql(_LOGIN_RECORDS)}),
failures AS MATERIALIZED (SELECT * FROM records WHERE event_type = 'fail'),
openings AS (
    SELECT user_id, run, min(event_time) AS opened FROM failures GROUP BY user_id, run
    UNION ALL
    SELECT user_id, run, min(event_time) FROM openings JOIN failures USING (user_id, run)
    WHERE event_time > opened + 2 GROUP BY user_id, run)
SELECT user_id, min_by(seq, turn) AS first_seq, opened AS first_fail_time,
       max(event_time) AS last_fail_time, count(*) AS fails,
       'login fail in 2 seconds for ' || count(*) || ' times' AS message
FROM openings JOIN failures USING (user_id, run)
WHERE event_time BETWEEN opened AND opened + 2
  AND NOT EXISTS (
      SELECT * FROM records later
      WHERE later.user_id = openings.user_id AND later.run = openings.run + 1
        AND later.event_time <= opened + 2)
GROUP BY user_id, run, opened HAVING count(*) >= 2
"""

SPRAYING_ADDRESSES = f"""
SELECT {period_end("event_time", 600)} AS window_end, ip, count(DISTINCT user_id) AS accounts,
       count(*) AS fails
FROM {_FAILS_WITH_IP} WHERE event_time IS NOT NULL GROUP BY 1, 2 HAVING accounts >= 5
"""

FAIL_INCIDENTS = f"""
SELECT user_id, min_by(seq, turn) AS first_seq, min(event_time) AS first_fail_time,
       max(event_time) AS last_fail_time, count(*) AS fails, count(DISTINCT ip) AS addresses
FROM (SELECT *, count(*) FILTER (NOT follows_fail) OVER (PARTITION BY user_id ORDER BY turn)
                AS burst
      FROM {_LOGINS})
WHERE event_type = 'fail' GROUP BY user_id, burst HAVING count(*) >= 2
"""

TAKEOVERS = f"""
SELECT user_id, seq AS success_seq, event_time AS success_time, ip,
       turn - 1 - coalesce(max(turn) FILTER (event_type IS DISTINCT FROM 'fail') OVER (
           PARTITION BY user_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS fails,
       if(ip IS NULL, NULL, count(*) FILTER (event_type = 'success') OVER (
           PARTITION BY user_id, ip ORDER BY turn) = 1) AS new_ip
FROM {_LOGINS} QUALIFY event_type = 'success' AND follows_fail AND fails >= 2
"""

FAIL_RINGS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT user_id, ip FROM {_FAILS_WITH_IP}),
reached AS (
    SELECT ip, min(user_id) AS linked_user FROM links GROUP BY ip
    UNION
    SELECT there.ip, linked_user
    FROM reached JOIN links here USING (ip) JOIN links there USING (user_id)
    WHERE linked_user <= user_id),
members AS (
    SELECT user_id, ip, min(linked_user) AS ring_id FROM links JOIN reached USING (ip) GROUP BY ALL)
SELECT DISTINCT user_id, ring_id, count(DISTINCT user_id) OVER ring AS ring_users,
       count(DISTINCT ip) OVER ring AS ring_addresses
FROM members WINDOW ring AS (PARTITION BY ring_id)
"""
