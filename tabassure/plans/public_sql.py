"""Reference SQL for the message, heat alert and register jobs (DuckDB, tables as views)."""

MESSAGE_SEGMENT_SUMMARY = """
WITH m AS (SELECT *, CASE WHEN text IS NULL THEN NULL
                          ELSE len(regexp_extract_all(text, '[^\\s]+')) END AS words
           FROM messages WHERE sentiment_score IS NOT NULL),
s AS (SELECT 'all' AS segment, * FROM m
      UNION ALL SELECT 'flagged', * FROM m WHERE is_flagged
      UNION ALL SELECT 'complaints', * FROM m WHERE category = 'complaint'
      UNION ALL SELECT 'named', * FROM m WHERE references_named_individual
      UNION ALL SELECT 'long', * FROM m WHERE words > 200)
SELECT d.segment, count(s.sentiment_score) AS rows, min(s.sentiment_score) AS min_sentiment,
       max(s.sentiment_score) AS max_sentiment, avg(s.sentiment_score) AS mean_sentiment
FROM (VALUES ('all'), ('flagged'), ('complaints'), ('named'), ('long')) d(segment)
LEFT JOIN s USING (segment) GROUP BY d.segment
"""

MESSAGE_SEGMENT_LIFT = """
WITH t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE is_flagged) AS pos,
                  count(*) FILTER (WHERE references_named_individual) AS seg,
                  count(*) FILTER (WHERE references_named_individual AND is_flagged) AS segpos FROM messages)
SELECT rows, pos::DOUBLE / nullif(rows, 0) AS base_rate, 1 - pos::DOUBLE / nullif(rows, 0) AS always_no_accuracy,
       seg AS segment_rows, segpos::DOUBLE / nullif(seg, 0) AS segment_rate,
       (segpos::DOUBLE / nullif(seg, 0)) / nullif(pos::DOUBLE / nullif(rows, 0), 0) AS lift
FROM t
"""

MESSAGE_TEXT_FEATURES = """
SELECT message_id,
       CASE WHEN text IS NULL THEN NULL ELSE len(regexp_extract_all(text, '[^\\s]+')) END AS word_count,
       length(text) AS char_length,
       trim(regexp_replace(lower(text), '[^a-z0-9]+', '-', 'g'), '-') AS slug,
       split_part(text, ',', 1) AS first_clause,
       lpad(regexp_replace(message_id, '[^0-9]', '', 'g'), 12, '0') AS short_id
FROM messages
"""

DEFECT_FLAG_RATE = """
SELECT 'defect_flag_rate' AS defect_id, avg(is_flagged::INT::DOUBLE) AS observed, 0.03 AS min_value,
       0.15 AS max_value, coalesce(avg(is_flagged::INT::DOUBLE) BETWEEN 0.03 AND 0.15, false) AS success
FROM messages
"""

DEFECT_HARD_NEGATIVE_OVERLAP = """
WITH t AS (SELECT abs(avg(sentiment_score) FILTER (WHERE is_flagged)
                  - avg(sentiment_score) FILTER (WHERE NOT is_flagged AND category = 'complaint')) AS o FROM messages)
SELECT 'defect_hard_negative_overlap' AS defect_id, o AS observed, NULL::DOUBLE AS min_value, 0.5 AS max_value,
       coalesce(o <= 0.5, false) AS success FROM t
"""

DEFECT_RARE_CATEGORIES = """
WITH t AS (SELECT count(*) FILTER (WHERE category = 'threat') AS n, count(*) AS a FROM messages)
SELECT 'threat_min_rows' AS defect_id, n::DOUBLE AS observed, 1.0 AS min_value, NULL::DOUBLE AS max_value,
       n >= 1 AS success FROM t
UNION ALL
SELECT 'threat_max_share', n::DOUBLE / nullif(a, 0), NULL, 0.10, coalesce(n::DOUBLE / nullif(a, 0) <= 0.10, false)
FROM t
"""

MESSAGE_CLASSIFICATION_REPORT = """
WITH c AS (SELECT count(*) FILTER (WHERE is_flagged AND references_named_individual) AS tt,
                  count(*) FILTER (WHERE is_flagged AND NOT references_named_individual) AS tf,
                  count(*) FILTER (WHERE NOT is_flagged AND references_named_individual) AS ft,
                  count(*) FILTER (WHERE NOT is_flagged AND NOT references_named_individual) AS ff,
                  count(*) AS n FROM messages),
k AS (SELECT true AS label, tt AS tp, ft AS fp, tf AS fn, (tt + ff)::DOUBLE / n AS accuracy FROM c
      UNION ALL SELECT false, ff, tf, ft, (tt + ff)::DOUBLE / n FROM c),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall FROM k)
SELECT label, tp + fn AS support, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       accuracy FROM p
"""

MESSAGE_PRECISION_RECALL = """
WITH s AS (SELECT -sentiment_score AS t, is_flagged AS y FROM messages WHERE sentiment_score IS NOT NULL),
g AS (SELECT t, count(*) FILTER (WHERE y) AS tp, count(*) FILTER (WHERE NOT y OR y IS NULL) AS fp FROM s GROUP BY t),
c AS (SELECT t, sum(tp) OVER (ORDER BY t DESC) AS tp, sum(fp) OVER (ORDER BY t DESC) AS fp FROM g)
SELECT t AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / (tp + fp) AS precision,
       tp::DOUBLE / nullif((SELECT count(*) FILTER (WHERE y) FROM s), 0) AS recall FROM c
"""

MESSAGE_STRATIFIED_SPLIT_COUNTS = """
SELECT is_flagged, round(0.3 * count(*))::BIGINT AS test_rows FROM messages GROUP BY is_flagged
"""

ALERT_FREQUENCY_TABLE = """
SELECT month(observation_date)::INTEGER AS month_of_year,
       count(*) FILTER (WHERE alert_level = 'Green') AS Green,
       count(*) FILTER (WHERE alert_level = 'Yellow') AS Yellow,
       count(*) FILTER (WHERE alert_level = 'Amber') AS Amber,
       count(*) FILTER (WHERE alert_level = 'Red') AS Red
FROM heat_days WHERE alert_level IS NOT NULL GROUP BY month_of_year
"""

HEAT_INDEX_DAYS = """
SELECT area, observation_date, temp_max_c, relative_humidity_pct,
       CASE WHEN temp_max_c > 26 THEN round(temp_max_c + (relative_humidity_pct - 40) * 0.045, 1)
            ELSE temp_max_c END AS heat_index_c,
       CASE WHEN temp_max_c > 26 THEN round(temp_max_c + (relative_humidity_pct - 40) * 0.045, 1)
            ELSE temp_max_c END < temp_max_c AS below_temp
FROM heat_days
"""

ALERT_CONSECUTIVE_DAYS = """
WITH o AS (SELECT area, observation_date, issued_at, alert_level,
                  row_number() OVER w AS rn, lag(alert_level) OVER w AS prev
           FROM heat_days WINDOW w AS (PARTITION BY area ORDER BY observation_date, issued_at)),
r AS (SELECT *, sum(CASE WHEN rn = 1 OR alert_level IS NULL OR prev IS NULL OR alert_level <> prev THEN 1 ELSE 0 END)
                OVER (PARTITION BY area ORDER BY rn) AS run FROM o)
SELECT area, observation_date, alert_level, row_number() OVER (PARTITION BY area, run ORDER BY rn)
       AS consecutive_days_at_level FROM r
"""

DEFECT_OUT_OF_SEASON_ALERTS = """
SELECT 'defect_out_of_season_alerts' AS defect_id,
       (count(*) FILTER (WHERE NOT coalesce(month(observation_date) BETWEEN 6 AND 9, false)
                          AND coalesce(alert_level <> 'Green', true)))::DOUBLE AS observed,
       NULL::DOUBLE AS min_value, 0.0 AS max_value,
       count(*) FILTER (WHERE NOT coalesce(month(observation_date) BETWEEN 6 AND 9, false)
                        AND coalesce(alert_level <> 'Green', true)) = 0 AS success
FROM heat_days
"""

CHECK_PAIR_ORDER = """
SELECT 'pair_order:registered_date<=last_updated_date' AS check_id,
       count(*) FILTER (WHERE registered_date IS NOT NULL OR last_updated_date IS NOT NULL) AS element_count,
       count(*) FILTER (WHERE (registered_date IS NOT NULL OR last_updated_date IS NOT NULL)
                        AND NOT coalesce(registered_date <= last_updated_date, false)) AS unexpected_count,
       count(*) FILTER (WHERE (registered_date IS NOT NULL OR last_updated_date IS NOT NULL)
                        AND NOT coalesce(registered_date <= last_updated_date, false)) = 0 AS success
FROM declarations
"""

DEFECT_WITHHELD_DETAIL_ALIGNMENT = """
WITH t AS (SELECT count(*) FILTER (WHERE (declaration_detail IS NULL AND NOT coalesce(withheld, false))
                                    OR (declaration_detail IS NOT NULL AND coalesce(withheld, false))) AS mis,
                  count(*) FILTER (WHERE withheld) AS w, count(*) AS n FROM declarations)
SELECT 'defect_withheld_detail_alignment' AS defect_id, mis::DOUBLE AS observed, w::DOUBLE / nullif(n, 0)
       AS withheld_rate, NULL::DOUBLE AS min_value, 0.0 AS max_value, mis = 0 AS success FROM t
"""

MASK_WITHHELD_DECLARATIONS = """
SELECT declaration_id, member_id, authority, ward, role,
       CASE WHEN coalesce(withheld, false) THEN 'Withheld' ELSE declaration_category END AS declaration_category,
       CASE WHEN coalesce(withheld, false) THEN NULL ELSE declaration_detail END AS declaration_detail,
       withheld, registered_date, last_updated_date
FROM declarations
"""

PUBLISH_INTERESTS_REGISTER = """
WITH first AS (
  SELECT *, count(DISTINCT member_id) OVER (PARTITION BY authority, ward, role, committee) >= 5 AS safe FROM declarations),
second AS (
  SELECT *, count(DISTINCT member_id) OVER (PARTITION BY authority, role, committee) >= 5 AS safe2 FROM first WHERE NOT safe),
third AS (SELECT *, count(DISTINCT member_id) OVER (PARTITION BY authority, role) >= 5 AS safe3 FROM second WHERE NOT safe2),
fourth AS (SELECT *, count(DISTINCT member_id) OVER (PARTITION BY authority) >= 5 AS safe4 FROM third WHERE NOT safe3),
shown AS (
  SELECT declaration_id, ward, role, committee FROM first WHERE safe
  UNION ALL SELECT declaration_id, NULL, role, committee FROM second WHERE safe2
  UNION ALL SELECT declaration_id, NULL, role, NULL FROM third WHERE safe3
  UNION ALL SELECT declaration_id, NULL, NULL, NULL FROM fourth WHERE safe4)
SELECT declaration_id, d.authority, s.ward, s.role, s.committee,
       CASE WHEN withheld THEN 'Withheld' ELSE declaration_category END AS declaration_category,
       CASE WHEN NOT withheld THEN declaration_detail END AS declaration_detail, withheld
FROM shown s JOIN declarations d USING (declaration_id)
"""

LICENCE_GATE = """
SELECT source_id,
       CASE WHEN coalesce(redistributable, false) AND coalesce(reviewed, false) AND evidence_url IS NOT NULL
                 AND coalesce(licence IN ('OGL-3.0', 'CC-BY-4.0', 'CC0-1.0', 'ODbL-1.0', 'CC-BY-SA-4.0'), false)
            THEN 'mirrored' ELSE 'pointer_only' END AS decision,
       CASE WHEN NOT coalesce(redistributable, false) THEN 'not_redistributable'
            WHEN NOT coalesce(reviewed, false) THEN 'not_reviewed'
            WHEN evidence_url IS NULL THEN 'no_evidence'
            WHEN NOT coalesce(licence IN ('OGL-3.0', 'CC-BY-4.0', 'CC0-1.0', 'ODbL-1.0', 'CC-BY-SA-4.0'), false)
            THEN 'licence_not_open' END AS reason
FROM source_licences
"""

MESSAGE_TERM_WEIGHTS = """
WITH d AS (SELECT message_id, is_flagged, text FROM messages),
n AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE is_flagged)::DOUBLE AS npos,
             count(*) FILTER (WHERE NOT is_flagged)::DOUBLE AS nneg FROM d),
t AS (SELECT message_id, is_flagged, unnest(regexp_split_to_array(lower(text), '[^a-z0-9]+')) AS term FROM d),
c AS (SELECT message_id, is_flagged, term, count(*) AS tf FROM t WHERE length(term) > 0
      GROUP BY message_id, is_flagged, term),
f AS (SELECT term, count(*) AS documents, count(*) FILTER (WHERE is_flagged) AS flagged_documents
      FROM c GROUP BY term),
i AS (SELECT term, documents, flagged_documents, ln((1 + n) / (1 + documents)) + 1 AS idf FROM f, n),
w AS (SELECT c.message_id, c.is_flagged, c.term, c.tf * i.idf AS w FROM c JOIN i USING (term)),
nm AS (SELECT message_id, sqrt(sum(w * w)) AS norm FROM w GROUP BY message_id),
u AS (SELECT w.term, w.is_flagged, w.w / nm.norm AS u FROM w JOIN nm USING (message_id)),
p AS (SELECT term, coalesce(sum(u) FILTER (WHERE is_flagged), 0) AS sp,
             coalesce(sum(u) FILTER (WHERE NOT is_flagged), 0) AS sn FROM u GROUP BY term)
SELECT i.term, documents, flagged_documents, idf,
       CASE WHEN npos > 0 THEN sp / npos END AS mean_tfidf_flagged,
       CASE WHEN nneg > 0 THEN sn / nneg END AS mean_tfidf_unflagged,
       CASE WHEN npos > 0 THEN sp / npos END - CASE WHEN nneg > 0 THEN sn / nneg END AS difference
FROM i JOIN p USING (term), n
"""

ABUSE_BURSTS = """
WITH f AS (SELECT *, received_at - lag(received_at) OVER (PARTITION BY target_role ORDER BY received_at) AS pause
           FROM messages WHERE is_flagged),
n AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 6 HOURS)
             OVER (PARTITION BY target_role ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS burst FROM f)
SELECT target_role, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS messages,
       count(DISTINCT channel) AS channels, count(*) FILTER (repeat_sender_count > 10) AS persistent,
       count(*) FILTER (references_named_individual) AS naming_individual
FROM n GROUP BY target_role, burst
"""
