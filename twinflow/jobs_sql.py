"""DuckDB SQL stating what each table job in :mod:`twinflow.jobs` returns.

Each constant is one SELECT over the input tables registered as views under
their own names (``change_log``, ``id_links``, ``create_acks``,
``thread_snapshots``, ``attachment_listings``, ``blobs``). They share one
chain of common table expressions that spells out the rules plainly, row by
row, with ordinary windows and joins; the tests compare every job with its
statement. Jobs whose result is approximate or not fixed have no statement.
"""

# White space as the text rules define it: tab, LF, VT, FF, CR, space,
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000
# and U+FEFF.
_WS = r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_TRIM = rf"^{_WS}+|{_WS}+\z"
_DIV = r"(?i)<div>([^\n\r\x{2028}\x{2029}]*?)</div>"
_ANCHOR = r"(?is)<a(?:\s[^>]*)?>.*?</a\s*>"
_HREF_DQ = r"""(?is)^<a\s[^>]*?\bhref\s*=\s*"([^"]*)\""""
_HREF_SQ = r"""(?is)^<a\s[^>]*?\bhref\s*=\s*'([^']*)'"""
_INNER = r"(?is)^<a(?:\s[^>]*)?>(.*)</a\s*>$"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_SCRIPT = r"(?is)<script\b.*?(?:</script\s*>|\z)"
_ID_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT')"


def _q(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, {_q(_TRIM)}, '', 'g')"


def _nows(x: str) -> str:
    return f"regexp_replace({x}, {_q(_WS)}, '', 'g')"


def _div_text(x: str) -> str:
    return _trim(f"regexp_extract({x}, {_q(_DIV)}, 1)")


def _desc_text(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN regexp_matches({x}, {_q(_DIV)}) THEN {_div_text(x)} "
            f"WHEN strpos({x}, chr(10)) > 0 THEN {_trim(f'split_part({x}, chr(10), 1)')} ELSE {x} END")


def _comment_text(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN regexp_matches({x}, {_q(_DIV)}) THEN {_div_text(x)} "
            f"ELSE {x} END")


def _record_id(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN {_ID_TYPES} "
            f"THEN nullif(json_extract_string(j, '{path}'), '') END")


def _decode(x: str) -> str:
    out = x
    for entity, char in [("&quot;", "chr(34)"), ("&apos;", "chr(39)"), ("&lt;", "'<'"), ("&gt;", "'>'"),
                         ("&nbsp;", "chr(160)"), ("&amp;", "'&'")]:
        out = f"replace({out}, '{entity}', {char})"
    return out


_LIST_ITEMS = """CASE WHEN side = 'ticket' AND json_type(j, '$.{t}') = 'ARRAY' THEN json_extract(j, '$.{t}[*]')
              WHEN side = 'issue' AND json_type(j, '$.{i}') = 'ARRAY' THEN json_extract(j, '$.{i}[*]') END"""

# The shared chain: distinct deliveries, typed payloads, attachment
# references, links, toggles, comment replay, creates and outcomes.
CHAIN = f"""
log1 AS (SELECT DISTINCT seq, ts, side, kind, payload FROM change_log),
parsed AS (SELECT *, TRY_CAST(payload AS JSON) AS j FROM log1),
typed AS (
  SELECT seq, ts, side, kind, payload, j,
    CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN NULL
         WHEN side = 'ticket' THEN {_record_id('$.freshdesk_webhook.id_numeric')}
         WHEN kind = 'comment' THEN {_record_id('$.issue.id')}
         ELSE {_record_id('$.id')} END AS record_id
  FROM parsed),
quarantined AS (SELECT seq, side, kind, 'corrupt' AS reason, payload FROM typed WHERE record_id IS NULL),
valid AS (SELECT * FROM typed WHERE record_id IS NOT NULL),
tickets AS (
  SELECT seq, ts, kind, record_id,
    json_extract_string(j, '$.freshdesk_webhook.ticket_subject') AS subject,
    json_extract_string(j, '$.freshdesk_webhook.ticket_description') AS description,
    json_extract_string(j, '$.freshdesk_webhook.ticket_status') AS status,
    json_extract_string(j, '$.freshdesk_webhook.ticket_priority') AS priority,
    json_extract_string(j, '$.freshdesk_webhook.ticket_latest_public_comment') AS comment
  FROM valid WHERE side = 'ticket'),
issues AS (
  SELECT seq, ts, kind, record_id, j,
    coalesce(json_type(j, '$.fields') = 'OBJECT', false) AS has_fields,
    json_extract_string(j, '$.fields.summary') AS summary,
    json_extract_string(j, '$.fields.description') AS description,
    json_extract_string(j, '$.fields.priority.id') AS priority_id,
    json_extract_string(j, '$.fields.status.name') AS status_name,
    coalesce(json_type(j, '$.fields') = 'OBJECT' AND json_type(j, '$.fields.attachment') = 'ARRAY'
             AND json_type(j, '$.fields.priority') = 'OBJECT' AND json_type(j, '$.fields.status') = 'OBJECT',
             false) AS complete
  FROM valid WHERE side = 'issue' AND kind IN ('create', 'update')),
issue_comments AS (
  SELECT seq, ts, record_id, json_extract_string(j, '$.comment.body') AS body
  FROM valid WHERE side = 'issue' AND kind = 'comment'),
ticket_records AS (SELECT * FROM tickets WHERE kind IN ('create', 'update')),
anchor_src AS (
  SELECT seq, regexp_extract_all(regexp_replace(regexp_replace(description, {_q(_COMMENT)}, '', 'g'),
                                                {_q(_SCRIPT)}, '', 'g'), {_q(_ANCHOR)}, 0) AS anchors
  FROM ticket_records WHERE description IS NOT NULL),
anchors AS (
  SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, a,
    CASE WHEN regexp_matches(a, {_q(_HREF_DQ)}) THEN regexp_extract(a, {_q(_HREF_DQ)}, 1)
         WHEN regexp_matches(a, {_q(_HREF_SQ)}) THEN regexp_extract(a, {_q(_HREF_SQ)}, 1) END AS raw_href
  FROM anchor_src, unnest(anchors) WITH ORDINALITY AS t(a, pos)),
ticket_anchors AS (
  SELECT seq, pos, {_decode('raw_href')} AS href,
    CASE WHEN strpos({_decode('raw_href')}, 'attachments/') > 0
         THEN split_part({_decode('raw_href')}, 'attachments/', 2) END AS attachment_id,
    {_nows(f"regexp_extract(a, {_q(_INNER)}, 1)")} AS name
  FROM anchors),
issue_elements AS (
  SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(e, '$.content') AS url,
    json_extract_string(e, '$.filename') AS name
  FROM issues, unnest(json_extract(j, '$.fields.attachment[*]')) WITH ORDINALITY AS t(e, pos)
  WHERE json_type(j, '$.fields.attachment') = 'ARRAY'),
refs AS (
  SELECT seq, pos, 'ticket' AS side, attachment_id AS blob_key, {_nows('name')} AS file_name
  FROM ticket_anchors WHERE attachment_id IS NOT NULL
  UNION ALL
  SELECT seq, pos, 'issue', url, {_nows('name')} FROM issue_elements),
blob_sizes AS (SELECT side, blob_key, CAST(any_value(octet_length(content)) AS BIGINT) AS size
               FROM blobs GROUP BY side, blob_key),
loaded AS (
  SELECT r.seq, r.pos, r.side, r.blob_key, r.file_name, b.blob_key IS NOT NULL AS found, b.size
  FROM refs r LEFT JOIN blob_sizes b ON r.side = b.side AND r.blob_key = b.blob_key),
record_events AS (SELECT seq, side, kind, record_id FROM valid WHERE kind IN ('create', 'update')),
gate AS (
  SELECT e.seq, CAST(count(l.seq) AS INTEGER) AS n_refs,
    CAST(count(l.seq) FILTER (WHERE l.found) AS INTEGER) AS n_found,
    count(l.seq) = count(l.seq) FILTER (WHERE l.found) AS ok
  FROM record_events e LEFT JOIN loaded l ON e.seq = l.seq GROUP BY e.seq),
content AS (
  SELECT seq, {_desc_text('description')} IS NOT NULL AS content_ok FROM ticket_records
  UNION ALL SELECT seq, complete FROM issues),
links AS (
  SELECT link_oid, issue_id, ticket_id, coalesce(updated, false) AS updated FROM id_links
  WHERE issue_id IS NOT NULL AND ticket_id IS NOT NULL),
link_choice AS (
  SELECT 'ticket' AS side, ticket_id AS record_id, issue_id AS target_id, link_oid, updated,
    row_number() OVER (PARTITION BY ticket_id ORDER BY issue_id, link_oid) AS rn FROM links
  UNION ALL
  SELECT 'issue', issue_id, ticket_id, link_oid, updated,
    row_number() OVER (PARTITION BY issue_id ORDER BY ticket_id, link_oid) FROM links),
resolved AS (
  SELECT v.seq, v.side, v.kind, v.record_id, c.link_oid, c.target_id, c.updated
  FROM valid v LEFT JOIN link_choice c ON c.rn = 1 AND v.side = c.side AND v.record_id = c.record_id
  WHERE v.kind IN ('update', 'comment')),
toggles AS (
  SELECT seq, link_oid, CAST(n AS INTEGER) AS n, (n + CAST(updated AS INTEGER)) % 2 = 1 AS forwarded
  FROM (SELECT *, row_number() OVER (PARTITION BY link_oid ORDER BY seq) AS n
        FROM resolved WHERE kind = 'update' AND link_oid IS NOT NULL)),
comment_texts AS (
  SELECT seq, {_comment_text('comment')} AS text FROM tickets WHERE kind = 'comment'
  UNION ALL SELECT seq, body FROM issue_comments),
latest_threads AS (
  SELECT side, record_id, j FROM (
    SELECT *, TRY_CAST(payload AS JSON) AS j,
      row_number() OVER (PARTITION BY side, record_id ORDER BY taken_at DESC, snapshot_id DESC) AS rn
    FROM thread_snapshots) WHERE rn = 1),
threads AS (
  SELECT side, record_id, CAST(pos - 1 AS INTEGER) AS pos,
    CASE WHEN side = 'ticket' THEN json_extract_string(e, '$.body_text') ELSE json_extract_string(e, '$.body') END AS body
  FROM (SELECT side, record_id, {_LIST_ITEMS.format(t='conversations', i='comments')} AS items FROM latest_threads),
       unnest(items) WITH ORDINALITY AS t(e, pos)),
last_comments AS (
  SELECT side, record_id, body AS last_body FROM (
    SELECT *, row_number() OVER (PARTITION BY side, record_id ORDER BY pos DESC) AS rn FROM threads) WHERE rn = 1),
linked_comments AS (
  SELECT r.seq, r.side, r.record_id, r.link_oid, r.target_id, t.text, lc.last_body
  FROM resolved r JOIN comment_texts t ON r.seq = t.seq
  LEFT JOIN last_comments lc ON lc.side = CASE WHEN r.side = 'ticket' THEN 'issue' ELSE 'ticket' END
                            AND lc.record_id = r.target_id
  WHERE r.kind = 'comment' AND r.link_oid IS NOT NULL AND t.text IS NOT NULL),
replay AS (
  SELECT seq, link_oid, text, previous, NOT coalesce(text = previous, false) AS forwarded FROM (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN last_body ELSE lag(text) OVER w END AS previous
    FROM linked_comments WINDOW w AS (PARTITION BY link_oid ORDER BY seq))),
creates AS (SELECT seq, side, record_id FROM valid WHERE kind = 'create'),
good_acks AS (SELECT seq, min(target_id) AS target_id FROM create_acks
              WHERE ok AND target_id IS NOT NULL GROUP BY seq),
acked AS (SELECT c.seq, c.side, c.record_id, a.target_id FROM creates c JOIN good_acks a ON c.seq = a.seq),
claims AS (
  SELECT 'ticket' AS side, ticket_id AS record_id, NULL::BIGINT AS since FROM links
  UNION ALL SELECT 'issue', issue_id, NULL::BIGINT FROM links
  UNION ALL SELECT side, record_id, seq FROM acked
  UNION ALL SELECT CASE WHEN side = 'ticket' THEN 'issue' ELSE 'ticket' END, target_id, seq FROM acked),
unlinked_creates AS (
  SELECT c.seq, c.side, c.record_id FROM creates c
  WHERE NOT EXISTS (SELECT 1 FROM claims k WHERE k.side = c.side AND k.record_id = c.record_id
                    AND (k.since IS NULL OR k.since < c.seq))),
first_creates AS (
  SELECT min(u.seq) AS seq, u.side, u.record_id FROM unlinked_creates u
  JOIN content ct ON u.seq = ct.seq JOIN gate g ON u.seq = g.seq
  WHERE ct.content_ok AND g.ok GROUP BY u.side, u.record_id),
create_outcomes AS (
  SELECT c.seq, c.side, c.kind,
    CASE WHEN u.seq IS NULL OR c.seq > f.seq THEN 'suppressed'
         WHEN NOT ct.content_ok OR NOT g.ok THEN 'rejected' ELSE 'forwarded' END AS outcome,
    CASE WHEN u.seq IS NULL OR c.seq > f.seq THEN NULL WHEN NOT ct.content_ok THEN 'incomplete'
         WHEN NOT g.ok THEN 'missing_attachment' END AS reason
  FROM valid c LEFT JOIN unlinked_creates u ON c.seq = u.seq
  LEFT JOIN first_creates f ON c.side = f.side AND c.record_id = f.record_id
  JOIN content ct ON c.seq = ct.seq JOIN gate g ON c.seq = g.seq
  WHERE c.kind = 'create'),
update_outcomes AS (
  SELECT r.seq, r.side, r.kind,
    CASE WHEN r.link_oid IS NULL THEN 'rejected' WHEN NOT t.forwarded THEN 'suppressed'
         WHEN NOT ct.content_ok OR NOT g.ok THEN 'rejected' ELSE 'forwarded' END AS outcome,
    CASE WHEN r.link_oid IS NULL THEN 'unlinked' WHEN NOT t.forwarded THEN NULL
         WHEN NOT ct.content_ok THEN 'incomplete' WHEN NOT g.ok THEN 'missing_attachment' END AS reason
  FROM resolved r LEFT JOIN toggles t ON r.seq = t.seq
  JOIN content ct ON r.seq = ct.seq JOIN gate g ON r.seq = g.seq
  WHERE r.kind = 'update'),
comment_outcomes AS (
  SELECT r.seq, r.side, r.kind,
    CASE WHEN r.link_oid IS NULL OR t.text IS NULL THEN 'rejected' WHEN NOT p.forwarded THEN 'suppressed'
         ELSE 'forwarded' END AS outcome,
    CASE WHEN r.link_oid IS NULL THEN 'unlinked' WHEN t.text IS NULL THEN 'incomplete' END AS reason
  FROM resolved r JOIN comment_texts t ON r.seq = t.seq LEFT JOIN replay p ON r.seq = p.seq
  WHERE r.kind = 'comment'),
outcomes AS (
  SELECT seq, side, kind, 'rejected' AS outcome, 'corrupt' AS reason FROM quarantined
  UNION ALL SELECT * FROM create_outcomes
  UNION ALL SELECT * FROM update_outcomes
  UNION ALL SELECT * FROM comment_outcomes),
forwarded AS (SELECT seq, side, kind FROM outcomes WHERE outcome = 'forwarded'),
ref_counts AS (SELECT seq, CAST(count(*) AS INTEGER) AS n FROM refs GROUP BY seq)
"""


def _with(select: str) -> str:
    return f"WITH {CHAIN}\n{select}"


# --------------------------------------------------------------- scans
DEDUPE_CHANGE_LOG = _with("SELECT seq, ts, side, kind, payload FROM log1")
ROUTE_EVENTS = _with("SELECT seq, side || '_' || kind AS flow FROM log1")
QUARANTINE_CORRUPT_EVENTS = _with("SELECT * FROM quarantined")
SCAN_TICKET_EVENTS = _with("SELECT * FROM tickets")
SCAN_ISSUE_EVENTS = _with("""
SELECT seq, ts, kind, record_id, has_fields, summary, description, priority_id, status_name,
  CASE WHEN json_type(j, '$.fields.attachment') = 'ARRAY' THEN
    list_transform(json_extract(j, '$.fields.attachment[*]'),
                   lambda e: {'content': json_extract_string(e, '$.content'), 'filename': json_extract_string(e, '$.filename')})
  END AS attachments
FROM issues""")
SCAN_ISSUE_COMMENTS = _with("SELECT * FROM issue_comments")
SCAN_LINKS = _with("SELECT * FROM links")
SCAN_THREADS = _with("SELECT * FROM threads")
LAST_COMMENTS = _with("SELECT * FROM last_comments")
SCAN_TARGET_ATTACHMENTS = _with(f"""
SELECT side, record_id, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(e, '$.id') AS attachment_id
FROM (SELECT side, record_id, {_LIST_ITEMS.format(t='ticket.attachments', i='fields.attachment')} AS items
      FROM (SELECT side, record_id, TRY_CAST(payload AS JSON) AS j,
              row_number() OVER (PARTITION BY side, record_id ORDER BY taken_at DESC, snapshot_id DESC) AS rn
            FROM attachment_listings) WHERE rn = 1),
     unnest(items) WITH ORDINALITY AS t(e, pos)""")

# --------------------------------------------------------- translation
EXTRACT_DESCRIPTIONS = _with(f"SELECT seq, {_desc_text('description')} AS text FROM ticket_records")
EXTRACT_COMMENT_TEXT = _with(f"SELECT seq, {_comment_text('comment')} AS text FROM tickets WHERE kind = 'comment'")
FILTER_COMPLETE_ISSUES = _with("SELECT seq, kind, record_id FROM issues WHERE complete")
_TICKET_STATUS = ("CAST(CASE status_name WHEN 'To Do' THEN 2 WHEN 'In Progress' THEN 3 WHEN 'Done' THEN 5 "
                  "ELSE 4 END AS INTEGER)")
_PRIORITY_INT = "CASE WHEN regexp_matches(priority_id, '^[+-]?[0-9]+$') THEN TRY_CAST(priority_id AS HUGEINT) END"
_TICKET_PRIORITY = f"TRY_CAST(CASE WHEN {_PRIORITY_INT} = 1 THEN 1 ELSE {_PRIORITY_INT} - 1 END AS INTEGER)"
_TRANSITION = "CASE WHEN status = 'Pending' THEN '21' WHEN status IN ('Resolved', 'Closed') THEN '31' ELSE '11' END"
_ISSUE_PRIORITY = ("CAST(CASE WHEN priority = 'Low' THEN 1 WHEN priority = 'Medium' THEN 3 WHEN priority = 'High' "
                   "THEN 4 WHEN priority = 'Urgent' THEN 5 ELSE 2 END AS INTEGER)")
MAP_STATUS_TO_TICKET = _with(f"SELECT seq, status_name, {_TICKET_STATUS} AS ticket_status FROM issues WHERE complete")
MAP_PRIORITY_TO_TICKET = _with(f"SELECT seq, priority_id, {_TICKET_PRIORITY} AS ticket_priority FROM issues WHERE complete")
MAP_STATUS_TO_TRANSITION = _with(f"SELECT seq, status, {_TRANSITION} AS transition_id FROM ticket_records")
MAP_PRIORITY_TO_ISSUE = _with(f"SELECT seq, priority, {_ISSUE_PRIORITY} AS priority_code FROM ticket_records")
_ISSUE_RECORD = (f"seq, record_id AS source_id, 'IN2' AS project_key, subject AS summary, "
                 f"{_desc_text('description')} AS description, '10004' AS issuetype_id")
BUILD_ISSUE_CREATES = _with(f"""SELECT {_ISSUE_RECORD}, {_TRANSITION} AS transition_id, {_ISSUE_PRIORITY} AS priority_code
FROM tickets WHERE kind = 'create'""")
BUILD_ISSUE_UPDATES = _with(f"""SELECT {_ISSUE_RECORD}, {_ISSUE_PRIORITY} AS priority_code
FROM tickets WHERE kind = 'update'""")
_TICKET_RECORD = (f"seq, record_id AS source_id, summary AS subject, description, {_TICKET_PRIORITY} AS priority, "
                  f"{_TICKET_STATUS} AS status")
BUILD_TICKET_CREATES = _with(f"""SELECT {_TICKET_RECORD}, 2 AS workspace_id, CAST(23000998869 AS BIGINT) AS requester_id
FROM issues WHERE complete AND kind = 'create'""")
BUILD_TICKET_UPDATES = _with(f"""SELECT {_TICKET_RECORD}, 2 AS source
FROM issues WHERE complete AND kind = 'update'""")
BUILD_TICKET_NOTES = _with("SELECT seq, body, false AS private FROM issue_comments WHERE body IS NOT NULL")
BUILD_ISSUE_COMMENTS = _with(f"""SELECT seq, {_comment_text('comment')} AS body FROM tickets
WHERE kind = 'comment' AND {_comment_text('comment')} IS NOT NULL""")

# --------------------------------------------------------- attachments
EXTRACT_TICKET_ATTACHMENTS = _with("SELECT * FROM ticket_anchors")
PLAIN_HYPERLINKS_REPORT = _with("SELECT seq, pos, href, name FROM ticket_anchors WHERE attachment_id IS NULL")
EXPLODE_ISSUE_ATTACHMENTS = _with("SELECT * FROM issue_elements")
NORMALIZE_FILE_NAMES = _with(f"""
SELECT seq, pos, 'ticket' AS side, {_nows('name')} AS file_name FROM ticket_anchors
UNION ALL SELECT seq, pos, 'issue', {_nows('name')} FROM issue_elements""")
LOAD_ATTACHMENT_CONTENT = _with("SELECT seq, pos, side, blob_key, found, size FROM loaded")
MISSING_BLOBS_REPORT = _with("SELECT seq, pos, side, blob_key FROM loaded WHERE NOT found")
GATE_ON_ATTACHMENTS = _with("SELECT * FROM gate")
BUNDLE_TICKET_ATTACHMENTS = _with("""
SELECT l.seq, list({'pos': l.pos, 'name': l.file_name, 'blob_key': l.blob_key} ORDER BY l.pos) AS files,
  CAST(sum(l.size) AS BIGINT) AS total_bytes
FROM loaded l JOIN gate g ON l.seq = g.seq WHERE l.side = 'issue' AND g.ok AND g.n_refs > 0 GROUP BY l.seq""")
PLAN_ATTACHMENT_UPLOADS = _with("""
SELECT l.seq, l.pos, CASE WHEN f.kind = 'update' THEN r.target_id END AS target_id,
  CASE WHEN f.kind = 'create' THEN l.seq END AS depends_on_seq, l.file_name, l.blob_key
FROM loaded l JOIN forwarded f ON l.seq = f.seq LEFT JOIN resolved r ON l.seq = r.seq
WHERE l.side = 'ticket' AND f.side = 'ticket' AND f.kind IN ('create', 'update')""")

# ---------------------------------------------------------------- links
RESOLVE_LINKS = _with("SELECT * FROM resolved")
DUPLICATE_LINKS_REPORT = _with("""
SELECT 'ticket' AS side, ticket_id AS record_id, count(*) AS n_links, list(DISTINCT issue_id ORDER BY issue_id) AS partners,
  min(issue_id) AS chosen FROM links GROUP BY ticket_id HAVING count(*) >= 2
UNION ALL
SELECT 'issue', issue_id, count(*), list(DISTINCT ticket_id ORDER BY ticket_id), min(ticket_id)
FROM links GROUP BY issue_id HAVING count(*) >= 2""")
TOGGLE_UPDATES = _with("SELECT * FROM toggles")
_FLAGS = """SELECT l.link_oid, l.issue_id, l.ticket_id,
  CASE WHEN coalesce(c.n, 0) % 2 = 1 THEN NOT l.updated ELSE l.updated END AS updated, coalesce(c.n, 0) AS n_updates
FROM links l LEFT JOIN (SELECT link_oid, count(*) AS n FROM toggles GROUP BY link_oid) c ON l.link_oid = c.link_oid"""
UPDATE_LINK_FLAGS = _with(_FLAGS)
_INSERTS = """SELECT a.seq, CASE WHEN a.side = 'issue' THEN a.record_id ELSE a.target_id END AS issue_id,
  CASE WHEN a.side = 'ticket' THEN a.record_id ELSE a.target_id END AS ticket_id, false AS updated
FROM acked a WHERE NOT EXISTS (SELECT 1 FROM link_choice c WHERE c.side = a.side AND c.record_id = a.record_id)"""
INSERT_LINKS = _with(_INSERTS)
NEXT_ID_LINKS = _with(f"""SELECT link_oid, issue_id, ticket_id, updated FROM ({_FLAGS})
UNION ALL SELECT NULL, issue_id, ticket_id, updated FROM ({_INSERTS})""")

# -------------------------------------------------------------- creates
FILTER_UNLINKED_CREATES = _with("SELECT * FROM unlinked_creates")
FIRST_CREATES = _with("SELECT * FROM first_creates")
CREATE_ACK_STATUS = _with("""
SELECT f.seq, f.side, f.record_id,
  CASE WHEN g.target_id IS NOT NULL THEN 'linked' WHEN a.n IS NOT NULL THEN 'failed' ELSE 'pending' END AS status,
  g.target_id, coalesce(a.n, 0) AS n_acks
FROM first_creates f LEFT JOIN good_acks g ON f.seq = g.seq
LEFT JOIN (SELECT seq, count(*) AS n FROM create_acks GROUP BY seq) a ON f.seq = a.seq""")

# ------------------------------------------------------------- comments
FILTER_COMMENT_ECHOES = _with("""SELECT seq, text, last_body, NOT coalesce(text = last_body, false) AS forwarded
FROM linked_comments""")
REPLAY_COMMENTS = _with("SELECT * FROM replay")

# ---------------------------------------------------------------- flows
EVENT_OUTCOMES = _with("SELECT * FROM outcomes")
COMPACT_BACKLOG = _with("""SELECT f.seq, f.side, f.kind, r.target_id,
  CASE WHEN f.kind = 'update' THEN count(*) OVER (PARTITION BY f.side, f.kind, r.target_id) - 1 ELSE 0 END AS n_replaced
FROM forwarded f LEFT JOIN resolved r ON r.seq = f.seq
QUALIFY f.kind <> 'update' OR row_number() OVER (PARTITION BY f.side, f.kind, r.target_id ORDER BY f.seq DESC) = 1""")
FIELD_CHANGES = _with("""
SELECT seq, field, side, record_id, previous_seq, old_value, new_value FROM (
  SELECT s.seq, s.side, s.record_id, field, value AS new_value,
    lag(s.seq) OVER w AS previous_seq, lag(value) OVER w AS old_value
  FROM (
    SELECT t.seq, 'ticket' AS side, record_id, unnest(['title', 'description', 'status', 'priority', 'attachments']) AS field,
      unnest([subject, description, status, priority, coalesce((SELECT string_agg(DISTINCT attachment_id, chr(10) ORDER BY attachment_id)
        FROM ticket_anchors a WHERE a.seq = t.seq), '')]) AS value
    FROM ticket_records t
    UNION ALL
    SELECT i.seq, 'issue', record_id, unnest(['title', 'description', 'status', 'priority', 'attachments']),
      unnest([summary, description, status_name, priority_id, coalesce((SELECT string_agg(DISTINCT url, chr(10) ORDER BY url)
        FROM issue_elements a WHERE a.seq = i.seq), '')])
    FROM issues i WHERE complete) s JOIN log1 l ON l.seq = s.seq
  WINDOW w AS (PARTITION BY s.side, s.record_id, field ORDER BY l.ts, s.seq))
WHERE previous_seq IS NOT NULL AND old_value IS DISTINCT FROM new_value""")
INCREMENTAL_SYNC_BATCHES = _with("SELECT seq, outcome, reason FROM outcomes")
COLLECT_REJECTS = _with("""SELECT o.seq, o.side, o.kind, o.reason, l.payload FROM outcomes o JOIN log1 l ON o.seq = l.seq
WHERE o.outcome = 'rejected'""")
OUTCOME_SUMMARY = _with("SELECT side, kind, outcome, reason, count(*) AS n_events FROM outcomes GROUP BY ALL")
BUILD_ISSUE_TRANSITIONS = _with(f"""SELECT t.seq, r.target_id, {_TRANSITION} AS transition_id
FROM tickets t JOIN forwarded f ON t.seq = f.seq JOIN resolved r ON t.seq = r.seq WHERE t.kind = 'update'""")
SYNC_TICKET_CREATES = _with(f"""SELECT {_ISSUE_RECORD}, {_TRANSITION} AS transition_id, {_ISSUE_PRIORITY} AS priority_code,
  coalesce(rc.n, 0) AS n_uploads
FROM tickets t JOIN forwarded f USING (seq) LEFT JOIN ref_counts rc USING (seq) WHERE t.kind = 'create'""")
SYNC_TICKET_UPDATES = _with(f"""SELECT seq, record_id AS source_id, r.target_id, 'IN2' AS project_key, subject AS summary,
  {_desc_text('description')} AS description, '10004' AS issuetype_id, {_TRANSITION} AS transition_id,
  {_ISSUE_PRIORITY} AS priority_code, coalesce(rc.n, 0) AS n_uploads
FROM tickets t JOIN forwarded f USING (seq) JOIN (SELECT seq, target_id FROM resolved) r USING (seq)
LEFT JOIN ref_counts rc USING (seq) WHERE t.kind = 'update'""")
SYNC_ISSUE_CREATES = _with(f"""SELECT {_TICKET_RECORD}, 2 AS workspace_id, CAST(23000998869 AS BIGINT) AS requester_id,
  coalesce(rc.n, 0) AS n_files
FROM issues i JOIN forwarded f USING (seq) LEFT JOIN ref_counts rc USING (seq) WHERE i.kind = 'create'""")
SYNC_ISSUE_UPDATES = _with(f"""SELECT seq, record_id AS source_id, r.target_id, summary AS subject, description,
  {_TICKET_PRIORITY} AS priority, {_TICKET_STATUS} AS status, 2 AS source, coalesce(rc.n, 0) AS n_files
FROM issues i JOIN forwarded f USING (seq) JOIN (SELECT seq, target_id FROM resolved) r USING (seq)
LEFT JOIN ref_counts rc USING (seq) WHERE i.kind = 'update'""")
SYNC_TICKET_COMMENTS = _with("""SELECT p.seq, c.record_id AS source_id, c.target_id, p.text AS body
FROM replay p JOIN linked_comments c USING (seq) JOIN forwarded f USING (seq) WHERE c.side = 'ticket'""")
SYNC_ISSUE_COMMENTS = _with("""SELECT p.seq, c.record_id AS source_id, c.target_id, p.text AS body, false AS private
FROM replay p JOIN linked_comments c USING (seq) JOIN forwarded f USING (seq) WHERE c.side = 'issue'""")

# -------------------------------------------------------------- reports
EVENT_VOLUME_BY_DAY = _with("""
SELECT CAST(timezone('UTC', c.ts) AS DATE) AS day, c.side, c.kind, count(*) AS n_rows, count(DISTINCT c.seq) AS n_events,
  count(DISTINCT q.seq) AS n_corrupt
FROM change_log c LEFT JOIN quarantined q ON c.seq = q.seq GROUP BY ALL""")
BUSIEST_RECORDS = _with("""
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, side, record_id) AS INTEGER) AS rank, * FROM (
  SELECT side, record_id, count(*) AS n_events, count(*) FILTER (WHERE kind = 'create') AS n_creates,
    count(*) FILTER (WHERE kind = 'update') AS n_updates, count(*) FILTER (WHERE kind = 'comment') AS n_comments
  FROM valid GROUP BY side, record_id)
ORDER BY n_events DESC, side, record_id LIMIT 20""")
LATE_EVENTS_REPORT = _with("""
SELECT seq, ts, side, kind, CAST(floor((epoch_us(high) - epoch_us(ts)) / 1000000) AS BIGINT) AS lateness_seconds FROM (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM log1)
WHERE epoch_us(high) - epoch_us(ts) > CAST(3600000000 AS BIGINT)""")
LINK_HEALTH = _with("""
SELECT l.link_oid, l.ticket_id, l.issue_id, coalesce(u.n, 0) AS n_updates, coalesce(u.f, 0) AS n_updates_forwarded,
  coalesce(u.n, 0) - coalesce(u.f, 0) AS n_updates_suppressed, coalesce(c.n, 0) AS n_comments,
  coalesce(c.e, 0) AS n_comment_echoes
FROM links l
LEFT JOIN (SELECT link_oid, count(*) AS n, count(*) FILTER (WHERE forwarded) AS f FROM toggles GROUP BY link_oid) u
  ON l.link_oid = u.link_oid
LEFT JOIN (SELECT link_oid, count(*) AS n, count(*) FILTER (WHERE NOT forwarded) AS e FROM replay GROUP BY link_oid) c
  ON l.link_oid = c.link_oid""")
ATTACHMENT_BYTES_BY_DAY = _with("""
SELECT CAST(timezone('UTC', v.ts) AS DATE) AS day, CASE WHEN f.side = 'ticket' THEN 'issue' ELSE 'ticket' END AS target_side,
  count(DISTINCT l.seq) AS n_events, count(*) AS n_files, CAST(sum(l.size) AS BIGINT) AS n_bytes
FROM loaded l JOIN forwarded f ON l.seq = f.seq JOIN log1 v ON l.seq = v.seq
WHERE f.kind IN ('create', 'update') GROUP BY ALL""")

# ------------------------------------------------- after a finished run
_OTHER = "CASE WHEN {0}side = 'ticket' THEN 'issue' ELSE 'ticket' END"
_ACKED_FIRST = "SELECT f.seq, f.side, f.record_id, a.target_id FROM first_creates f JOIN good_acks a ON a.seq = f.seq"
_INSERTED = """inserted AS (
  SELECT a.seq, CASE WHEN side = 'issue' THEN record_id ELSE target_id END AS issue_id,
    CASE WHEN side = 'ticket' THEN record_id ELSE target_id END AS ticket_id
  FROM acked a WHERE NOT EXISTS (SELECT 1 FROM link_choice c WHERE c.side = a.side AND c.record_id = a.record_id)),
all_links AS (SELECT issue_id, ticket_id FROM links UNION ALL SELECT issue_id, ticket_id FROM inserted)"""

NEXT_TARGET_ATTACHMENTS = f"""WITH {CHAIN},
listings AS (
  SELECT side, record_id, TRY_CAST(payload AS JSON) AS j FROM attachment_listings
  QUALIFY row_number() OVER (PARTITION BY side, record_id ORDER BY taken_at DESC, snapshot_id DESC) = 1),
listed AS (
  SELECT side, record_id, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(e, '$.id') AS attachment_id
  FROM (SELECT side, record_id, {_LIST_ITEMS.format(t='ticket.attachments', i='fields.attachment')} AS items FROM listings),
       unnest(items) WITH ORDINALITY AS t(e, pos)),
writes AS (
  SELECT {_OTHER.format('')} AS side, target_id AS record_id, max(seq) AS seq FROM (
    SELECT f.seq, f.side, r.target_id FROM forwarded f JOIN resolved r ON r.seq = f.seq WHERE f.kind = 'update'
    UNION ALL SELECT seq, side, target_id FROM ({_ACKED_FIRST})) GROUP BY ALL)
SELECT side, record_id, pos, attachment_id, CAST(NULL AS BIGINT) AS written_by, CAST(NULL AS VARCHAR) AS blob_key
FROM listed l WHERE NOT EXISTS (SELECT 1 FROM writes w WHERE w.side = l.side AND w.record_id = l.record_id)
UNION ALL SELECT w.side, w.record_id, r.pos, NULL, w.seq, r.blob_key FROM writes w JOIN refs r ON r.seq = w.seq"""

RECONCILE_RECORDS = f"""WITH {CHAIN}, {_INSERTED},
t AS (SELECT e.*, l.ts AS at FROM ticket_records e JOIN log1 l ON l.seq = e.seq
      QUALIFY row_number() OVER (PARTITION BY e.record_id ORDER BY l.ts DESC, e.seq DESC) = 1),
i AS (SELECT e.*, l.ts AS at FROM issues e JOIN log1 l ON l.seq = e.seq WHERE e.complete
      QUALIFY row_number() OVER (PARTITION BY e.record_id ORDER BY l.ts DESC, e.seq DESC) = 1),
compared AS (
  SELECT p.ticket_id, p.issue_id, t.seq AS ticket_seq, i.seq AS issue_seq,
    CASE WHEN t.at > i.at OR (t.at = i.at AND t.seq > i.seq) THEN 'ticket' ELSE 'issue' END AS newer_side,
    t.subject IS DISTINCT FROM i.summary AS subject_differs,
    i.description IS DISTINCT FROM t.description AND i.description IS DISTINCT FROM {_desc_text('t.description')} AS description_differs,
    ({_TRANSITION}, {_TICKET_STATUS}) NOT IN (('11', 2), ('21', 3), ('31', 4), ('31', 5)) AS status_differs,
    {_TICKET_PRIORITY} IS DISTINCT FROM CASE {_ISSUE_PRIORITY} WHEN 1 THEN 1 ELSE {_ISSUE_PRIORITY} - 1 END AS priority_differs
  FROM (SELECT DISTINCT * FROM all_links) p JOIN t ON t.record_id = p.ticket_id JOIN i ON i.record_id = p.issue_id)
SELECT * FROM compared WHERE subject_differs OR description_differs OR status_differs OR priority_differs"""

BACKFILL_COMMENTS = f"""WITH {CHAIN},
lists AS (SELECT side, record_id, {_LIST_ITEMS.format(t='conversations', i='comments')} AS items,
            json_type(j, CASE WHEN side = 'ticket' THEN '$.conversations' ELSE '$.comments' END) = 'ARRAY' AS readable FROM latest_threads),
said AS (
  SELECT side, record_id, CAST(pos - 1 AS INTEGER) AS pos,
    CASE WHEN side = 'ticket' THEN json_extract_string(e, '$.body_text') ELSE json_extract_string(e, '$.body') END AS body
  FROM lists, unnest(items) WITH ORDINALITY AS t(e, pos)
  WHERE side = 'issue' OR json_extract_string(e, '$.private') IS DISTINCT FROM 'true'),
nth AS (SELECT *, row_number() OVER (PARTITION BY side, record_id, body ORDER BY pos) AS k FROM said WHERE body IS NOT NULL)
SELECT n.side, n.record_id, n.pos, c.target_id, n.body
FROM nth n JOIN link_choice c ON c.rn = 1 AND c.side = n.side AND c.record_id = n.record_id
JOIN lists l ON l.readable AND l.side <> n.side AND l.record_id = c.target_id
WHERE NOT EXISTS (SELECT 1 FROM nth p WHERE p.side <> n.side AND p.record_id = c.target_id AND p.body = n.body AND p.k = n.k)"""

REPLICATION_LAG = f"""WITH {CHAIN},
linked AS (
  SELECT seq, 'update' AS kind, link_oid, forwarded FROM toggles
  UNION ALL SELECT seq, 'comment', link_oid, forwarded FROM replay),
followed AS (
  SELECT l.seq, lead(g.side) OVER w <> g.side AND NOT lead(l.forwarded) OVER w AS confirmed, lead(g.ts) OVER w AS confirmed_at
  FROM linked l JOIN log1 g ON g.seq = l.seq WINDOW w AS (PARTITION BY l.kind, l.link_oid ORDER BY l.seq)),
confirmed AS (
  SELECT seq, confirmed_at FROM followed WHERE confirmed
  UNION ALL SELECT seq, min(acked_at) FROM create_acks WHERE ok AND target_id IS NOT NULL GROUP BY seq),
lags AS (
  SELECT CAST(g.ts AS DATE) AS day, f.side, f.kind, (epoch_us(c.confirmed_at) - epoch_us(g.ts)) / 1000000 AS lag
  FROM forwarded f JOIN log1 g ON g.seq = f.seq LEFT JOIN confirmed c ON c.seq = f.seq)
SELECT day, side, kind, count(*) AS n_forwarded, count(lag) AS n_confirmed, quantile_disc(lag, 0.5) AS p50_seconds,
  quantile_disc(lag, 0.95) AS p95_seconds, max(lag) AS max_seconds FROM lags GROUP BY ALL"""

RETRY_UNDELIVERED = f"""WITH {CHAIN}, {_INSERTED},
refused AS (
  SELECT max(c.seq) AS seq, c.side, 'create' AS kind, c.record_id FROM creates c
  JOIN content ct ON ct.seq = c.seq AND ct.content_ok JOIN gate g ON g.seq = c.seq AND g.ok
  JOIN first_creates f ON f.side = c.side AND f.record_id = c.record_id
  WHERE f.seq IN (SELECT seq FROM create_acks) AND f.seq NOT IN (SELECT seq FROM good_acks)
    AND NOT EXISTS (SELECT 1 FROM all_links l WHERE c.record_id = CASE WHEN c.side = 'issue' THEN l.issue_id ELSE l.ticket_id END)
  GROUP BY c.side, c.record_id),
late AS (
  SELECT r.seq, r.side, r.kind, r.record_id, i.seq AS link, CASE WHEN r.side = 'issue' THEN i.ticket_id ELSE i.issue_id END AS target_id
  FROM resolved r LEFT JOIN inserted i ON i.seq < r.seq AND r.record_id = CASE WHEN r.side = 'issue' THEN i.issue_id ELSE i.ticket_id END
  WHERE r.link_oid IS NULL QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY i.seq) = 1),
replayed AS (
  SELECT seq, row_number() OVER (PARTITION BY link ORDER BY seq) % 2 = 1 AS sent FROM late WHERE kind = 'update' AND link IS NOT NULL
  UNION ALL
  SELECT seq, text IS DISTINCT FROM CASE WHEN row_number() OVER w = 1 THEN last_body ELSE lag(text) OVER w END
  FROM (SELECT l.*, t.text, c.last_body FROM late l JOIN comment_texts t ON t.seq = l.seq AND t.text IS NOT NULL
        LEFT JOIN last_comments c ON c.side <> l.side AND c.record_id = l.target_id WHERE l.link IS NOT NULL)
  WINDOW w AS (PARTITION BY link ORDER BY seq)),
judged AS (
  SELECT l.*, CASE WHEN link IS NULL THEN 'unlinked' WHEN l.kind = 'comment' AND p.sent IS NULL THEN 'incomplete' WHEN NOT p.sent THEN NULL
                   WHEN NOT ct.content_ok THEN 'incomplete' WHEN NOT g.ok THEN 'missing_attachment' END AS reason, p.sent
  FROM late l LEFT JOIN replayed p ON p.seq = l.seq LEFT JOIN content ct ON ct.seq = l.seq LEFT JOIN gate g ON g.seq = l.seq)
SELECT seq, side, kind, record_id, CAST(NULL AS VARCHAR) AS target_id, 'forwarded' AS outcome, CAST(NULL AS VARCHAR) AS reason FROM refused
UNION ALL SELECT seq, side, kind, record_id, target_id,
  CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN sent THEN 'forwarded' ELSE 'suppressed' END, reason FROM judged"""
