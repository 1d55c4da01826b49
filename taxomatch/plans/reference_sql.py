"""Independent DuckDB statements of what the jobs return, used as test oracles.

Each constant is one self-contained DuckDB query over the input tables
registered as views under their own names (patent_export, ipc_ksic_rules,
ksic_goods, vector_store, store_commits, search_requests). They state the
results plainly: prefix matching uses ``starts_with`` joins, ranking uses
window functions over all pairs, and numbering uses ``row_number``. The
Spark jobs compute the same results with different, scalable plans, and the
tests compare the two.
"""

from __future__ import annotations

# White space, as a regex class, in RE2 syntax (same characters as the jobs).
WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

MODEL = "txt-embed-s"
DIM = 32


def _trim(v: str) -> str:
    return f"regexp_replace({v}, '^{WS}+|{WS}+$', '', 'g')"


def _squeeze(v: str) -> str:
    return f"regexp_replace(regexp_replace({v}, '{WS}+', ' ', 'g'), '^ | $', '', 'g')"


def _clean(v: str) -> str:
    s = _squeeze(v)
    return f"(CASE WHEN {v} IS NULL THEN '' WHEN lower({s}) IN ('', 'nan', 'none') THEN '' ELSE {s} END)"


_IPC = (
    f"^{WS}*([A-Z]){WS}*([0-9]{{1,2}}){WS}*([A-Z])"
    f"(?:{WS}*-?{WS}*([0-9]+){WS}*/{WS}*([0-9]+))?{WS}*$"
)


def _ipc(t: str) -> str:
    g = [f"regexp_extract({t}, '{_IPC}', {i})" for i in range(1, 6)]
    main = f"(CASE WHEN ltrim({g[3]}, '0') = '' THEN '0' ELSE ltrim({g[3]}, '0') END)"
    tail = f"(CASE WHEN {g[3]} = '' THEN '' ELSE ' ' || {main} || '/' || {g[4]} END)"
    return f"(CASE WHEN regexp_matches({t}, '{_IPC}') THEN {g[0]} || lpad({g[1]}, 2, '0') || {g[2]} || {tail} END)"


def _prefix(p: str) -> str:
    inner = f"regexp_replace(regexp_replace({_trim(p)}, '%+$', ''), '{WS}+$', '')"
    return f"(CASE WHEN {p} IS NULL THEN '' ELSE {inner} END)"


def _range_a(t: str) -> str:
    return _trim(f"substr({t}, 1, position('~' IN {t}) - 1)")


def _range_b(t: str) -> str:
    return _trim(f"substr({t}, position('~' IN {t}) + 1)")


def _is_digit_range(t: str) -> str:
    return (
        f"(position('~' IN {t}) > 0 AND regexp_full_match({_range_a(t)}, '[0-9]+') "
        f"AND regexp_full_match({_range_b(t)}, '[0-9]+'))"
    )


def _cell_tokens(c: str) -> str:
    return f"list_filter(list_transform(string_split({_trim(c)}, ','), lambda t: {_trim('t')}), lambda t: t <> '')"


def _expand(c: str) -> str:
    a, b = _range_a("t"), _range_b("t")
    width = f"CAST(greatest(length({a}), length({b})) AS INTEGER)"
    seq = f"list_transform(range(CAST({a} AS BIGINT), CAST({b} AS BIGINT) + 1), lambda x: lpad(CAST(x AS VARCHAR), {width}, '0'))"
    per_token = f"lambda t: CASE WHEN {_is_digit_range('t')} THEN {seq} ELSE [t] END"
    missing = f"({c} IS NULL OR {_trim(c)} = '' OR lower({_trim(c)}) = 'nan')"
    return f"(CASE WHEN {missing} THEN []::VARCHAR[] ELSE list_sort(list_distinct(flatten(list_transform({_cell_tokens(c)}, {per_token})))) END)"


def _pad(c: str) -> str:
    s = f"CAST(abs(CAST(trunc({c}) AS BIGINT)) AS VARCHAR)"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN trunc({c}) < 0 THEN '-' || lpad({s}, CAST(greatest(length({s}), 4) AS INTEGER), '0') "
        f"ELSE lpad({s}, CAST(greatest(length({s}), 5) AS INTEGER), '0') END)"
    )


def _dot(a: str, b: str) -> str:
    prod = f"list_transform({a}, lambda x, i: CAST(x AS DOUBLE) * CAST({b}[i] AS DOUBLE))"
    return f"list_reduce(list_prepend(0.0::DOUBLE, {prod}), lambda p, q: p + q)"


def _round6(x: str) -> str:
    return f"(CAST(round(CAST({x} AS DECIMAL(38, 18)), 6) AS DOUBLE) + 0.0)"


def _pct(n: str, d: str) -> str:
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(round(CAST(100 * {n} AS DECIMAL(38, 6)) / {d}, 1) AS DOUBLE) END)"


def _mean6(x: str) -> str:
    """Mean of six-decimal values, rounded half up to six decimals, exactly."""
    s = f"sum(CAST(round({x} * 1000000) AS HUGEINT))"
    n = "CAST(count(*) AS HUGEINT)"
    q = f"(CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) ELSE -((-2 * {s} + {n}) // (2 * {n})) END)"
    return f"(CAST({q} AS DOUBLE) / 1000000.0)"


def _subclass(lst: str) -> str:
    return f"(CASE WHEN len({lst}) > 0 THEN substr({lst}[1], 1, 4) ELSE '' END)"


_ZEROS = f"list_transform(range({DIM}), lambda i: CAST(0 AS FLOAT))"

# Shared views: prepared tables, candidates, vectors, scores and the top 10.
_VIEWS = f"""
tokens AS MATERIALIZED (
  SELECT src_pos, CAST(pos AS INTEGER) AS pos, token, {_ipc('token')} AS code FROM (
    SELECT src_pos, unnest(string_split(ipc_raw, ',')) AS token,
           generate_subscripts(string_split(ipc_raw, ','), 1) AS pos
    FROM patent_export WHERE ipc_raw IS NOT NULL)
),
ipc_lists AS MATERIALIZED (
  SELECT e.src_pos, coalesce(l.ipc_list, []::VARCHAR[]) AS ipc_list
  FROM patent_export e LEFT JOIN (
    SELECT src_pos, list(code ORDER BY pos) AS ipc_list FROM (
      SELECT src_pos, pos, code, row_number() OVER (PARTITION BY src_pos, code ORDER BY pos) AS rn
      FROM tokens WHERE code IS NOT NULL) WHERE rn = 1 GROUP BY src_pos) l USING (src_pos)
),
kept AS MATERIALIZED (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY src_pos) AS rn
    FROM patent_export WHERE record_id IS NOT NULL AND record_id <> '') WHERE rn = 1
),
records AS MATERIALIZED (
  SELECT k.record_id, k.src_pos, {_clean('k.title_raw')} AS title, l.ipc_list
  FROM kept k JOIN ipc_lists l USING (src_pos)
),
rules AS MATERIALIZED (
  SELECT * FROM (
    SELECT src_pos, {_prefix('ipc_pattern')} AS ipc_prefix, {_expand('ksic_cell')} AS ksic_set
    FROM ipc_ksic_rules WHERE ipc_pattern IS NOT NULL AND ksic_cell IS NOT NULL) WHERE ipc_prefix <> ''
),
catalog AS MATERIALIZED (
  SELECT * FROM (
    SELECT src_pos, {_pad('ksic_code')} AS ksic5, {_clean('item_raw')} AS item_text
    FROM ksic_goods WHERE ksic_code IS NOT NULL AND item_raw IS NOT NULL) WHERE item_text <> ''
),
items AS MATERIALIZED (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) - 1 AS BIGINT) AS item_id, item_text
  FROM (SELECT item_text, min(src_pos) AS first_pos FROM catalog GROUP BY item_text)
),
postings AS MATERIALIZED (SELECT DISTINCT c.ksic5, i.item_id FROM catalog c JOIN items i USING (item_text)),
code_matches AS MATERIALIZED (
  SELECT c.record_id, c.code, u.src_pos AS rule_pos, u.ipc_prefix
  FROM (SELECT record_id, unnest(ipc_list) AS code FROM records) c
  JOIN rules u ON starts_with(c.code, u.ipc_prefix)
),
mapped AS MATERIALIZED (
  SELECT r.*, coalesce(p.ksic_prefixes, []::VARCHAR[]) AS ksic_prefixes
  FROM records r LEFT JOIN (
    SELECT m.record_id, list_sort(list_distinct(flatten(list(u.ksic_set)))) AS ksic_prefixes
    FROM code_matches m JOIN rules u ON u.src_pos = m.rule_pos GROUP BY m.record_id) p USING (record_id)
),
candidates AS MATERIALIZED (
  SELECT DISTINCT m.record_id, p.item_id
  FROM (SELECT record_id, unnest(ksic_prefixes) AS prefix FROM mapped) m
  JOIN postings p ON starts_with(p.ksic5, m.prefix)
),
usable AS MATERIALIZED (
  SELECT text_sha256, embedding, chunk_id FROM (
    SELECT s.text_sha256, s.embedding, s.chunk_id,
           row_number() OVER (PARTITION BY s.text_sha256
                              ORDER BY c.committed_at DESC, s.written_at DESC, s.chunk_id DESC, s.embedding ASC) AS rn
    FROM vector_store s JOIN store_commits c ON s.chunk_id = c.chunk_id AND c.committed_at IS NOT NULL
    WHERE s.model = '{MODEL}' AND s.dim = {DIM} AND s.embedding IS NOT NULL AND len(s.embedding) = {DIM}
      AND list_bool_and(list_transform(s.embedding, lambda x: isfinite(x)))) WHERE rn = 1
),
units AS MATERIALIZED (
  SELECT text_sha256, list_transform(embedding, lambda x: CAST(CAST(x AS DOUBLE) / nrm AS FLOAT)) AS unit
  FROM (SELECT *, CASE WHEN n = 0 THEN 1.0 ELSE n END AS nrm FROM (
    SELECT *, sqrt({_dot('embedding', 'embedding')}) AS n FROM usable))
),
record_vecs AS MATERIALIZED (
  SELECT r.record_id, CASE WHEN r.title = '' THEN {_ZEROS} ELSE u.unit END AS unit
  FROM records r LEFT JOIN units u ON u.text_sha256 = sha256(r.title)
  WHERE r.title = '' OR u.unit IS NOT NULL
),
item_vecs AS MATERIALIZED (
  SELECT i.item_id, u.unit FROM items i JOIN units u ON u.text_sha256 = sha256(i.item_text)
),
scored AS MATERIALIZED (
  SELECT c.record_id, c.item_id, {_round6(_dot('rv.unit', 'iv.unit'))} AS similarity
  FROM candidates c JOIN record_vecs rv USING (record_id) JOIN item_vecs iv USING (item_id)
),
ranked AS MATERIALIZED (
  SELECT s.*, CAST(row_number() OVER (PARTITION BY record_id ORDER BY similarity DESC, item_id) AS INTEGER) AS rank
  FROM scored s
),
top10 AS MATERIALIZED (
  SELECT r.record_id, r.rank, r.item_id, i.item_text, r.similarity
  FROM ranked r JOIN items i USING (item_id) WHERE r.rank <= 10
)"""


def with_views(body: str, extra: str = "") -> str:
    """A complete DuckDB query: the shared views, ``extra`` views, then ``body``."""
    more = f",\n{extra}" if extra else ""
    return f"WITH {_VIEWS}{more}\n{body}"


CLEAN_TITLES_SQL = f"SELECT src_pos, {_clean('title_raw')} AS title FROM patent_export"

CLEAN_ITEM_TEXTS_SQL = f"SELECT src_pos, {_clean('item_raw')} AS item_text FROM ksic_goods"

NORMALIZE_IPC_CODES_SQL = with_views("SELECT src_pos, pos, token, code FROM tokens")

PARSE_IPC_LISTS_SQL = with_views("SELECT src_pos, ipc_list FROM ipc_lists")

RULE_PATTERNS_TO_PREFIXES_SQL = f"SELECT src_pos, {_prefix('ipc_pattern')} AS ipc_prefix FROM ipc_ksic_rules"

EXPAND_KSIC_CELLS_SQL = f"SELECT src_pos, {_expand('ksic_cell')} AS ksic_set FROM ipc_ksic_rules"

PAD_KSIC_CODES_SQL = f"SELECT src_pos, {_pad('ksic_code')} AS ksic5 FROM ksic_goods WHERE ksic_code IS NOT NULL"

PREPARE_RECORDS_SQL = with_views("SELECT record_id, src_pos, title, ipc_list FROM records")

DEDUP_RECORDS_KEEP_FIRST_SQL = with_views(
    "SELECT src_pos, record_id, title_raw, ipc_raw, applicant, filed_on, abstract, export_file, received_at FROM kept"
)

PREPARE_RULES_SQL = with_views("SELECT src_pos, ipc_prefix, ksic_set FROM rules")

PREPARE_CATALOG_SQL = with_views("SELECT src_pos, ksic5, item_text FROM catalog")

PREFIX_JOIN_CODES_TO_RULES_SQL = with_views("SELECT record_id, code, rule_pos, ipc_prefix FROM code_matches")

MAP_RECORDS_TO_KSIC_PREFIXES_SQL = with_views("SELECT record_id, ksic_prefixes FROM mapped")

BUILD_ITEM_DICTIONARY_SQL = with_views("SELECT item_id, item_text FROM items")

BUILD_POSTINGS_SQL = with_views("SELECT ksic5, item_id FROM postings")

DISTINCT_CATALOG_CODES_SQL = with_views(
    "SELECT CAST(row_number() OVER (ORDER BY ksic5) AS INTEGER) AS pos, ksic5, count(DISTINCT item_id) AS n_items "
    "FROM postings GROUP BY ksic5"
)

GENERATE_CANDIDATES_SQL = with_views("SELECT record_id, item_id FROM candidates")

LOOKUP_RECORDS_BY_ID_SQL = with_views(
    "SELECT record_id, title, ipc_list, ksic_prefixes FROM mapped "
    "WHERE record_id IN (SELECT record_id FROM search_requests WHERE record_id IS NOT NULL)"
)

ORDER_RULES_LONGEST_FIRST_SQL = with_views(
    "SELECT CAST(row_number() OVER (ORDER BY length(ipc_prefix) DESC, src_pos) AS INTEGER) AS position, "
    "src_pos, ipc_prefix, ksic_set FROM rules"
)

NESTED_RULE_PREFIXES_SQL = with_views(
    """SELECT o.ipc_prefix AS outer_prefix, i.ipc_prefix AS inner_prefix, o.n AS n_outer_rules, i.n AS n_inner_rules
FROM (SELECT ipc_prefix, count(*) AS n FROM rules GROUP BY ipc_prefix) o
JOIN (SELECT ipc_prefix, count(*) AS n FROM rules GROUP BY ipc_prefix) i
  ON starts_with(i.ipc_prefix, o.ipc_prefix) AND i.ipc_prefix <> o.ipc_prefix"""
)

INDEX_STATS_SQL = with_views(
    f"""SELECT n_records, n_rules, n_unmapped, {_pct('n_unmapped', 'n_records')} AS pct_unmapped, n_pairs, n_items, n_codes
FROM (SELECT
  (SELECT count(*) FROM mapped) AS n_records,
  (SELECT count(*) FROM rules) AS n_rules,
  (SELECT count(*) FROM mapped WHERE len(ksic_prefixes) = 0) AS n_unmapped,
  (SELECT count(*) FROM catalog) AS n_pairs,
  (SELECT count(*) FROM items) AS n_items,
  (SELECT count(DISTINCT ksic5) FROM catalog) AS n_codes)"""
)

RESOLVE_VECTOR_STORE_SQL = with_views("SELECT text_sha256, embedding, chunk_id FROM usable")

NORMALIZE_VECTORS_SQL = with_views("SELECT text_sha256, unit FROM units")

VECTOR_STORE_VALIDATION_SQL = """
SELECT s.text_sha256, s.model, s.dim, s.chunk_id, s.written_at,
  CASE WHEN c.chunk_id IS NULL THEN 'uncommitted'
       WHEN s.embedding IS NULL THEN 'null'
       WHEN len(s.embedding) <> s.dim THEN 'length'
       WHEN NOT list_bool_and(list_transform(s.embedding, lambda x: isfinite(x))) THEN 'non_finite' END AS reason
FROM vector_store s LEFT JOIN (SELECT chunk_id FROM store_commits WHERE committed_at IS NOT NULL) c USING (chunk_id)
WHERE c.chunk_id IS NULL OR s.embedding IS NULL OR len(s.embedding) <> s.dim
   OR NOT list_bool_and(list_transform(s.embedding, lambda x: isfinite(x)))
"""

STALE_MODEL_VECTORS_SQL = with_views(
    f"""SELECT text_sha256, list_sort(list_distinct(list(s.model || '/' || CAST(s.dim AS VARCHAR)))) AS variants
FROM vector_store s JOIN store_commits c ON s.chunk_id = c.chunk_id AND c.committed_at IS NOT NULL
WHERE (s.model <> '{MODEL}' OR s.dim <> {DIM}) AND s.text_sha256 NOT IN (SELECT text_sha256 FROM usable)
GROUP BY text_sha256"""
)

_TEXTS = """texts AS (
  SELECT text, max(t) AS t, max(i) AS i FROM (
    SELECT title AS text, 1 AS t, 0 AS i FROM records
    UNION ALL SELECT item_text, 0, 1 FROM items) WHERE text <> '' GROUP BY text
)"""

EMBEDDING_MISSES_SQL = with_views(
    f"""SELECT sha256(text) AS text_sha256, text,
       CASE WHEN t = 1 AND i = 1 THEN 'both' WHEN t = 1 THEN 'title' ELSE 'item' END AS source
FROM texts WHERE sha256(text) NOT IN (SELECT text_sha256 FROM usable)""",
    _TEXTS,
)

ASSEMBLE_INDEX_VECTORS_SQL = with_views(
    "SELECT 'record' AS owner, record_id AS owner_id, unit FROM record_vecs "
    "UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), unit FROM item_vecs"
)

SCORE_CANDIDATE_PAIRS_SQL = with_views("SELECT record_id, item_id, similarity FROM scored")

SEARCH_ALL_RECORDS_TOP10_SQL = with_views("SELECT record_id, rank, item_id, item_text, similarity FROM top10")

SEARCH_ONE_RECORD_SQL = with_views(
    "SELECT record_id, rank, item_id, item_text, similarity FROM top10 "
    "WHERE record_id = (SELECT record_id FROM records ORDER BY src_pos LIMIT 1)"
)

SEARCH_DIAGNOSTICS_SQL = with_views(
    """SELECT m.record_id, m.title, CAST(len(m.ipc_list) AS INTEGER) AS n_codes,
  array_to_string(m.ipc_list[1:8], ', ') || CASE WHEN len(m.ipc_list) > 8 THEN ' ...' ELSE '' END AS codes_shown,
  m.ksic_prefixes, CAST(len(m.ksic_prefixes) AS INTEGER) AS n_prefixes, coalesce(c.n, 0) AS n_candidates
FROM mapped m LEFT JOIN (SELECT record_id, count(*) AS n FROM candidates GROUP BY record_id) c USING (record_id)"""
)

UNKNOWN_REQUEST_IDS_SQL = with_views(
    f"""SELECT q.request_id, q.batch_id, q.record_id,
  CASE WHEN q.record_id IS NULL OR q.record_id = '' THEN 'missing'
       WHEN upper({_trim('q.record_id')}) IN (SELECT upper({_trim('record_id')}) FROM records) THEN 'variant'
       ELSE 'unknown' END AS reason
FROM search_requests q
WHERE q.record_id IS NULL OR q.record_id NOT IN (SELECT record_id FROM records)"""
)

_ANSWERED = """answered AS (
  SELECT request_id, batch_id, record_id, coalesce(top_k, 10) AS k FROM (
    SELECT q.*, row_number() OVER (PARTITION BY batch_id, record_id ORDER BY request_id DESC) AS rn
    FROM search_requests q WHERE record_id IN (SELECT record_id FROM records)) WHERE rn = 1 AND coalesce(top_k, 10) >= 0
)"""

SERVE_SEARCH_REQUESTS_SQL = with_views(
    """SELECT a.batch_id, a.request_id, a.record_id, r.rank, r.item_id, i.item_text, r.similarity
FROM answered a JOIN ranked r ON r.record_id = a.record_id AND r.rank <= a.k JOIN items i ON i.item_id = r.item_id""",
    _ANSWERED,
)

REQUEST_BATCH_SUMMARY_SQL = with_views(
    """SELECT j.batch_id, count(*) AS n_requests,
  count(*) FILTER (WHERE status = 'unknown') AS n_unknown,
  count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
  count(*) FILTER (WHERE status = 'collapsed') AS n_collapsed,
  count(*) FILTER (WHERE status = 'answered') AS n_answered,
  coalesce(max(r.n), 0) AS n_result_rows,
  min(j.requested_at) AS first_at, max(j.requested_at) AS last_at
FROM judged j LEFT JOIN results r USING (batch_id) GROUP BY j.batch_id""",
    _ANSWERED
    + """,
judged AS (
  SELECT q.batch_id, q.request_id, q.requested_at,
    CASE WHEN q.record_id IS NULL OR q.record_id NOT IN (SELECT record_id FROM records) THEN 'unknown'
         WHEN coalesce(q.top_k, 10) < 0 THEN 'rejected'
         WHEN q.request_id < max(q.request_id) OVER (PARTITION BY q.batch_id, q.record_id) THEN 'collapsed'
         ELSE 'answered' END AS status
  FROM search_requests q
),
results AS (
  SELECT a.batch_id, count(*) AS n FROM answered a JOIN ranked r ON r.record_id = a.record_id AND r.rank <= a.k
  GROUP BY a.batch_id
)""",
)

IPC_PARSE_FAILURES_SQL = with_views(
    f"""SELECT token, count(*) AS n_occurrences, count(DISTINCT src_pos) AS n_rows FROM tokens
WHERE code IS NULL AND src_pos IN (
  SELECT src_pos FROM patent_export WHERE ipc_raw IS NOT NULL AND {_trim('ipc_raw')} <> '' AND lower({_trim('ipc_raw')}) <> 'nan')
GROUP BY token"""
)

RULE_CELL_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT src_pos, ipc_pattern, ksic_cell, {_prefix('ipc_pattern')} AS ipc_prefix, {_expand('ksic_cell')} AS ksic_set,
         CASE WHEN ipc_pattern IS NULL OR ksic_cell IS NULL OR {_trim('ksic_cell')} = '' OR lower({_trim('ksic_cell')}) = 'nan'
              THEN []::VARCHAR[] ELSE {_cell_tokens('ksic_cell')} END AS toks
  FROM ipc_ksic_rules
)
SELECT src_pos, ipc_pattern, ksic_cell, 'null_cell' AS issue FROM r WHERE ipc_pattern IS NULL OR ksic_cell IS NULL
UNION ALL SELECT src_pos, ipc_pattern, ksic_cell, 'empty_prefix' FROM r
  WHERE ipc_pattern IS NOT NULL AND ksic_cell IS NOT NULL AND ipc_prefix = ''
UNION ALL SELECT src_pos, ipc_pattern, ksic_cell, 'empty_set' FROM r
  WHERE ipc_pattern IS NOT NULL AND ksic_cell IS NOT NULL AND len(ksic_set) = 0
UNION ALL SELECT src_pos, ipc_pattern, ksic_cell, 'reversed_range' FROM r
  WHERE ipc_pattern IS NOT NULL AND ksic_cell IS NOT NULL
    AND len(list_filter(toks, lambda t: {_is_digit_range('t')} AND TRY_CAST({_range_a('t')} AS HUGEINT) > TRY_CAST({_range_b('t')} AS HUGEINT))) > 0
UNION ALL SELECT src_pos, ipc_pattern, ksic_cell, 'literal_token' FROM r
  WHERE ipc_pattern IS NOT NULL AND ksic_cell IS NOT NULL
    AND len(list_filter(ksic_set, lambda t: NOT regexp_full_match(t, '[0-9]+'))) > 0
"""

CATALOG_QUALITY_REPORT_SQL = with_views(
    f"""SELECT
  (SELECT count(*) FROM ksic_goods) AS n_rows,
  (SELECT count(*) FROM ksic_goods WHERE ksic_code IS NULL) AS n_null_code,
  (SELECT count(*) FROM ksic_goods WHERE item_raw IS NULL) AS n_null_text,
  (SELECT count(*) FROM ksic_goods WHERE item_raw IS NOT NULL AND {_clean('item_raw')} = '') AS n_empty_text,
  (SELECT count(*) FROM catalog) AS n_kept,
  (SELECT count(*) - count(DISTINCT (ksic5, item_text)) FROM catalog) AS n_repeat_pairs,
  (SELECT count(*) FROM (SELECT item_id FROM postings GROUP BY item_id HAVING count(DISTINCT ksic5) >= 2)) AS n_multi_code_items,
  (SELECT count(DISTINCT ksic5) FROM catalog WHERE length(ksic5) <> 5) AS n_odd_codes"""
)

DUPLICATE_RECORD_IDS_SQL = with_views(
    f"""SELECT e.record_id, count(*) AS n_rows,
  count(DISTINCT ({_clean('e.title_raw')}, l.ipc_list)) AS n_versions,
  min(e.src_pos) AS first_src_pos, max(e.src_pos) AS last_src_pos,
  bool_or(EXISTS (SELECT 1 FROM patent_export o WHERE o.record_id = e.record_id
                  AND o.src_pos > e.src_pos AND o.received_at < e.received_at)) AS arrived_out_of_order
FROM patent_export e JOIN ipc_lists l USING (src_pos)
WHERE e.record_id IS NOT NULL AND e.record_id <> ''
GROUP BY e.record_id HAVING count(*) >= 2"""
)

SAFE_NAME_COLLISIONS_SQL = with_views(
    r"""SELECT safe_name, count(*) AS n_ids, list_sort(list(record_id)) AS record_ids FROM (
  SELECT record_id, regexp_replace(record_id, '[^\p{L}\p{N}]', '_', 'g') AS safe_name FROM records)
GROUP BY safe_name HAVING count(*) >= 2"""
)

EXPLAIN_TOP10_MATCHES_SQL = with_views(
    """SELECT record_id, rank, item_id, list_sort(list_distinct(list(ksic5))) AS via_codes,
       list_sort(list_distinct(list(prefix))) AS via_prefixes
FROM via GROUP BY record_id, rank, item_id""",
    """via AS (
  SELECT t.record_id, t.rank, t.item_id, p.ksic5, pr.prefix
  FROM top10 t JOIN postings p ON p.item_id = t.item_id
  JOIN (SELECT record_id, unnest(ksic_prefixes) AS prefix FROM mapped) pr
    ON pr.record_id = t.record_id AND starts_with(p.ksic5, pr.prefix)
)""",
)

REVERSE_TOP10_RECORDS_PER_ITEM_SQL = with_views(
    """SELECT item_id, rank, record_id, title, similarity FROM (
  SELECT s.item_id, CAST(row_number() OVER (PARTITION BY s.item_id ORDER BY s.similarity DESC, s.record_id) AS INTEGER) AS rank,
         s.record_id, r.title, s.similarity
  FROM scored s JOIN records r USING (record_id)) WHERE rank <= 10"""
)

EXPORT_FILE_QUALITY_SQL = with_views(
    """SELECT f.export_file, count(*) AS n_rows,
  count(*) FILTER (WHERE empty_id) AS n_empty_id,
  count(*) FILTER (WHERE repeat_id) AS n_repeat_id,
  count(*) FILTER (WHERE len(ipc_list) = 0) AS n_no_codes,
  coalesce(sum(b.n), 0) AS n_bad_tokens,
  count(*) FILTER (WHERE late) AS n_late,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM flags f LEFT JOIN bad b USING (src_pos) GROUP BY f.export_file""",
    f"""bad AS (
  SELECT src_pos, count(*) AS n FROM tokens WHERE code IS NULL AND src_pos IN (
    SELECT src_pos FROM patent_export WHERE ipc_raw IS NOT NULL AND {_trim('ipc_raw')} <> '' AND lower({_trim('ipc_raw')}) <> 'nan')
  GROUP BY src_pos
),
flags AS (
  SELECT e.*, l.ipc_list,
    (e.record_id IS NULL OR e.record_id = '') AS empty_id,
    (e.record_id IS NOT NULL AND e.record_id <> '' AND e.src_pos > min(e.src_pos) OVER (PARTITION BY e.record_id)) AS repeat_id,
    coalesce(e.received_at > min(e.received_at) OVER (ORDER BY e.src_pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS late
  FROM patent_export e JOIN ipc_lists l USING (src_pos)
)""",
)

UNMAPPED_RECORDS_BY_SUBCLASS_SQL = with_views(
    f"""SELECT subclass, count(*) AS n_records, count(*) FILTER (WHERE len(ksic_prefixes) = 0) AS n_unmapped,
  {_pct("count(*) FILTER (WHERE len(ksic_prefixes) = 0)", "count(*)")} AS pct_unmapped
FROM (SELECT *, {_subclass('ipc_list')} AS subclass FROM mapped) GROUP BY subclass"""
)

CANDIDATE_SETS_BY_SIGNATURE_SQL = with_views(
    """SELECT s.signature, s.n_records, coalesce(c.n, 0) AS n_candidates, s.n_records * coalesce(c.n, 0) AS n_pairs
FROM (SELECT ksic_prefixes AS signature, count(*) AS n_records FROM mapped WHERE len(ksic_prefixes) > 0 GROUP BY ksic_prefixes) s
LEFT JOIN (
  SELECT sig, count(DISTINCT item_id) AS n FROM (
    SELECT DISTINCT ksic_prefixes AS sig, unnest(ksic_prefixes) AS prefix FROM mapped WHERE len(ksic_prefixes) > 0) x
  JOIN postings p ON starts_with(p.ksic5, x.prefix) GROUP BY sig) c ON c.sig = s.signature"""
)

RULE_USAGE_SQL = with_views(
    """SELECT u.src_pos, u.ipc_prefix, count(DISTINCT m.record_id) AS n_records, count(DISTINCT m.code) AS n_codes
FROM rules u LEFT JOIN code_matches m ON m.rule_pos = u.src_pos GROUP BY u.src_pos, u.ipc_prefix"""
)

UNMATCHED_IPC_CODES_SQL = with_views(
    """SELECT code, count(DISTINCT record_id) AS n_records
FROM (SELECT record_id, unnest(ipc_list) AS code FROM records) c
WHERE NOT EXISTS (SELECT 1 FROM rules u WHERE starts_with(c.code, u.ipc_prefix)) GROUP BY code"""
)

KSIC_PREFIX_REACH_SQL = with_views(
    """SELECT x.prefix, x.n_rules, count(DISTINCT p.ksic5) AS n_codes, count(DISTINCT p.item_id) AS n_items
FROM (SELECT prefix, count(*) AS n_rules FROM (SELECT DISTINCT src_pos, unnest(ksic_set) AS prefix FROM rules) GROUP BY prefix) x
LEFT JOIN postings p ON starts_with(p.ksic5, x.prefix) GROUP BY x.prefix, x.n_rules"""
)

ITEM_VECTOR_COVERAGE_SQL = with_views(
    f"""SELECT prefix, n_items, n_without_vector, {_pct('n_without_vector', 'n_items')} AS pct_without_vector FROM (
  SELECT x.prefix, count(DISTINCT p.item_id) AS n_items, count(DISTINCT p.item_id) FILTER (WHERE p.item_id NOT IN (SELECT item_id FROM item_vecs)) AS n_without_vector
  FROM (SELECT DISTINCT unnest(ksic_set) AS prefix FROM rules) x LEFT JOIN postings p ON starts_with(p.ksic5, x.prefix) GROUP BY x.prefix)"""
)

UNREACHABLE_CATALOG_ITEMS_SQL = with_views(
    """SELECT i.item_id, i.item_text, (SELECT list_sort(list(DISTINCT ksic5)) FROM postings p WHERE p.item_id = i.item_id) AS codes
FROM items i WHERE i.item_id NOT IN (SELECT item_id FROM candidates)"""
)

ITEM_TOP10_FREQUENCY_SQL = with_views(
    f"""SELECT item_id, item_text, count(*) AS n_records, count(*) FILTER (WHERE rank = 1) AS n_rank1,
  {_mean6('similarity')} AS mean_similarity
FROM top10 GROUP BY item_id, item_text"""
)

APPLICANT_GOODS_PROFILE_SQL = with_views(
    """SELECT applicant, rank, item_id, item_text, n_records FROM (
  SELECT applicant, item_id, item_text, n_records,
         CAST(row_number() OVER (PARTITION BY applicant ORDER BY n_records DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT k.applicant, t.item_id, t.item_text, count(DISTINCT t.record_id) AS n_records
        FROM top10 t JOIN kept k USING (record_id) GROUP BY k.applicant, t.item_id, t.item_text)) WHERE rank <= 5"""
)

SUBCLASS_GOODS_PROFILE_SQL = with_views(
    f"""SELECT subclass, rank, item_id, item_text, n_records FROM (
  SELECT subclass, item_id, item_text, n_records,
         CAST(row_number() OVER (PARTITION BY subclass ORDER BY n_records DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT {_subclass('r.ipc_list')} AS subclass, t.item_id, t.item_text, count(DISTINCT t.record_id) AS n_records
        FROM top10 t JOIN records r USING (record_id) GROUP BY 1, 2, 3)) WHERE rank <= 10"""
)

CANDIDATE_COUNT_HISTOGRAM_SQL = with_views(
    """SELECT b.bucket, count(n.record_id) AS n_records, coalesce(sum(n.n), 0) AS n_pairs
FROM (VALUES ('0'), ('1-9'), ('10-99'), ('100-999'), ('1000-9999'), ('10000+')) b(bucket)
LEFT JOIN (
  SELECT r.record_id, coalesce(c.n, 0) AS n,
    CASE WHEN coalesce(c.n, 0) = 0 THEN '0' WHEN c.n < 10 THEN '1-9' WHEN c.n < 100 THEN '10-99'
         WHEN c.n < 1000 THEN '100-999' WHEN c.n < 10000 THEN '1000-9999' ELSE '10000+' END AS bucket
  FROM records r LEFT JOIN (SELECT record_id, count(*) AS n FROM candidates GROUP BY record_id) c USING (record_id)
) n USING (bucket) GROUP BY b.bucket"""
)

RECORDS_WITHOUT_VECTORS_SQL = with_views(
    f"""SELECT {_subclass('ipc_list')} AS subclass, count(*) AS n_records,
  count(*) FILTER (WHERE title <> '' AND sha256(title) NOT IN (SELECT text_sha256 FROM usable)) AS n_without_vector
FROM records GROUP BY 1"""
)

EXPORT_RESULTS_DATASET_SQL = SEARCH_ALL_RECORDS_TOP10_SQL

EXPORT_TOP_K_CSV_SQL = with_views(
    r"""SELECT batch_id, record_id, file_name, CAST(count(*) AS INTEGER) AS n_rows FROM (
  SELECT a.batch_id, a.record_id, 'top' || CAST(a.k AS VARCHAR) || '_' || regexp_replace(a.record_id, '[^\p{L}\p{N}]', '_', 'g') || '.csv' AS file_name
  FROM answered a JOIN ranked r ON r.record_id = a.record_id AND r.rank <= a.k) f
WHERE batch_id NOT IN (
  SELECT batch_id FROM (
    SELECT DISTINCT a.batch_id, a.record_id, 'top' || CAST(a.k AS VARCHAR) || '_' || regexp_replace(a.record_id, '[^\p{L}\p{N}]', '_', 'g') || '.csv' AS file_name
    FROM answered a JOIN ranked r ON r.record_id = a.record_id AND r.rank <= a.k)
  GROUP BY batch_id, file_name HAVING count(*) > 1)
GROUP BY batch_id, record_id, file_name""",
    _ANSWERED,
)

RULE_TOP10_CONTRIBUTION_SQL = with_views(
    """SELECT u.src_pos, u.ipc_prefix, count(a.record_id) AS n_results, count(DISTINCT a.record_id) AS n_records,
  count(*) FILTER (WHERE a.n_rules = 1) AS n_only
FROM rules u LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY record_id, item_id) AS n_rules FROM allowed) a USING (src_pos)
GROUP BY u.src_pos, u.ipc_prefix""",
    """allowed AS (
  SELECT DISTINCT t.record_id, t.item_id, x.src_pos
  FROM top10 t JOIN code_matches m USING (record_id) JOIN postings p ON p.item_id = t.item_id
  JOIN (SELECT src_pos, unnest(ksic_set) AS prefix FROM rules) x ON x.src_pos = m.rule_pos AND starts_with(p.ksic5, x.prefix)
)""",
)


def _shorter(dim: int) -> str:
    """Views of the vectors cut to ``dim`` elements, and of the top 10 by them."""
    cut = f"embedding[1:{dim}]"
    return f"""cut{dim} AS MATERIALIZED (
  SELECT text_sha256, list_transform({cut}, lambda x: CAST(CAST(x AS DOUBLE) / nrm AS FLOAT)) AS unit
  FROM (SELECT *, CASE WHEN n = 0 THEN 1.0 ELSE n END AS nrm FROM (SELECT *, sqrt({_dot(cut, cut)}) AS n FROM usable))
),
short{dim} AS MATERIALIZED (
  SELECT record_id, item_id, row_number() OVER (PARTITION BY record_id ORDER BY similarity DESC, item_id) AS rank FROM (
    SELECT c.record_id, c.item_id, CASE WHEN r.title = '' THEN 0.0 ELSE {_round6(_dot('t.unit', 'g.unit'))} END AS similarity
    FROM candidates c JOIN records r USING (record_id) JOIN items i USING (item_id)
    JOIN cut{dim} g ON g.text_sha256 = sha256(i.item_text) LEFT JOIN cut{dim} t ON t.text_sha256 = sha256(r.title)
    WHERE r.title = '' OR t.unit IS NOT NULL)
),
agree{dim} AS (
  SELECT record_id, count(s.item_id) / count(*) AS share, bool_or(t.rank = 1 AND coalesce(s.rank, 0) = 1) AS same
  FROM top10 t LEFT JOIN (SELECT * FROM short{dim} WHERE rank <= 10) s USING (record_id, item_id) GROUP BY record_id
)"""


SHORTER_VECTOR_IMPACT_SQL = with_views(
    " UNION ALL ".join(
        f"SELECT CAST({d} AS INTEGER) AS dim, count(*) AS n_records, avg(share) AS mean_overlap, count(*) FILTER (WHERE same) AS n_same_first FROM agree{d}" for d in (16, 8)
    ),
    ",\n".join(map(_shorter, (16, 8))),
)

PROPOSE_MISSING_RULES_SQL = with_views(
    """SELECT subclass, prefix, count(DISTINCT record_id) AS n_records, count(DISTINCT record_id) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY subclass) AS total FROM missing) JOIN near USING (record_id) JOIN postings p USING (item_id)
JOIN (VALUES (2), (3), (4), (5)) l(n) ON true CROSS JOIN LATERAL (SELECT left(p.ksic5, l.n) AS prefix) GROUP BY subclass, prefix""",
    f"""missing AS MATERIALIZED (
  SELECT DISTINCT c.record_id, left(c.code, 4) AS subclass FROM (SELECT record_id, unnest(ipc_list) AS code FROM records) c
  JOIN record_vecs v ON v.record_id = c.record_id AND list_bool_or(list_transform(v.unit, lambda x: x <> 0))
  WHERE NOT EXISTS (SELECT 1 FROM rules u WHERE starts_with(c.code, u.ipc_prefix))
),
near AS MATERIALIZED (
  SELECT record_id, item_id FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY similarity DESC, item_id) AS rank FROM (
      SELECT r.record_id, g.item_id, {_round6(_dot('r.unit', 'g.unit'))} AS similarity
      FROM record_vecs r CROSS JOIN item_vecs g WHERE r.record_id IN (SELECT record_id FROM missing))) WHERE rank <= 10
)""",
)

COMPACT_VECTOR_STORE_SQL = f"""
WITH invalid AS ({VECTOR_STORE_VALIDATION_SQL}),
valid AS (
  SELECT s.model, s.dim, count(DISTINCT s.text_sha256) AS n_kept FROM vector_store s JOIN store_commits c USING (chunk_id)
  WHERE c.committed_at IS NOT NULL AND len(s.embedding) = s.dim AND list_bool_and(list_transform(s.embedding, lambda x: isfinite(x)))
  GROUP BY s.model, s.dim)
SELECT model, dim, n_rows, n_invalid, n_rows - n_invalid - n_kept AS n_superseded, n_kept FROM (
  SELECT a.model, a.dim, count(*) AS n_rows, coalesce(any_value(v.n_kept), 0) AS n_kept,
    (SELECT count(*) FROM invalid i WHERE i.model = a.model AND i.dim = a.dim) AS n_invalid
  FROM vector_store a LEFT JOIN valid v ON v.model = a.model AND v.dim = a.dim GROUP BY a.model, a.dim)
"""

OUTDATED_REQUEST_ANSWERS_SQL = with_views(
    """SELECT o.request_id, q.requested_by, o.outcome AS old_outcome, n.outcome AS new_outcome, o.item_ids AS old_items, n.item_ids AS new_items
FROM told o JOIN told n ON n.request_id = o.request_id AND n.side = 'new' JOIN search_requests q ON q.request_id = o.request_id
WHERE o.side = 'old' AND (o.outcome <> n.outcome OR o.item_ids <> n.item_ids)""",
    f"""cases AS MATERIALIZED (
  SELECT request_id, batch_id, record_id, coalesce(top_k, 10) AS k, 'old' AS side, requested_at AS moment FROM search_requests
  UNION ALL SELECT request_id, batch_id, record_id, coalesce(top_k, 10), 'new', TIMESTAMPTZ '9999-01-01 00:00:00+00' FROM search_requests
),
then_rows AS MATERIALIZED (
  SELECT c.*, e.src_pos, {_clean('e.title_raw')} AS title FROM cases c JOIN patent_export e ON e.record_id = c.record_id AND e.record_id <> '' AND e.received_at <= c.moment
  QUALIFY row_number() OVER (PARTITION BY c.request_id, c.side ORDER BY e.src_pos) = 1
),
then_units AS MATERIALIZED (
  SELECT moment, text_sha256, list_transform(embedding, lambda x: CAST(CAST(x AS DOUBLE) / CASE WHEN n = 0 THEN 1.0 ELSE n END AS FLOAT)) AS unit
  FROM (SELECT *, sqrt({_dot('embedding', 'embedding')}) AS n FROM (
    SELECT m.moment, s.text_sha256, s.embedding FROM (SELECT DISTINCT moment FROM cases) m
    JOIN store_commits c ON c.committed_at <= m.moment JOIN vector_store s ON s.chunk_id = c.chunk_id
    WHERE s.model = '{MODEL}' AND s.dim = {DIM} AND len(s.embedding) = {DIM} AND list_bool_and(list_transform(s.embedding, lambda x: isfinite(x)))
    QUALIFY row_number() OVER (PARTITION BY m.moment, s.text_sha256 ORDER BY c.committed_at DESC, s.written_at DESC, s.chunk_id DESC, s.embedding) = 1))
),
then_candidates AS MATERIALIZED (
  SELECT DISTINCT t.request_id, t.side, p.item_id FROM (
    SELECT DISTINCT t.request_id, t.side, unnest(u.ksic_set) AS prefix
    FROM (SELECT t.*, unnest(l.ipc_list) AS code FROM then_rows t JOIN ipc_lists l USING (src_pos)) t JOIN rules u ON starts_with(t.code, u.ipc_prefix)) t
  JOIN postings p ON starts_with(p.ksic5, t.prefix)
),
then_ranked AS MATERIALIZED (
  SELECT request_id, side, item_id, row_number() OVER (PARTITION BY request_id, side ORDER BY similarity DESC, item_id) AS rank FROM (
    SELECT c.request_id, c.side, c.item_id, CASE WHEN t.title = '' THEN 0.0 ELSE {_round6(_dot('r.unit', 'g.unit'))} END AS similarity
    FROM then_candidates c JOIN then_rows t USING (request_id, side) JOIN items i USING (item_id)
    JOIN then_units g ON g.moment = t.moment AND g.text_sha256 = sha256(i.item_text)
    LEFT JOIN then_units r ON r.moment = t.moment AND r.text_sha256 = sha256(t.title) WHERE t.title = '' OR r.unit IS NOT NULL)
),
told AS MATERIALIZED (
  SELECT request_id, side, outcome, CASE WHEN outcome = 'answered' THEN coalesce((
      SELECT list(item_id ORDER BY rank) FROM then_ranked r WHERE r.request_id = j.request_id AND r.side = j.side AND r.rank <= j.k), []) ELSE [] END AS item_ids
  FROM (SELECT c.*, CASE
      WHEN (c.request_id, c.side) NOT IN (SELECT (request_id, side) FROM then_rows) THEN 'unknown' WHEN c.k < 0 THEN 'rejected'
      WHEN EXISTS (SELECT 1 FROM search_requests o WHERE o.batch_id = c.batch_id AND o.record_id = c.record_id AND o.request_id > c.request_id) THEN 'collapsed'
      WHEN (c.request_id, c.side) NOT IN (SELECT (request_id, side) FROM then_candidates) THEN 'no_candidates'
      WHEN (c.request_id, c.side) NOT IN (SELECT (request_id, side) FROM then_ranked) THEN 'no_vector' ELSE 'answered' END AS outcome FROM cases c) j
)""",
)

# Every oracle by the name of the job it checks.
ORACLES = {
    "clean_titles": CLEAN_TITLES_SQL,
    "clean_item_texts": CLEAN_ITEM_TEXTS_SQL,
    "normalize_ipc_codes": NORMALIZE_IPC_CODES_SQL,
    "parse_ipc_lists": PARSE_IPC_LISTS_SQL,
    "rule_patterns_to_prefixes": RULE_PATTERNS_TO_PREFIXES_SQL,
    "expand_ksic_cells": EXPAND_KSIC_CELLS_SQL,
    "pad_ksic_codes": PAD_KSIC_CODES_SQL,
    "prepare_records": PREPARE_RECORDS_SQL,
    "dedup_records_keep_first": DEDUP_RECORDS_KEEP_FIRST_SQL,
    "prepare_rules": PREPARE_RULES_SQL,
    "prepare_catalog": PREPARE_CATALOG_SQL,
    "prefix_join_codes_to_rules": PREFIX_JOIN_CODES_TO_RULES_SQL,
    "map_records_to_ksic_prefixes": MAP_RECORDS_TO_KSIC_PREFIXES_SQL,
    "build_item_dictionary": BUILD_ITEM_DICTIONARY_SQL,
    "build_postings": BUILD_POSTINGS_SQL,
    "distinct_catalog_codes": DISTINCT_CATALOG_CODES_SQL,
    "generate_candidates": GENERATE_CANDIDATES_SQL,
    "lookup_records_by_id": LOOKUP_RECORDS_BY_ID_SQL,
    "order_rules_longest_first": ORDER_RULES_LONGEST_FIRST_SQL,
    "nested_rule_prefixes": NESTED_RULE_PREFIXES_SQL,
    "index_stats": INDEX_STATS_SQL,
    "build_match_index": INDEX_STATS_SQL,
    "resolve_vector_store": RESOLVE_VECTOR_STORE_SQL,
    "normalize_vectors": NORMALIZE_VECTORS_SQL,
    "vector_store_validation": VECTOR_STORE_VALIDATION_SQL,
    "stale_model_vectors": STALE_MODEL_VECTORS_SQL,
    "embedding_misses": EMBEDDING_MISSES_SQL,
    "assemble_index_vectors": ASSEMBLE_INDEX_VECTORS_SQL,
    "score_candidate_pairs": SCORE_CANDIDATE_PAIRS_SQL,
    "search_all_records_top10": SEARCH_ALL_RECORDS_TOP10_SQL,
    "search_one_record": SEARCH_ONE_RECORD_SQL,
    "search_diagnostics": SEARCH_DIAGNOSTICS_SQL,
    "unknown_request_ids": UNKNOWN_REQUEST_IDS_SQL,
    "serve_search_requests": SERVE_SEARCH_REQUESTS_SQL,
    "request_batch_summary": REQUEST_BATCH_SUMMARY_SQL,
    "ipc_parse_failures": IPC_PARSE_FAILURES_SQL,
    "rule_cell_anomalies": RULE_CELL_ANOMALIES_SQL,
    "catalog_quality_report": CATALOG_QUALITY_REPORT_SQL,
    "duplicate_record_ids": DUPLICATE_RECORD_IDS_SQL,
    "safe_name_collisions": SAFE_NAME_COLLISIONS_SQL,
    "explain_top10_matches": EXPLAIN_TOP10_MATCHES_SQL,
    "reverse_top10_records_per_item": REVERSE_TOP10_RECORDS_PER_ITEM_SQL,
    "export_file_quality": EXPORT_FILE_QUALITY_SQL,
    "unmapped_records_by_subclass": UNMAPPED_RECORDS_BY_SUBCLASS_SQL,
    "candidate_sets_by_signature": CANDIDATE_SETS_BY_SIGNATURE_SQL,
    "rule_usage": RULE_USAGE_SQL,
    "unmatched_ipc_codes": UNMATCHED_IPC_CODES_SQL,
    "ksic_prefix_reach": KSIC_PREFIX_REACH_SQL,
    "unreachable_catalog_items": UNREACHABLE_CATALOG_ITEMS_SQL,
    "item_top10_frequency": ITEM_TOP10_FREQUENCY_SQL,
    "applicant_goods_profile": APPLICANT_GOODS_PROFILE_SQL,
    "subclass_goods_profile": SUBCLASS_GOODS_PROFILE_SQL,
    "candidate_count_histogram": CANDIDATE_COUNT_HISTOGRAM_SQL,
    "item_vector_coverage": ITEM_VECTOR_COVERAGE_SQL,
    "records_without_vectors": RECORDS_WITHOUT_VECTORS_SQL,
    "export_results_dataset": EXPORT_RESULTS_DATASET_SQL,
    "export_top_k_csv": EXPORT_TOP_K_CSV_SQL,
    "rule_top10_contribution": RULE_TOP10_CONTRIBUTION_SQL,
    "shorter_vector_impact": SHORTER_VECTOR_IMPACT_SQL,
    "propose_missing_rules": PROPOSE_MISSING_RULES_SQL,
    "compact_vector_store": COMPACT_VECTOR_STORE_SQL,
    "outdated_request_answers": OUTDATED_REQUEST_ANSWERS_SQL,
}
