"""DuckDB statements of the request-batch queries."""

INGEST_REPORT_REQUESTS = """
SELECT request_id, account_id, received_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY received_at, body NULLS FIRST, account_id NULLS FIRST) AS r
  FROM report_requests) d
WHERE r = 1
"""

_VALID = f"""
deliveries AS ({INGEST_REPORT_REQUESTS}),
parsed AS (SELECT request_id, body,
                  CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
           FROM deliveries),
rows AS (SELECT request_id, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'
                                 THEN json_extract(j, '$.data[*]') END AS items
         FROM parsed WHERE j IS NOT NULL)"""

BATCH_STATUS = f"""
WITH {_VALID},
row_reasons AS (
  SELECT request_id,
         list_filter(list_transform(items, lambda e:
           CASE WHEN json_type(e) <> 'ARRAY' OR json_array_length(e) <> 4 THEN 'bad_width'
                WHEN json_type(e, '$[1]') <> 'VARCHAR' THEN 'label_not_string'
                WHEN json_type(e, '$[3]') <> 'VARCHAR' THEN 'change_not_string' END), lambda x: x IS NOT NULL)[1]
           AS first_bad
  FROM rows WHERE items IS NOT NULL),
reasons AS (
  SELECT p.request_id,
         CASE WHEN p.body IS NULL THEN 'null_body'
              WHEN p.j IS NULL THEN 'bad_json'
              WHEN json_type(p.j) <> 'OBJECT' OR json_extract(p.j, '$.data') IS NULL THEN 'no_data'
              WHEN json_type(p.j, '$.data') <> 'ARRAY' THEN 'data_not_array'
              ELSE r.first_bad END AS reason
  FROM parsed p LEFT JOIN row_reasons r USING (request_id))
SELECT request_id, CAST(CASE WHEN reason IS NULL THEN 200 ELSE 400 END AS INTEGER) AS status, reason
FROM reasons
"""

_ITEM = ("CASE WHEN json_type(e, '$[{i}]') IS NULL OR json_type(e, '$[{i}]') = 'NULL' THEN NULL "
         "WHEN json_type(e, '$[{i}]') = 'VARCHAR' THEN json_extract_string(e, '$[{i}]') "
         "ELSE CAST(json_extract(e, '$[{i}]') AS VARCHAR) END")

DECODE_BATCHES = f"""
WITH {_VALID},
elements AS (SELECT request_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position,
                    unnest(items) AS e
             FROM rows WHERE items IS NOT NULL)
SELECT request_id, position, {_ITEM.format(i=1)} AS label, {_ITEM.format(i=2)} AS forecast,
       {_ITEM.format(i=3)} AS change
FROM elements WHERE json_type(e) = 'ARRAY'
"""

_PRINTED = ("CASE WHEN json_type(e, '$[2]') = 'NULL' THEN 'None' "
            "WHEN json_type(e, '$[2]') = 'VARCHAR' THEN json_extract_string(e, '$[2]') "
            "WHEN json_type(e, '$[2]') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(e, '$[2]') AS VARCHAR) = 'true' "
            "THEN 'True' ELSE 'False' END "
            "ELSE CAST(json_extract(e, '$[2]') AS VARCHAR) END")
_LABEL = "json_extract_string(e, '$[1]')"
_SHOWN = f"CASE WHEN {_LABEL} LIKE '%(GB)' THEN {_PRINTED} ELSE '$' || {_PRINTED} END"


def _pad(expr: str, width: int) -> str:
    return f"({expr}) || repeat(' ', greatest(0, {width} - length({expr})))"


_LINE = f"{_pad(_LABEL, 19)} || ' | ' || {_pad(_SHOWN, 12)} || ' | ' || trim(json_extract_string(e, '$[3]'))"
_FENCE = "chr(96) || chr(96) || chr(96)"

HANDLE_REPORT_BATCHES = f"""
WITH {_VALID},
status AS ({BATCH_STATUS}),
texts AS (
  SELECT s.request_id, s.status,
         CASE WHEN s.status = 200 THEN
           CASE WHEN len(r.items) > 0
                THEN 'Account             | Forecast*    | Change' || chr(10) || repeat('-', 43) || chr(10)
                     || array_to_string(list_transform(r.items, lambda e: {_LINE}), chr(10)) || chr(10)
                ELSE '' END || '* Forecast components may be ±15-25%'
         END AS digest
  FROM status s LEFT JOIN rows r USING (request_id))
SELECT request_id, status, digest,
       CASE WHEN digest IS NOT NULL THEN CAST(json_object('text', {_FENCE} || digest || {_FENCE}) AS VARCHAR) END
         AS slack_payload,
       CASE WHEN digest IS NOT NULL
            THEN CAST(json_object('text', {_FENCE} || chr(10) || digest || chr(10) || {_FENCE}) AS VARCHAR) END
         AS teams_payload
FROM texts
"""
