"""DuckDB SQL equivalents of the response jobs."""

from ledgerwatch.plans.shared_sql import union_all_endpoints, build_statement

_ALL_RESPONSES_QUERY = union_all_endpoints(
    "SELECT '{endpoint}' AS endpoint, * FROM {kind}_replies"
)

VALID_RESPONSES_SQL = build_statement(
    f"SELECT endpoint, response_id, http_status, outcome, records FROM ({_ALL_RESPONSES_QUERY})"
)

RUN_COUNTS_SQL = build_statement(f"""
    SELECT endpoint, coalesce(run_id, 0) AS run_id, outcome, count(*) AS responses,
        sum(copies)::BIGINT AS landed_rows, sum(records)::BIGINT AS records,
        max(records) AS max_records, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
        min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM ({_ALL_RESPONSES_QUERY}) GROUP BY ALL""")

REFETCH_REQUESTS_SQL = build_statement(union_all_endpoints("""
        SELECT '{endpoint}' AS endpoint, max(response_id) AS response_id,
            last(outcome ORDER BY response_id) AS outcome,
            last(http_status ORDER BY response_id) AS http_status, count(*) AS attempts,
            min(fetched_at) AS first_asked_at
        FROM {kind}_replies GROUP BY {request} HAVING NOT bool_or(is_answer)"""))

PAGED_SCAN_SQL = build_statement(
    """
    SELECT run_id, cnpj, num_pagina, greatest(last_page, 0) AS announced,
        num_pagina BETWEEN 1 AND greatest(last_page, 0) AS wanted,
        coalesce(last(outcome ORDER BY is_answer, response_id), 'missing') AS outcome,
        count(response_id) AS attempts, coalesce(max(records) FILTER (is_answer), 0) AS records
    FROM known JOIN listings USING (run_id, cnpj)
    LEFT JOIN page_replies USING (run_id, cnpj, num_pagina) GROUP BY ALL""",
    known="""
    SELECT run_id, cnpj, num_pagina FROM commitment_pages
    UNION SELECT run_id, cnpj, unnest(generate_series(1, last_page))::INT FROM listings""",
)

RESPONSE_FIELD_INVENTORY_SQL = build_statement(
    """
    SELECT endpoint, field, count(*) FILTER (json_type(value) = 'VARCHAR') AS texts,
        count(*) FILTER (json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
        count(*) FILTER (json_type(value) = 'BOOLEAN') AS booleans,
        count(*) FILTER (json_type(value) = 'ARRAY') AS lists,
        count(*) - texts - numbers - booleans - lists AS nulls, all_records - count(*) AS absent,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM nodes
    JOIN (SELECT endpoint, count(*) AS all_records FROM roots GROUP BY ALL) USING (endpoint)
    WHERE json_type(value) IS DISTINCT FROM 'OBJECT' GROUP BY endpoint, field, all_records""",
    roots="FROM ("
    + union_all_endpoints(
        "SELECT '{endpoint}' AS endpoint, fetched_at, record FROM {kind}_records"
    )
    + ")",
    nodes="""
    SELECT endpoint, fetched_at, NULL::VARCHAR AS field, record AS value FROM roots
    UNION ALL
    SELECT endpoint, fetched_at, concat_ws('.', field, entry.key), entry.value
    FROM (SELECT *, unnest(map_entries(try_cast(value AS MAP(VARCHAR, JSON)))) AS entry
          FROM nodes WHERE json_type(value) = 'OBJECT')""",
)

MERGE_ATTACHMENTS_SQL = build_statement("SELECT * FROM merged_attachments")

WIDEN_ATTACHMENTS_SQL = build_statement("""
    SELECT 'anexo_' || attachment_key AS column_name, count(*) AS filled_rows,
        (SELECT count(*) FROM page_records) - count(*) AS null_rows,
        max(length(merged))::INT AS max_length
    FROM merged_attachments GROUP BY attachment_key""")
