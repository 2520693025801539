"""DuckDB SQL equivalents of the snapshot quality jobs."""

from ledgerwatch.plans.shared_sql import (
    DELTA_TEMPLATE,
    ITEM_JOIN_CONDITION,
    round_to_cents,
    clean_text,
    render_per_column,
    is_number,
    clean_item_keys,
    build_statement,
    trim,
)
from ledgerwatch.schemas import COMMITMENT_AMOUNTS

_ATTACHMENT_COLUMNS = ("anexo_descricao", "anexo_quantidade", "anexo_unidade")
_IDENTIFIER_COLUMNS = (
    "cod_empenho",
    "dotacao_completa",
    "cod_processo",
    "numero_original_contrato",
)

NUMERIC_PROFILE_SQL = build_statement(
    f"""
    SELECT cnpj, run_id, column_name, count(*) FILTER ({is_number(trim("cell"))}) AS numbers,
        count(*) FILTER ({clean_text("cell")} = '') AS blanks, count(*) - numbers - blanks AS texts,
        numbers > 0 AS is_numeric
    FROM cells GROUP BY cnpj, run_id, column_name""",
    cells=render_per_column(
        "SELECT cnpj, run_id, '{name}' AS column_name, {name} AS cell FROM stored_commitments",
        _ATTACHMENT_COLUMNS,
        " UNION ALL ",
    ),
)

_INFER_VALUE_TEMPLATE = f"""
    CASE WHEN {is_number(trim("{name}"))} THEN {round_to_cents(trim("{name}"), "DECIMAL(38,2)")}::VARCHAR
        WHEN bool_or({is_number(trim("{name}"))}) OVER (PARTITION BY cnpj, run_id) THEN '0.00'
        ELSE nullif({clean_text("{name}")}, '') END AS {{name}}"""

NORMALIZE_SNAPSHOT_SQL = f"""
    SELECT row_id, cnpj, run_id, {render_per_column(clean_text("{name}") + " AS {name}", _IDENTIFIER_COLUMNS)},
        {render_per_column("coalesce({name}, 0) AS {name}", COMMITMENT_AMOUNTS)}, {render_per_column(_INFER_VALUE_TEMPLATE, _ATTACHMENT_COLUMNS)}
    FROM stored_commitments"""

LAST_ROW_PER_KEY_SQL = build_statement(f"""
    SELECT n.cnpj, n.run_id, n.cod_empenho, n.dotacao_completa,
        n.cod_empenho || '_' || n.dotacao_completa AS item_key, n.row_id, n.val_empenhado_liquido,
        count(o.row_id) AS hidden_rows, coalesce(sum(o.val_empenhado_liquido), 0) AS hidden_amount,
        count(o.row_id) FILTER ({render_per_column(DELTA_TEMPLATE + " <> 0", COMMITMENT_AMOUNTS, " OR ")}) > 0
            AS conflicting
    FROM commitment_items n LEFT JOIN ({clean_item_keys("stored_commitments")}) o
        ON {ITEM_JOIN_CONDITION} AND o.run_id = n.run_id AND o.row_id < n.row_id
    GROUP BY ALL""")

KEY_CHURN_SQL = build_statement(
    """
    SELECT n.dataset, n.cnpj, n.run_id, n.previous_run_id, n.row_count, len(n.keys) AS key_count,
        key_count - coalesce(len(list_intersect(n.keys, o.keys)), 0) AS added,
        key_count - added AS common, coalesce(len(o.keys), 0) - common AS removed
    FROM key_sets n LEFT JOIN key_sets o
        ON o.dataset = n.dataset AND o.cnpj = n.cnpj AND o.run_id = n.previous_run_id""",
    key_sets="""
    SELECT 'budget' AS dataset, cnpj, run_id, previous_run_id, row_count, list(dotacao) AS keys
    FROM budget_lines GROUP BY ALL
    UNION ALL
    SELECT 'commitments', cnpj, run_id, previous_run_id, row_count,
        list(json_array(cod_empenho, dotacao_completa)::VARCHAR)
    FROM commitment_items GROUP BY ALL""",
)

MEASURE_DRIFT_SQL = build_statement(
    """
    SELECT cnpj, run_id, column_name, lag(run_id) OVER runs AS previous_run_id,
        if(filled > 0, 'new', 'dropped') AS drift, filled + lag(filled) OVER runs AS filled_rows,
        coalesce(summed, lag(summed) OVER runs) AS total
    FROM measures WINDOW runs AS (PARTITION BY cnpj, column_name ORDER BY run_id)
    QUALIFY (filled > 0) <> (lag(filled) OVER runs > 0)""",
    measures=render_per_column(
        """
        SELECT cnpj, run_id, '{name}' AS column_name, count({name}) AS filled, sum({name}) AS summed
        FROM stored_commitments GROUP BY ALL""",
        COMMITMENT_AMOUNTS,
        " UNION ALL ",
    ),
)
