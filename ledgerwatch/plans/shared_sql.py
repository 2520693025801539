"""DuckDB expressions and views shared by the SQL equivalents of the jobs."""

import re
from collections.abc import Iterable

from ledgerwatch.schemas import (
    BUDGET_AMOUNTS,
    COMMITMENT_AMOUNTS,
    REQUEST_CODES,
    WATCHED_AMOUNTS,
    camel_case,
)

REQUEST_CODE_COLUMNS = ", ".join(REQUEST_CODES)


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render a template per column, substituting `{name}`, `{camel}` and `{short}` (no `val_`)."""
    return separator.join(
        template.format(
            name=name, camel=camel_case(name), short=name.removeprefix("val_")
        )
        for name in columns
    )


def trim(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x85\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def clean_text(expr: str) -> str:
    """Trim a string, replacing nulls and missing-value markers with ''."""
    return (
        f"CASE WHEN {expr} NOT IN ('nan', 'None', '<NA>') THEN {trim(expr)} ELSE '' END"
    )


def zero_pad(expr: str, width: int) -> str:
    """Left-pad with zeros to `width` without truncating, treating null as ''."""
    return f"concat(repeat('0', {width} - length(coalesce({expr}, ''))), {expr})"


def is_number(expr: str) -> str:
    """Check that a string is an optional sign followed by digits with at most one decimal point."""
    return rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)')"


def canonicalize_code(code: str) -> str:
    """Trim a code and reduce an unsigned number to its integer part, without leading zeros."""
    return rf"""CASE WHEN regexp_full_match({trim(code)}, '\d+\.?\d*|\.\d+')
        THEN regexp_extract('0' || {trim(code)}, '0*(\d+)', 1) ELSE {trim(code)} END"""


def strip_case_punctuation(case_number: str) -> str:
    """Remove punctuation from a case number."""
    return f"regexp_replace({case_number}, '[./-]', '', 'g')"


def round_to_cents(expr: str, data_type: str = "DECIMAL(18,2)") -> str:
    """Parse a numeric string and round it half-even to two decimal places."""
    number = f"try_cast({expr} AS DECIMAL(38,20))"
    return f"""try_cast(CASE WHEN abs({number}) % 0.02 = 0.005
        THEN {number} - {number} % 0.01 ELSE {number} END AS {data_type})"""


def amount(field: str) -> str:
    """Parse an amount field from the JSON column `record`."""
    raw_value = f"(record ->> '{field}')"
    return f"""CASE WHEN json_type(record -> '{field}') = 'DOUBLE' OR {is_number(raw_value)}
        THEN {round_to_cents(raw_value)} END"""


def day(field: str) -> str:
    """Parse a dd/MM/yyyy date field from the JSON column `record`."""
    return rf"""CASE WHEN regexp_full_match(record ->> '{field}', '\d\d/\d\d/\d\d\d\d')
        THEN try_strptime(record ->> '{field}', '%d/%m/%Y')::DATE END"""


def format_brl(value: str) -> str:
    """Format a two-place decimal as Brazilian currency, e.g. 'R$ -1.234,50'."""
    integer_part = f"split_part(abs({value})::VARCHAR, '.', 1)"
    return rf"""('R$ ' || if({value} < 0, '-', '')
        || ltrim(reverse(regexp_replace(reverse({integer_part}), '(\d\d\d)', '\1.', 'g')), '.')
        || ',' || right(({value})::VARCHAR, 2))"""


def local(timestamp: str) -> str:
    """Convert a timestamp to America/Sao_Paulo local time."""
    return f"timezone('America/Sao_Paulo', {timestamp})"


def label(source: str, agency: str, project: str) -> str:
    """Build a label lookup query that adds `sigla_orgao` and `matched_by` to `source`."""
    return f"""
    SELECT r.*, coalesce(p.label, a.label, '') AS sigla_orgao,
        CASE WHEN p.label IS NOT NULL THEN 'project' WHEN a.label IS NOT NULL THEN 'agency'
            ELSE 'none' END AS matched_by
    FROM {source} r
    LEFT JOIN (SELECT cnpj, agency, project, nullif(arg_max(label, row_id), '') AS label
               FROM label_entries GROUP BY ALL) p
        ON p.cnpj = r.cnpj AND p.agency = {zero_pad(agency, 2)}
        AND p.project = if({project} IS NULL, NULL, {zero_pad(project, 4)})
    LEFT JOIN (SELECT cnpj, agency, nullif(arg_max(label, row_id), '') AS label
               FROM label_entries GROUP BY ALL) a
        ON a.cnpj = r.cnpj AND a.agency = if({agency} IS NULL, NULL, {zero_pad(agency, 2)})"""


def label_by_key_query(source: str, key_column: str) -> str:
    """Build a `label` query using the agency and project segments of a dot-separated key."""
    segments = f"string_split(nullif(r.{key_column}, ''), '.')"
    return label(source, f"{segments}[1]", f"{segments}[6]")


def snapshots(source: str) -> str:
    """Build a query with one row per snapshot of `source` and its previous and next run IDs."""
    return f"""
    SELECT cnpj, run_id, count(*) AS row_count, row_number() OVER runs AS run_seq,
        lag(run_id) OVER runs AS previous_run_id, lead(run_id) OVER runs AS next_run_id
    FROM {source} GROUP BY cnpj, run_id WINDOW runs AS (PARTITION BY cnpj ORDER BY run_id)"""


def deduplicate_lines(source: str) -> str:
    """Build a query for the last row per snapshot and budget line, with adjacent run IDs."""
    return f"""
    SELECT * FROM (SELECT * REPLACE (coalesce({trim("dotacao")}, '') AS dotacao) FROM {source})
    JOIN ({snapshots(source)}) USING (cnpj, run_id)
    QUALIFY row_number() OVER (PARTITION BY cnpj, run_id, dotacao ORDER BY row_id DESC) = 1"""


def clean_item_keys(source: str) -> str:
    """Build a query that normalizes the key columns of commitment rows."""
    return rf"""
    SELECT * REPLACE (
        regexp_replace(coalesce({trim("cod_empenho")}, ''), '\.0$', '') AS cod_empenho,
        coalesce({trim("dotacao_completa")}, '') AS dotacao_completa) FROM {source}"""


def deduplicate_items(source: str) -> str:
    """Build a query for the last row per snapshot and commitment item, with adjacent run IDs."""
    return f"""
    SELECT * FROM ({clean_item_keys(source)}) JOIN ({snapshots(source)}) USING (cnpj, run_id)
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, run_id, cod_empenho, dotacao_completa ORDER BY row_id DESC) = 1"""


# Change in an amount from the old row `o` to the new row `n`.
DELTA_TEMPLATE = (
    "(coalesce(n.{name}, 0)::DECIMAL(19,2) - coalesce(o.{name}, 0))::DECIMAL(19,2)"
)
WATCHED_AMOUNT_CHANGED = (
    "(" + render_per_column(DELTA_TEMPLATE + " <> 0", WATCHED_AMOUNTS, " OR ") + ")"
)
LINE_JOIN_CONDITION = "o.cnpj = n.cnpj AND o.dotacao = n.dotacao"
ITEM_JOIN_CONDITION = "o.cnpj = n.cnpj AND o.cod_empenho = n.cod_empenho AND o.dotacao_completa = n.dotacao_completa"


def line_changes(lines: str) -> str:
    """Build a query that detects budget changes in the output of `deduplicate_lines`."""
    detail_exprs = ", ".join(
        f"""CASE WHEN {render_per_column(DELTA_TEMPLATE, [name])} <> 0
            THEN '{name[4:].title()} (' || {format_brl(f"abs({render_per_column(DELTA_TEMPLATE, [name])})")} || ')' END"""
        for name in WATCHED_AMOUNTS[1:]
    )
    return f"""
    SELECT n.cnpj, n.run_id, n.dotacao, n.previous_run_id,
        if(o.cnpj IS NULL, 'ADICIONADA', 'MODIFICADA') AS tipo_mudanca,
        coalesce(o.val_disponivel, 0) AS old_available,
        coalesce(n.val_disponivel, 0) AS new_available,
        if(o.cnpj IS NULL, 'Nova dotação adicionada à base', coalesce(
            nullif(concat_ws('; ', {detail_exprs}), ''), 'Apenas Disponível alterado')) AS detalhes,
        n.next_run_id, n.data_hora_extracao
    FROM {lines} n LEFT JOIN {lines} o ON {LINE_JOIN_CONDITION} AND o.run_id = n.previous_run_id
    WHERE n.dotacao_exclusiva AND (o.cnpj IS NULL OR {WATCHED_AMOUNT_CHANGED})"""


def item_changes(items: str, source: str) -> str:
    """Build a query that detects commitment changes in `items`, the deduplicated `source` rows."""
    context_columns = """n.cnpj, n.run_id, n.cod_empenho, n.dotacao_completa, n.previous_run_id,
        n.next_run_id, n.cod_processo, n.numero_original_contrato, n.data_hora_extracao"""
    populated_snapshots = (
        f"(SELECT (cnpj, run_id) FROM {source} WHERE {{name}} IS NOT NULL)"
    )
    change_template = f"""
    UNION ALL
    SELECT {context_columns}, '{{camel}}', false, coalesce(o.{{name}}, 0), coalesce(n.{{name}}, 0)
    FROM {items} n JOIN {items} o ON {ITEM_JOIN_CONDITION} AND o.run_id = n.previous_run_id
    WHERE {DELTA_TEMPLATE} <> 0 AND (n.cnpj, n.run_id) IN {populated_snapshots} AND (o.cnpj, o.run_id) IN {populated_snapshots}"""
    return f"""
    SELECT {context_columns}, 'valEmpenhadoLiquido' AS campo_alterado, true AS added,
        0::DECIMAL(18,2) AS old_amount, coalesce(n.val_total_empenhado, 0) AS new_amount
    FROM {items} n ANTI JOIN {items} o ON {ITEM_JOIN_CONDITION} AND o.run_id = n.previous_run_id
    {render_per_column(change_template, COMMITMENT_AMOUNTS, "")}"""


def budget_report(changes: str) -> str:
    """Build a query that formats `line_changes` as report rows."""
    return f"""
    SELECT run_id, cnpj, sigla_orgao, tipo_mudanca, dotacao, true AS dotacao_exclusiva,
        'valDisponivel' AS campo_alterado, {format_brl("old_available")} AS valor_anterior,
        {format_brl("new_available")} AS valor_atualizado, detalhes,
        strftime({local("data_hora_extracao")}, '%d/%m/%Y %H:%M:%S') AS data_hora_extracao
    FROM ({label_by_key_query(changes, "dotacao")})"""


def commitment_report_query(changes: str) -> str:
    """Build a query that formats `item_changes` as report rows."""
    return f"""
    SELECT run_id, cnpj, sigla_orgao, {clean_text("cod_processo")} AS processo, dotacao_completa,
        cod_empenho, {clean_text("numero_original_contrato")} AS numero_contrato, campo_alterado,
        {format_brl("old_amount")} AS valor_anterior, {format_brl("new_amount")} AS valor_atualizado,
        strftime({local("data_hora_extracao")}, '%d/%m/%Y %H:%M:%S') AS data_hora_extracao
    FROM ({label_by_key_query(changes, "dotacao_completa")})"""


# Endpoint name -> (view prefix, table, list field, request columns).
ENDPOINTS = {
    "despesas": (
        "expense",
        "expense_responses",
        "lstDespesas",
        f"run_id, {REQUEST_CODE_COLUMNS}",
    ),
    "empenhos": ("page", "commitment_pages", "lstEmpenhos", "run_id, cnpj, num_pagina"),
    "liquidacoes": (
        "settlement",
        "settlement_responses",
        "lstLiquidacoes",
        "cod_empenho, ano_empenho, cod_empresa",
    ),
    "CompromissosPagar": (
        "payable",
        "payable_responses",
        "lstCompromisso",
        "cnpj, ano_empenho, nr_nlp, numero_empenho, nr_processo",
    ),
}


def union_all_endpoints(template: str) -> str:
    """Union a query across all endpoints, substituting `{endpoint}`, `{kind}` and `{request}`."""
    return " UNION ALL BY NAME ".join(
        template.format(endpoint=name, kind=prefix, request=request_columns)
        for name, (prefix, _, _, request_columns) in ENDPOINTS.items()
    )


def _build_response_views(
    prefix: str, table: str, list_field: str, request_columns: str
) -> dict[str, str]:
    responses_query = f"""
    SELECT *, outcome IN ('ok', 'empty') AND response_id = max(response_id) OVER (
        PARTITION BY {request_columns}, outcome IN ('ok', 'empty')) AS is_answer
    FROM (
        SELECT *, if(http_status < 400 AND json_valid(body), body, NULL)::JSON AS document,
            json_extract(document, '$.{list_field}[*]') AS elements,
            coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']), 0) AS records,
            CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
                WHEN records > 0 THEN 'ok'
                WHEN json_type(document, '$.{list_field}') IN ('ARRAY', 'NULL') THEN 'empty'
                ELSE 'invalid' END AS outcome,
            CASE WHEN json_type(document, '$.metaDados.qtdPaginas') LIKE '%BIGINT'
                THEN try_cast(document ->> '$.metaDados.qtdPaginas' AS INT) END AS announced
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL))"""
    records_query = f"""
    SELECT * FROM (
        SELECT * EXCLUDE (body, document, elements), unnest(elements) AS record,
            generate_subscripts(elements, 1)::INT AS position FROM {prefix}_replies)
    WHERE json_type(record) = 'OBJECT'"""
    return {f"{prefix}_replies": responses_query, f"{prefix}_records": records_query}


_CODE_WIDTHS = {"fonte": 2, "destinacao": 3, "vinculacao": 4}
_KEY_CODES = "orgao uo funcao subfuncao programa proj_ativ despesa fonte referencia destinacao vinculacao"
BUDGET_KEY = " || '.' || ".join(
    zero_pad(code, _CODE_WIDTHS.get(code, 0)) for code in _KEY_CODES.split()
)
_REQUEST_CODE_EXPRS = ", ".join(
    f"{zero_pad(code, _CODE_WIDTHS.get(code, 0))} AS {name}"
    for name, code in REQUEST_CODES.items()
)
_CASE_DIGITS = zero_pad(r"regexp_replace(record ->> 'codProcesso', '\D', '', 'g')", 16)

# In dependency order: each view may reference those defined before it.
_SHARED_VIEWS = {
    "label_entries": f"""
    SELECT row_id, cnpj, {zero_pad("orgao", 2)} AS agency, {zero_pad("proj_ativ", 4)} AS project,
        coalesce(contrato_gestao, '') AS label FROM watchlist""",
    "watched_lines": f"""
    SELECT row_id, cnpj, coalesce(contrato_gestao, '') AS contrato_gestao,
        coalesce(secretaria, '') AS secretaria, {BUDGET_KEY} AS dotacao,
        dotacao_exclusiva <> 0 AS dotacao_exclusiva, {_REQUEST_CODE_EXPRS}
    FROM watchlist WHERE watchlist.dotacao_exclusiva IS NOT NULL""",
    "budget_lines": deduplicate_lines("stored_budget"),
    "commitment_items": deduplicate_items("stored_commitments"),
    "line_changes": line_changes("budget_lines"),
    "item_changes": item_changes("commitment_items", "stored_commitments"),
    **{
        name: query
        for endpoint in ENDPOINTS.values()
        for name, query in _build_response_views(*endpoint).items()
    },
    "landed_runs": f"""
    SELECT run_id, {local("started_at")}::DATE AS local_day FROM extraction_runs
    WHERE run_id IN (SELECT run_id FROM expense_responses
                     UNION SELECT run_id FROM commitment_pages)""",
    "listings": """
    SELECT run_id, cnpj, max(announced) FILTER (is_answer AND num_pagina = 1) AS last_page,
        max(fetched_at) AS last_fetched_at
    FROM page_replies GROUP BY ALL""",
    "merged_attachments": """
    SELECT response_id, position, entry.key AS attachment_key,
        string_agg(entry.value ->> '$', ' | ' ORDER BY place) AS merged,
        count(*)::INT AS value_count
    FROM (
        SELECT *, unnest(map_entries(try_cast(attachment AS MAP(VARCHAR, JSON)))) AS entry
        FROM (
            SELECT response_id, position, unnest(record -> '$.anexos[*]') AS attachment,
                generate_subscripts(json_extract(record, '$.anexos[*]'), 1) AS place
            FROM page_records))
    WHERE json_type(entry.value) <> 'NULL' GROUP BY ALL""",
    "budget_extract": f"""
    SELECT run_id, row_id, position, cnpj, contrato_gestao, secretaria, dotacao, dotacao_exclusiva,
        {render_per_column(amount("{camel}") + " AS {name}", BUDGET_AMOUNTS)},
        (val_disponivel::DECIMAL(19,2) - val_reservado_liquido)::DECIMAL(19,2) AS saldo_dotacao,
        started_at AS data_hora_extracao
    FROM expense_records JOIN watched_lines USING ({REQUEST_CODE_COLUMNS}) JOIN extraction_runs USING (run_id)
    WHERE is_answer""",
    "commitment_extract": rf"""
    SELECT run_id, cnpj, num_pagina, position, record ->> 'codEmpenho' AS cod_empenho,
        if(length({_CASE_DIGITS}) > 16, record ->> 'codProcesso',
            regexp_replace({_CASE_DIGITS}, '(....)(....)(.*)(.)', '\1.\2/\3-\4')) AS cod_processo,
        record ->> 'numeroOriginalContrato' AS numero_original_contrato,
        concat({zero_pad("record ->> 'codOrgao'", 2)}, '.', record ->> 'codUnidade',
            '.', record ->> 'codFuncao', '.', record ->> 'codSubFuncao',
            '.', record ->> 'codPrograma', '.', record ->> 'codProjetoAtividade',
            '.', record ->> 'codCategoria', record ->> 'codGrupo', record ->> 'codModalidade',
            record ->> 'codElemento', '00.', record ->> 'codFonteRecurso') AS dotacao_completa,
        {render_per_column(amount("{camel}") + " AS {name}", COMMITMENT_AMOUNTS)},
        anexos['descricao'] AS anexo_descricao, anexos['quantidade'] AS anexo_quantidade,
        anexos['unidade'] AS anexo_unidade, sigla_orgao, started_at AS data_hora_extracao
    FROM ({label("page_records", "concat(record ->> 'codOrgao')",
                 "concat(record ->> 'codProjetoAtividade')")})
    JOIN listings USING (run_id, cnpj) JOIN extraction_runs USING (run_id)
    LEFT JOIN (
        SELECT response_id, position, map_from_entries(list((attachment_key, merged))) AS anexos
        FROM merged_attachments GROUP BY ALL) USING (response_id, position)
    WHERE is_answer AND num_pagina BETWEEN 1 AND last_page""",
    "current_commitments": f"""
    SELECT *, nullif({canonicalize_code("cod_empenho")}, '') AS code,
        nullif({strip_case_punctuation("cod_processo")}, '') AS case_digits
    FROM stored_commitments QUALIFY run_id = max(run_id) OVER (PARTITION BY cnpj)""",
    "typed_settlements": f"""
    SELECT *, {canonicalize_code("(record ->> 'codLiquidacao')")} AS cod_liquidacao,
        {day("datLiquidacao")} AS dat_liquidacao, {amount("valLiquidacao")} AS val_liquidacao
    FROM settlement_records""",
    "traced_settlements": """
    SELECT cnpj, cod_empenho, position, cod_liquidacao, dat_liquidacao, val_liquidacao,
        record ->> '$.documento.tipo' AS documento_tipo,
        record ->> '$.documento.numero' AS documento_numero
    FROM (SELECT DISTINCT cnpj, code FROM current_commitments)
    JOIN typed_settlements ON cod_empenho = code
    WHERE is_answer AND ano_empenho = '2025' AND cod_empresa = '01'""",
    "typed_payables": f"""
    SELECT *, record ->> 'idCompromisso' AS id_compromisso, record ->> 'nrNLP' AS own_settlement,
        record ->> 'numeroEmpenho' AS own_commitment, record ->> 'nrProcesso' AS own_case,
        {day("datVencimento")} AS dat_vencimento, record ->> 'situacao' AS situacao,
        {amount("valCompromisso")} AS val_compromisso
    FROM payable_records WHERE ano_empenho = '2025'""",
    "searched_payables": """
    SELECT * FROM typed_payables JOIN (
        SELECT cnpj, 'creditor' AS route, '' AS nr_nlp, '' AS numero_empenho, '' AS nr_processo
        FROM current_commitments
        UNION SELECT cnpj, 'settlement', nullif(cod_liquidacao, ''), '', '' FROM traced_settlements
        UNION SELECT cnpj, 'commitment', '', code, '' FROM current_commitments
        UNION SELECT cnpj, 'process', '', '', case_digits FROM current_commitments
    ) USING (cnpj, nr_nlp, numero_empenho, nr_processo) WHERE is_answer""",
}


def build_statement(query: str, **local_views: str) -> str:
    """Prepend `local_views` and any required shared views to `query` as CTEs."""
    ctes = [f"{name} AS ({view})" for name, view in local_views.items()]
    for name, view in reversed(_SHARED_VIEWS.items()):
        if re.search(rf"\b{name}\b", " ".join([*ctes, query])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({view})")
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\n{query}" if ctes else query
