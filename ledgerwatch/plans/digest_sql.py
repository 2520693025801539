"""DuckDB SQL equivalents of the digest jobs whose output contains no HTML."""

from ledgerwatch.plans.shared_sql import (
    format_brl,
    round_to_cents,
    render_per_column,
    is_number,
    build_statement,
    trim,
)

_MONEY_COLUMNS = ("valor_anterior", "valor_atualizado")

_VIEWS = {
    "waiting": """FROM (
    SELECT 'budget' AS report, * REPLACE (coalesce(detalhes, '') AS detalhes)
    FROM budget_report_rows
    UNION ALL BY NAME
    SELECT 'commitments' AS report, * REPLACE (coalesce(processo, '') AS processo)
    FROM commitment_report_rows)""",
    "stamps": f"""
    SELECT cnpj, report, count(*) AS row_count,
        string_split({trim("first(data_hora_extracao ORDER BY row_id)")}, ' ')[1] AS word
    FROM waiting GROUP BY ALL""",
    "statuses": r"""
    SELECT cnpj, report, row_count, coalesce(strftime(CASE
            WHEN regexp_full_match(word, '\d\d?/\d\d?/\d{4}') THEN try_strptime(word, '%d/%m/%Y')
            WHEN regexp_full_match(word, '\d{4}-\d\d-\d\d') THEN try_strptime(word, '%Y-%m-%d')
        END, '%d/%m/%Y'), nullif(word, '')) AS report_date,
        CASE WHEN report_date IS NULL THEN 'undated' WHEN report_date = '05/03/2025' THEN 'fresh'
            ELSE 'stale' END AS status
    FROM stamps""",
}


def _normalize_number(expr: str) -> str:
    return f"replace(replace({trim(expr)}, '.', ''), ',', '.')"


CLEAN_RECIPIENTS_SQL = f"""
    SELECT *, if(genero = 'F', 'Prezada ', 'Prezado ') || nome AS greeting FROM (
        SELECT row_id, cnpj, {trim("email")} AS email,
            coalesce({trim("nome")}, 'Destinatário') AS nome,
            coalesce(upper({trim("genero")}), 'M') AS genero
        FROM recipients WHERE contains(email, '@'))"""

REPORT_STATUS_SQL = build_statement(
    """
    SELECT *, CASE WHEN status = 'fresh'
        THEN if(report = 'budget', 'execucao.xlsx', 'empenhos.xlsx') END AS attachment
    FROM statuses""",
    **_VIEWS,
)

DIGEST_GATE_SQL = build_statement(
    """
    SELECT cnpj, coalesce(addresses, 0) AS valid_recipients,
        coalesce(fresh, 0)::INT AS fresh_reports,
        CASE WHEN valid_recipients = 0 THEN 'no_recipients'
            WHEN fresh_reports = 0 THEN 'nothing_fresh' ELSE 'send' END AS decision,
        coalesce(complaints, '') AS ignored
    FROM (SELECT cnpj, count(*) FILTER (contains(email, '@')) AS addresses
          FROM recipients GROUP BY cnpj)
    FULL JOIN (
        SELECT cnpj, count(*) FILTER (status = 'fresh') AS fresh,
            string_agg(if(report = 'budget', 'Execução Orçamentária', 'Empenhos')
                || coalesce(' com data ' || report_date, ' sem data válida'), '; ' ORDER BY report)
                FILTER (status <> 'fresh') AS complaints
        FROM statuses GROUP BY cnpj) USING (cnpj)""",
    **_VIEWS,
)

_FORMAT_MONEY_TEMPLATE = f"""
    CASE WHEN coalesce({trim("{name}")}, '') IN ('', '-', 'nan', 'None') THEN '-'
        WHEN {is_number(_normalize_number("{name}"))} THEN {format_brl(round_to_cents(_normalize_number("{name}"), "DECIMAL(38,2)"))}
        ELSE {{name}} END AS {{name}}"""

DIGEST_VIEW_SQL = build_statement(
    f"""
    SELECT report, row_id, cnpj, row_number() OVER (PARTITION BY cnpj, report ORDER BY row_id)
            AS line_no,
        coalesce(sigla_orgao, '') AS sigla_orgao, processo, coalesce(dotacao, '') AS dotacao,
        coalesce(campo_alterado, '') AS campo_alterado, {render_per_column(_FORMAT_MONEY_TEMPLATE, _MONEY_COLUMNS)}, detalhes
    FROM waiting JOIN statuses USING (cnpj, report) WHERE status = 'fresh'""",
    **_VIEWS,
)

_STRIP_CURRENCY_TEMPLATE = _normalize_number(
    f"regexp_replace({trim('{name}')}, '^R[$]', '')"
)
_PARSE_MONEY_TEMPLATE = f"CASE WHEN {is_number(_STRIP_CURRENCY_TEMPLATE)} THEN {round_to_cents(_STRIP_CURRENCY_TEMPLATE)} END::DECIMAL(19,2)"

REPORT_TOTALS_SQL = build_statement(
    f"""
    SELECT *, {format_brl("rises + falls")} AS net_text FROM (
        SELECT report, cnpj, coalesce(campo_alterado, '') AS campo_alterado, count(*) AS row_count,
            count(*) - count(change) AS unreadable,
            coalesce(sum(change) FILTER (change > 0), 0) AS rises,
            coalesce(sum(change) FILTER (change < 0), 0) AS falls
        FROM (SELECT *, {render_per_column(_PARSE_MONEY_TEMPLATE, reversed(_MONEY_COLUMNS), " - ")} AS change FROM waiting)
        GROUP BY ALL)""",
    waiting=_VIEWS["waiting"],
)
