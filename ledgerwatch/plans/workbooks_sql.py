"""DuckDB SQL equivalent of snapshot replication, the only workbook job that parses no files."""

from ledgerwatch.plans.shared_sql import build_statement

REPLICATE_SNAPSHOT_FILES_SQL = build_statement(
    """
    SELECT cnpj, folder, file_name,
        CASE WHEN n.file_id IS NULL THEN 'kept' WHEN o.file_id IS NULL THEN 'created'
            ELSE 'updated' END AS action,
        coalesce(n.file_id, o.file_id) AS source_file_id,
        octet_length(coalesce(n.content, o.content, ''::BLOB)) AS size_bytes,
        sha256(coalesce(n.content, o.content, ''::BLOB)) AS sha256
    FROM (FROM newest WHERE folder IN ('primary', 'mirror')) o
    FULL JOIN copies n USING (cnpj, folder, file_name)""",
    newest="""
    FROM workbook_files WHERE file_name IN ('execucao.xlsx', 'empenhos.xlsx')
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, folder, file_name ORDER BY modified_at DESC, file_id DESC) = 1""",
    copies="""
    SELECT cnpj, unnest(['primary', 'mirror']) AS folder, file_name, file_id, content
    FROM newest WHERE newest.folder = 'local' AND octet_length(content) > 0""",
)
