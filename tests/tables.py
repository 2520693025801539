"""Helpers for building small input tables. All test creditors, people and amounts are fictitious."""

import json
import os
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerwatch.schemas import REQUEST_CODES, TABLE_SCHEMAS, WATCHLIST_CODES

BASE_TIMESTAMP = datetime(2025, 3, 5, 11, 0, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Default values for columns that a test omits. Columns not listed here default to null.
_DEFAULTS = {
    "cnpj": "A",
    "run_id": 1,
    "started_at": BASE_TIMESTAMP,
    "fetched_at": BASE_TIMESTAMP,
    "stored_at": BASE_TIMESTAMP,
    "modified_at": BASE_TIMESTAMP,
    "data_hora_extracao": BASE_TIMESTAMP,
    "dotacao_exclusiva": True,
    "http_status": 200,
    "num_pagina": 1,
    "cod_empresa": "01",
    **dict.fromkeys(["ano_dotacao", "ano_empenho"], "2025"),
    **dict.fromkeys(["mes_dotacao", "mes_empenho"], "03"),
    **dict.fromkeys(["nr_nlp", "numero_empenho", "nr_processo"], ""),
    **dict.fromkeys([*WATCHLIST_CODES, *REQUEST_CODES], "1"),
    "cod_fonte_recurso": "01",
    "cod_vinculacao_recurso": "0001",
}


def _typed(value, data_type: str):
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    if data_type == "string" and isinstance(value, datetime):
        return f"{value:%d/%m/%Y %H:%M:%S}"
    return int(value) if data_type == "int" else value


def add_rows(folder, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table. Missing IDs are generated, offset past earlier files."""
    path = os.path.join(folder, f"{table_name}.parquet")
    os.makedirs(path, exist_ok=True)
    first_id = 1000 * len(os.listdir(path)) + 1
    schema = dict(column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    id_column = next(iter(schema))
    assert all(row.keys() <= schema.keys() for row in rows)
    records = [
        {**_DEFAULTS, id_column: first_id + index, **row}
        for index, row in enumerate(rows)
    ]
    arrays = {
        column: pa.array(
            [_typed(row.get(column), dtype) for row in records], _ARROW_TYPES[dtype]
        )
        for column, dtype in schema.items()
    }
    pq.write_table(
        pa.table(arrays),
        os.path.join(path, f"{first_id:09d}-{uuid.uuid4().hex}.parquet"),
    )


def add_tables(folder, **tables: list[dict]) -> str:
    """Append rows to the named tables and create any other missing tables with no rows."""
    for name in TABLE_SCHEMAS:
        if name in tables or not os.path.exists(
            os.path.join(folder, f"{name}.parquet")
        ):
            add_rows(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(folder, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(os.path.join(folder, f"{table_name}.parquet")).to_pylist()


def run(run_id: int, offset_hours: float) -> dict:
    """Build a row for an extraction run that starts `offset_hours` after `BASE_TIMESTAMP`."""
    return {
        "run_id": run_id,
        "started_at": BASE_TIMESTAMP + timedelta(hours=offset_hours),
    }


def body(list_field: str, *records, pages: int = 1) -> str:
    """Build a valid JSON response body."""
    return json.dumps({"metaDados": {"qtdPaginas": pages}, list_field: records})
