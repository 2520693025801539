"""Tests for records with too many distinct field names to expand into columns."""

from ledgerwatch.operators.shaping import (
    union_all,
    expand_map_columns,
    get_expanded_columns,
)
from ledgerwatch.plans import cycle, monitor
from ledgerwatch.sources.sinks import read_all_columns, write_runs
from tests.helpers import collect_dicts, rows, sheet_rows
from tests.tables import add_rows, add_tables, body, run

MAP_SCHEMA = "run_id long, more map<string, string>"


def test_rare_keys_stay_in_map_and_expand_on_demand(spark, output_dir):
    runs = {
        1: [{"a": "1", "b": "2"}, {"a": "3"}, None],
        2: [{"b": "4"}, {"b": "5", "a": "6"}],
    }
    dfs = [
        spark.createDataFrame([(i, fields) for fields in maps], MAP_SCHEMA)
        for i, maps in runs.items()
    ]
    for df in dfs:
        write_runs(
            expand_map_columns(df.coalesce(1), {"more": "x_"}, commonest=1), output_dir
        )
    stored_df = read_all_columns(spark, output_dir, runs)
    unexpanded_entries = [
        entry for row in collect_dicts(stored_df) for entry in row["more"] or []
    ]
    assert sorted(unexpanded_entries) == [("a", "6"), ("b", "2")]
    expected_df = expand_map_columns(union_all(dfs), {"more": "x_"}, commonest=2)
    assert expected_df.columns == ["run_id", "x_a", "x_b"]
    assert rows(
        expand_map_columns(stored_df, {"more": "x_"}), *expected_df.columns
    ) == rows(expected_df)


def test_high_cardinality_attachment_keys_are_exported_per_creditor(
    spark, input_dir, output_dir
):
    fields_by_cnpj = {
        f"c{n}": {f"k{n}_{key:03d}": str(key) for key in range(500)} for n in range(40)
    }
    fields_by_cnpj = {
        cnpj: fields | {"shared": cnpj} for cnpj, fields in fields_by_cnpj.items()
    }
    add_tables(
        input_dir,
        extraction_runs=[run(1, 0)],
        commitment_pages=[
            {
                "cnpj": cnpj,
                "body": body("lstEmpenhos", {"codEmpenho": 1, "anexos": [fields]}),
            }
            for cnpj, fields in fields_by_cnpj.items()
        ],
        recipients=[
            {"cnpj": cnpj, "email": "ana@example.test"} for cnpj in fields_by_cnpj
        ],
    )
    files = dict(
        rows(cycle.digest_attachments(spark, input_dir, output_dir), "cnpj", "content")
    )
    assert files.keys() == fields_by_cnpj.keys()
    for cnpj, content in files.items():
        headers, (row,) = sheet_rows(content)
        actual = {name: row.get(name) for name in headers if name.startswith("anexo_")}
        assert actual == {
            f"anexo_{key}": value for key, value in fields_by_cnpj[cnpj].items()
        }
    published_df = spark.read.parquet(f"{output_dir}/commitments/snapshots")
    columns = get_expanded_columns(published_df, "attachments")
    assert len(columns) == monitor.OPEN_COLUMNS and "anexo_shared" in columns


def test_amounts_in_maps_are_compared_and_stored(
    spark, input_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(monitor, "OPEN_COLUMNS", 1)
    records = {
        1: {"valRetido": 1, "valZ": 7},
        2: {"further": "x", "valRetido": "2.5", "valZ": 7},
    }
    add_tables(input_dir, extraction_runs=[run(1, 0), run(2, 24)])
    for run_id, record in records.items():
        page = {"run_id": run_id, "body": body("lstEmpenhos", record)}
        add_rows(input_dir, "commitment_pages", [page])
        changes_df = monitor.commitment_monitor(
            spark, input_dir, output_dir, every_amount=True
        )
    actual = rows(changes_df.filter("run_id = 2"), "campo_alterado", "valor_atualizado")
    assert actual == [("valRetido", "R$ 2,50")]
    item_monitor = monitor.Monitor(
        spark, input_dir, output_dir, monitor.COMMITMENT_ITEMS
    )
    stored_df = item_monitor.as_stored([1, 2])
    assert not any(dtype.startswith("map") for _, dtype in stored_df.dtypes)
    assert rows(stored_df, "run_id", "further__2", "valRetido", "valZ") == [
        (1, None, "1", "7"),
        (2, "x", "2.5", "7"),
    ]
