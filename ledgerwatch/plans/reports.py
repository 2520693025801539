"""Define the layout of the two change reports and publish each creditor's current version."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import local_time_text
from ledgerwatch.functions.money import format_brl
from ledgerwatch.operators.labels import label_by_dotted_key
from ledgerwatch.sources.sinks import KeyedTable


@dataclass(frozen=True)
class ReportSpec:
    """Display settings for a dataset's change report."""

    dataset: str
    display_name: str
    title: str
    snapshot_file: str
    key: str
    headings: Mapping[str, str]
    hidden_in_digest: tuple[str, ...]

    @property
    def digest_headings(self) -> dict[str, str]:
        """Digest headings by column name. The key column is named `dotacao` for both reports."""
        return {
            "dotacao" if name == self.key else name: heading
            for name, heading in self.headings.items()
            if name not in self.hidden_in_digest
        }

    @property
    def row_order(self) -> list[Column | str]:
        """The report's sort order: `added` rows first, then by key and field."""
        tiebreakers = [
            name for name in ("cod_empenho", "campo_alterado") if name in self.headings
        ]
        return [F.desc("added"), self.key, *tiebreakers]

    @property
    def schema(self) -> str:
        """The report's schema as a DDL string."""
        types = {"run_id": "bigint", "dotacao_exclusiva": "boolean"}
        names = ("run_id", "cnpj", *self.headings)
        return ", ".join(f"{name} {types.get(name, 'string')}" for name in names)


# Established user-facing names, titles and headings. Headings are listed in report column order.
BUDGET_REPORT = ReportSpec(
    dataset="budget",
    display_name="Execução Orçamentária",
    title="Mudanças na Execução Orçamentária",
    snapshot_file="execucao.xlsx",
    key="dotacao",
    headings={
        "sigla_orgao": "Sigla Órgão",
        "tipo_mudanca": "Tipo de Mudança",
        "dotacao": "Dotação",
        "dotacao_exclusiva": "Dotação Exclusiva",
        "campo_alterado": "Campo Alterado",
        "valor_anterior": "Valor Anterior",
        "valor_atualizado": "Valor Atualizado",
        "detalhes": "Detalhes",
        "data_hora_extracao": "Data/Hora Extração",
    },
    hidden_in_digest=("tipo_mudanca", "dotacao_exclusiva", "data_hora_extracao"),
)
COMMITMENT_REPORT = ReportSpec(
    dataset="commitments",
    display_name="Empenhos",
    title="Mudanças nos Empenhos",
    snapshot_file="empenhos.xlsx",
    key="dotacao_completa",
    headings={
        "sigla_orgao": "Sigla Órgão",
        "processo": "Processo SEI",
        "dotacao_completa": "Dotação",
        "cod_empenho": "Código do Empenho",
        "numero_contrato": "Número do Contrato",
        "campo_alterado": "Campo Alterado",
        "valor_anterior": "Valor Anterior",
        "valor_atualizado": "Valor Atualizado",
        "data_hora_extracao": "Data/Hora Extração",
    },
    hidden_in_digest=("cod_empenho", "numero_contrato", "data_hora_extracao"),
)
REPORTS = (BUDGET_REPORT, COMMITMENT_REPORT)


def value_by_report(value_fn: Callable[[ReportSpec], Column]) -> Column:
    """Return the result of `value_fn` for the report spec named in the `report` column."""
    return F.coalesce(
        *[F.when(F.col("report") == spec.dataset, value_fn(spec)) for spec in REPORTS]
    )


def format_report(
    changes: DataFrame, watchlist: DataFrame, report: ReportSpec, *extra_columns: str
) -> DataFrame:
    """Convert changes to report rows with contract labels and formatted amounts and timestamps."""
    formatted_columns = {
        "valor_anterior": format_brl("old_amount"),
        "valor_atualizado": format_brl("new_amount"),
        "data_hora_extracao": local_time_text("data_hora_extracao"),
    }
    labelled_df = label_by_dotted_key(changes, watchlist, report.key)
    return labelled_df.withColumns(formatted_columns).select(
        "run_id", "cnpj", *report.headings, *extra_columns
    )


def get_current_reports_table(
    spark: SparkSession, output_dir: str, report: ReportSpec
) -> KeyedTable:
    """Return the table of each creditor's latest report, which uses headings as column names."""
    return KeyedTable(spark, f"{output_dir}/{report.dataset}/standing_report", ["cnpj"])


def publish_report(df: DataFrame, output_dir: str, report: ReportSpec) -> DataFrame:
    """Replace the current report of every creditor in `df` and return the rows as read back."""
    table = get_current_reports_table(df.sparkSession, output_dir, report)
    return table.replace(df.withColumnsRenamed(dict(report.headings))).toDF(*df.columns)
