"""Detect new commitment items and amount changes between snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.base import make_struct
from ledgerwatch.functions.codes import canonical_code
from ledgerwatch.functions.money import or_zero
from ledgerwatch.functions.text import clean_text
from ledgerwatch.operators.diff import (
    align_snapshots,
    pair_consecutive_snapshots,
    any_measure_changed,
    old,
    is_measure_comparable,
)
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.shaping import measure_columns
from ledgerwatch.operators.snapshots import run_order_window, build_key_history
from ledgerwatch.plans.reports import COMMITMENT_REPORT, format_report, publish_report
from ledgerwatch.schemas import MONEY_TYPE, SNAPSHOT_KEY, camel_case
from ledgerwatch.session import create_work_dir
from ledgerwatch.sources.sinks import write_table
from ledgerwatch.sources.stored import StoredTable
from ledgerwatch.sources.tables import (
    ITEM_KEY,
    read_commitment_items,
    read_table,
    with_item_key,
)

# A new item is reported under the net amount's field name, but with its gross amount as the value.
NEW_ITEM_FIELD = "val_empenhado_liquido"
NEW_ITEM_AMOUNT = "val_total_empenhado"

# The amounts that change when a commitment is settled or paid.
PAYMENT_AMOUNTS = ("val_liquidado", "val_pago_exercicio", "val_pago_restos")

# Optional map column holding an item's non-null undeclared amounts, keyed by field name.
EXTRA_AMOUNTS_COLUMN = "further_amounts"

HISTORY_COLUMNS = (
    "cnpj",
    "run_id",
    *ITEM_KEY,
    "campo_alterado",
    "previous_run_id",
    "added",
    "old_amount",
    "new_amount",
)


def pair_commitment_snapshots(items: DataFrame) -> DataFrame:
    """Pair consecutive commitment snapshots, recording which amounts are present in both."""
    return pair_consecutive_snapshots(items, measure_columns(items))


def detect_commitment_changes(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per new item or changed amount in each pair from `pair_commitment_snapshots`.

    Amounts entirely missing from either snapshot are not compared. Removed items are ignored.
    """
    measures = measure_columns(items)
    is_added = ~F.col("in_old")
    new_item_struct = make_struct(
        is_change=is_added,
        campo_alterado=F.lit(camel_case(NEW_ITEM_FIELD)),
        old_amount=F.lit(0).cast(MONEY_TYPE),
        new_amount=or_zero(NEW_ITEM_AMOUNT),
    )
    amount_structs = [
        make_struct(
            is_change=~is_added
            & is_measure_comparable(name)
            & any_measure_changed(name),
            campo_alterado=F.lit(camel_case(name)),
            old_amount=or_zero(old(name)),
            new_amount=or_zero(name),
        )
        for name in measures
    ]
    return (
        align_snapshots(items, pairs, ITEM_KEY, measures, ["data_hora_extracao"])
        .filter(F.col("in_new") & (is_added | any_measure_changed(*measures)))
        .select(
            *pairs.columns,
            *ITEM_KEY,
            "row_id",
            "data_hora_extracao",
            is_added.alias("added"),
            F.inline(F.array(new_item_struct, *amount_structs)),
        )
        .filter("is_change")
        .drop("is_change")
    )


def _detect_extra_amount_changes(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Detect changes in `EXTRA_AMOUNTS_COLUMN`. Cost per item scales with its own map entries."""
    old_amounts = old(EXTRA_AMOUNTS_COLUMN)
    new_amounts = F.col(EXTRA_AMOUNTS_COLUMN)
    field_name = F.col("campo_alterado")
    snapshot_fields = items.select(
        *SNAPSHOT_KEY, F.explode(F.map_keys(new_amounts))
    ).distinct()
    common_fields = pairs.join(
        snapshot_fields.toDF(*SNAPSHOT_KEY, "campo_alterado"), [*SNAPSHOT_KEY]
    )
    previous_fields = snapshot_fields.toDF("cnpj", "previous_run_id", "campo_alterado")
    common_fields = common_fields.join(
        previous_fields, previous_fields.columns, "left_semi"
    )
    pairs = common_fields.select(*pairs.columns).distinct()
    changes = (
        align_snapshots(
            items, pairs, ITEM_KEY, [EXTRA_AMOUNTS_COLUMN], ["data_hora_extracao"]
        )
        .filter("in_old AND in_new")
        .withColumn(
            "campo_alterado",
            F.explode(F.array_union(*map(F.map_keys, (old_amounts, new_amounts)))),
        )
        .withColumns(
            {
                "old_amount": or_zero(old_amounts[field_name]),
                "new_amount": or_zero(new_amounts[field_name]),
            }
        )
        .filter("old_amount != new_amount")
        .withColumn("added", F.lit(False))
    )
    return join_lookup(
        changes, common_fields, [*SNAPSHOT_KEY, "campo_alterado"], "left_semi"
    )


def described_commitment_changes(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Detect changes, including in any extra amounts, and add the new row's case and contract."""
    row_key = [*SNAPSHOT_KEY, "row_id"]
    changes = detect_commitment_changes(items, pairs)
    if dict(items.dtypes).get(EXTRA_AMOUNTS_COLUMN, "").startswith("map"):
        changes = changes.union(
            _detect_extra_amount_changes(items, pairs).select(*changes.columns)
        )
    changes = changes.join(
        items.select(*row_key, "cod_processo", "numero_original_contrato"), row_key
    )
    return changes.withColumns(
        {
            "processo": clean_text("cod_processo"),
            "numero_contrato": clean_text("numero_original_contrato"),
        }
    )


def latest_commitment_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build report rows for each creditor's latest snapshot, flagging new items as `added`."""
    rows, pairs = StoredTable(spark, input_dir, "commitments").last_two(measure_columns)
    changes = described_commitment_changes(with_item_key(rows), pairs)
    watchlist = read_table(spark, input_dir, "watchlist")
    return format_report(changes, watchlist, COMMITMENT_REPORT, "added")


def commitment_change_table(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Project `detect_commitment_changes` onto the change history schema."""
    return detect_commitment_changes(items, pairs).select(*HISTORY_COLUMNS)


def commitment_change_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report new commitment items and amount changes since the last run.

    Overwrites each creditor's current report; creditors with no changes keep their previous one.
    """
    output_dir = output_dir or create_work_dir(spark, "commitment_change_report")
    report = latest_commitment_report(spark, input_dir).drop("added")
    return publish_report(report, output_dir, COMMITMENT_REPORT)


def commitment_change_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the commitment changes each stored run would have reported, partitioned by run."""
    output_dir = output_dir or create_work_dir(spark, "commitment_change_history")
    items = read_commitment_items(spark, input_dir)
    changes = commitment_change_table(items, pair_commitment_snapshots(items))
    return write_table(changes, f"{output_dir}/commitments/change_history", "run_id")


def retrace_commitments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the commitments to retrace: those with new items or changed settled or paid amounts."""
    rows, pairs = StoredTable(spark, input_dir, "commitments").last_two(
        lambda _: PAYMENT_AMOUNTS
    )
    has_payment_change = F.greatest(
        *[
            is_measure_comparable(name) & any_measure_changed(name)
            for name in PAYMENT_AMOUNTS
        ]
    )
    return (
        align_snapshots(with_item_key(rows), pairs, ITEM_KEY, PAYMENT_AMOUNTS)
        .filter("in_new")
        .groupBy("cnpj", canonical_code("cod_empenho").alias("cod_empenho"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(~F.col("in_old")).alias("new_items"),
            F.count_if(F.col("in_old") & has_payment_change).alias("moved_items"),
        )
        .filter("cod_empenho != '' AND new_items + moved_items > 0")
    )


def false_additions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find items misreported as new after a gap in their history, with the deltas across the gap."""
    amounts = {
        "committed_change": "val_empenhado_liquido",
        "settled_change": "val_liquidado",
    }
    history = build_key_history(
        read_commitment_items(spark, input_dir), ITEM_KEY, [*amounts.values()]
    )
    item_window = run_order_window(*ITEM_KEY)
    missed_snapshots = F.col("run_seq") - F.lag("run_seq").over(item_window) - 1
    return history.select(
        "cnpj",
        "run_id",
        *ITEM_KEY,
        F.lag("run_id").over(item_window).alias("last_seen_run_id"),
        missed_snapshots.cast("bigint").alias("missed_snapshots"),
        *[
            (or_zero(amount) - or_zero(F.lag(amount).over(item_window))).alias(name)
            for name, amount in amounts.items()
        ],
    ).filter(F.col("missed_snapshots") > 0)
