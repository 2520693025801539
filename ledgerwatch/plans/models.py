"""Models of snapshot history: budget change prediction, settlement forecasts, anomaly detection.

Each creditor's latest snapshot is held out. Models are trained only on earlier snapshots.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.money import or_zero
from ledgerwatch.operators.diff import pair_consecutive_snapshots
from ledgerwatch.operators.joins import join_lookup
from ledgerwatch.operators.numbering import number_rows
from ledgerwatch.operators.regression import deterministic_sum, fit_linear, fit_logistic
from ledgerwatch.operators.shaping import union_all
from ledgerwatch.operators.snapshots import run_order_window, build_key_history
from ledgerwatch.plans.budget_changes import budget_changes
from ledgerwatch.plans.commitment_changes import (
    detect_commitment_changes,
    pair_commitment_snapshots,
)
from ledgerwatch.schemas import WATCHED_AMOUNTS
from ledgerwatch.sources.sinks import stage
from ledgerwatch.sources.tables import (
    ITEM_KEY,
    LINE_KEY,
    read_budget_lines,
    read_commitment_items,
)

# Default number of preceding snapshots per key used to compute features.
LOOKBACK_RUNS = 12
# Larger increases in the settled share are treated as corrections and clipped for training.
MAX_STEP = 0.25
# Number of changes at which a creditor's or line's own history has the same weight as the prior.
PRIOR_WEIGHT = 4.0
# Variance floor for log sizes, so a history of identical changes does not flag every deviation.
MIN_VARIANCE = 0.05
# Minimum score at which a change is flagged as unusual.
ANOMALY_THRESHOLD = 2.0


def _is_held_out() -> Column:
    return F.col("next_run_id").isNull()


def _is_consecutive_run(keys: tuple[str, ...]) -> Column:
    return F.lag("run_seq").over(run_order_window(*keys)) == F.col("run_seq") - 1


def predict_budget_changes(
    spark: SparkSession, input_dir: str, memory: int = LOOKBACK_RUNS
) -> DataFrame:
    """Predict each budget line's probability of changing in the next run, to prioritise polling.

    Fits a logistic regression on how often the line changed in its last `memory` snapshots, whether
    it changed in the previous one, and whether it has frozen funds. `changed` is the actual outcome
    in the held-out snapshot.
    """
    line_window = run_order_window(*LINE_KEY)
    lookback_window = line_window.rowsBetween(-memory, -1)
    amounts = F.array(*map(or_zero, WATCHED_AMOUNTS))
    is_frozen = or_zero("val_congelado") > or_zero("val_descongelado")
    samples = stage(
        build_key_history(
            read_budget_lines(spark, input_dir), LINE_KEY, WATCHED_AMOUNTS
        )
        .withColumn("changed", amounts != F.lag(amounts).over(line_window))
        .select(
            "cnpj",
            *LINE_KEY,
            "next_run_id",
            "changed",
            F.count("changed").over(lookback_window).alias("seen"),
            F.count_if("changed").over(lookback_window).alias("changes"),
            F.coalesce(F.lag("changed").over(line_window), F.lit(False)).alias(
                "changed_last"
            ),
            F.lag(is_frozen).over(line_window).alias("was_frozen"),
            _is_consecutive_run(LINE_KEY).alias("follows"),
        )
        .filter("follows")
    )
    log_odds = F.log((F.col("changes") + 1) / (F.col("seen") - F.col("changes") + 2))
    features = [F.lit(1), log_odds, F.col("changed_last"), F.col("was_frozen")]
    probability = fit_logistic(
        samples.filter(~_is_held_out()), features, F.col("changed"), penalty=1
    )
    return samples.filter(_is_held_out()).select(
        "cnpj", *LINE_KEY, "changed", probability.alias("probability")
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def forecast_settled_share(
    spark: SparkSession, input_dir: str, memory: int = LOOKBACK_RUNS
) -> DataFrame:
    """Forecast the share of each commitment item that will be settled by the next run.

    A linear regression predicts the next increase from the current share and from the size and
    frequency of increases in the item's last `memory` snapshots. Those history features are
    smoothed, so they carry more weight for items with more observations.
    """
    settled, committed = (
        F.col(name) for name in ("val_liquidado", "val_total_empenhado")
    )
    share = F.when(
        committed > 0, _clip(F.try_divide(settled.cast("double"), committed), 0, 1)
    )
    items = read_commitment_items(spark, input_dir).withColumn("share", share)
    item_window = run_order_window(*ITEM_KEY)
    lookback_window = item_window.rowsBetween(-memory, -1)
    previous_share = F.col("previous_share")
    samples = stage(
        build_key_history(items, ITEM_KEY, ["share"])
        .filter(F.col("share").isNotNull())
        .withColumn("previous_share", F.lag("share").over(item_window))
        .withColumn("step", _clip(F.col("share") - previous_share, 0, MAX_STEP))
        .withColumns(
            {
                "novelty": 1 / (F.count("step").over(lookback_window) + 2),
                "moves": F.count_if(F.col("step") > 0).over(lookback_window),
                "progress": or_zero(F.sum("step").over(lookback_window)),
                "follows": _is_consecutive_run(ITEM_KEY),
            }
        )
        .filter("follows")
    )
    novelty = F.col("novelty")
    features = [
        F.lit(1),
        (previous_share > 0).cast("double"),
        previous_share,
        novelty,
        previous_share * novelty,
        F.col("moves") * novelty,
        F.col("progress") * novelty,
    ]
    predicted_step = fit_linear(
        samples.filter(~_is_held_out()), features, F.col("step"), penalty=0.05
    )
    return samples.filter(_is_held_out()).select(
        "cnpj",
        *ITEM_KEY,
        "previous_share",
        F.col("share").alias("actual_share"),
        F.least(previous_share + F.greatest(predicted_step, F.lit(0)), F.lit(1)).alias(
            "forecast_share"
        ),
    )


def _read_all_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reported changes of both datasets, with `size` and `is_latest` columns."""
    lines = read_budget_lines(spark, input_dir)
    items = read_commitment_items(spark, input_dir)

    def with_latest_flag(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn(
            "is_latest", F.lead("run_id").over(run_order_window()).isNull()
        )

    budget = budget_changes(
        lines, with_latest_flag(pair_consecutive_snapshots(lines))
    ).withColumns(
        {
            "dataset": F.lit("budget"),
            "cod_empenho": F.lit(""),
            "size": F.col("largest_move"),
        }
    )
    commitments = detect_commitment_changes(
        items, with_latest_flag(pair_commitment_snapshots(items))
    ).withColumns(
        {
            "dataset": F.lit("commitments"),
            "dotacao": F.col("dotacao_completa"),
            "size": F.abs(F.col("new_amount") - F.col("old_amount")),
        }
    )
    columns = [
        "cnpj",
        "dataset",
        "run_id",
        "dotacao",
        "cod_empenho",
        "campo_alterado",
        "added",
    ]
    return union_all([budget, commitments]).select(
        *columns, "old_amount", "new_amount", "size", "is_latest"
    )


def _update_prior(
    latest: DataFrame, history: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Update the prior `mean` and `variance` of log sizes with each group's historical changes."""
    log_size = F.log1p("size")
    group_stats = history.groupBy(*group_keys).agg(
        F.count("*").alias("n"),
        deterministic_sum(log_size).alias("s1"),
        deterministic_sum(log_size * log_size).alias("s2"),
    )
    weight = or_zero("n") + PRIOR_WEIGHT
    mean = (or_zero("s1") + PRIOR_WEIGHT * F.col("mean")) / weight
    second_moment = (
        or_zero("s2") + PRIOR_WEIGHT * (F.col("variance") + F.col("mean") ** 2)
    ) / weight
    return (
        join_lookup(latest, group_stats, group_keys, "left")
        .withColumns({"mean": mean, "variance": second_moment - mean**2})
        .drop("n", "s1", "s2")
    )


def unusual_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank every change in each creditor's latest reports by descending anomaly score.

    The baseline is estimated from earlier changes of the same type at three levels: global, per
    creditor and per line. Each level is weighted by its sample size. `score` is the number of
    standard deviations by which a change's log size exceeds that of `typical_size`, and
    `digest_rank` ranks each creditor's changes by that score.
    """
    changes = stage(_read_all_changes(spark, input_dir))
    history = changes.filter(~F.col("is_latest"))
    # Centre the prior on the change itself, so a change with no history scores zero.
    initial_prior = {"mean": F.log1p("size"), "variance": F.lit(1.0)}
    latest = changes.filter("is_latest").withColumns(initial_prior)
    type_keys = ["dataset", "campo_alterado", "added"]
    for group_keys in (
        type_keys,
        [*type_keys, "cnpj"],
        [*type_keys, "cnpj", "dotacao", "cod_empenho"],
    ):
        latest = _update_prior(latest, history, group_keys)

    stddev = F.sqrt(F.greatest("variance", F.lit(MIN_VARIANCE)))
    score = F.col("score")
    tiebreakers = ["dataset", "dotacao", "cod_empenho", "campo_alterado"]
    scored = stage(
        latest.withColumn("typical_size", F.round(F.expm1("mean"), 2))
        .withColumn("score", F.round((F.log1p("size") - F.col("mean")) / stddev, 3))
        .withColumn("unusual", score >= ANOMALY_THRESHOLD)
    )
    return number_rows(
        scored, ["cnpj"], [score.desc(), *tiebreakers], "digest_rank"
    ).select(
        *changes.drop("is_latest").columns,
        "typical_size",
        "score",
        "unusual",
        "digest_rank",
    )
