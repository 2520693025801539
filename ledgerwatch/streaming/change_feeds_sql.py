"""DuckDB SQL for the final change feed tables, each of which equals its batch backfill."""

from ledgerwatch.plans.budget_changes_sql import BUDGET_CHANGE_HISTORY_SQL
from ledgerwatch.plans.commitment_changes_sql import COMMITMENT_CHANGE_HISTORY_SQL

STREAM_BUDGET_CHANGE_FEED_SQL = BUDGET_CHANGE_HISTORY_SQL

STREAM_COMMITMENT_CHANGE_FEED_SQL = COMMITMENT_CHANGE_HISTORY_SQL
