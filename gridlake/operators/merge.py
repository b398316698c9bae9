"""Join-based upsert for table formats that do not support ``MERGE``."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridlake.operators.joins import key_join_condition_sql

ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
STALE = "stale"


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update_cols: Collection[str],
    sequence_cols: Sequence[str] = (),
    active_condition: str = "true",
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the merged row and ``merge_action`` for each source row, including stale ones.

    Both sides must have at most one row per key, so the join has no hot key. As in SQL, a key
    containing a null never matches. Columns present on only one side are passed through.

    Args:
        update_cols: Columns overwritten on a match, even with nulls; their target values are not
            read. Other columns keep their originally inserted values.
        sequence_cols: A source row is stale if it is lower than the target row on these columns,
            compared lexicographically.
        active_condition: SQL predicate on ``target``. Keys whose row fails it are reinserted.
        partition_cols: Key columns that both sides are partitioned by. Defaults to the full key.
    """
    should_update = (
        f"{_struct_sql('new', sequence_cols)} >= {_struct_sql('old', sequence_cols)}"
        if sequence_cols
        else "true"
    )
    action = f"if(old._is_live, if({should_update}, '{UPDATED}', '{STALE}'), '{INSERTED}') AS {ACTION_COLUMN}"

    def build_column_sql(name: str) -> str:
        if name not in source.columns:
            return f"old.`{name}`"
        if name not in target.columns or name in {*key, *update_cols}:
            return f"new.`{name}`"
        return f"if(old._is_live, old.`{name}`, new.`{name}`) AS `{name}`"

    flagged_target = target.selectExpr("*", f"{active_condition} AS _is_live").alias(
        "old"
    )
    join_condition = expr(
        key_join_condition_sql("old", "new", key, partition_cols or key)
    )
    joined = flagged_target.join(source.alias("new"), join_condition, "right")
    return joined.selectExpr(
        *map(build_column_sql, dict.fromkeys(target.columns + source.columns)), action
    )


def _struct_sql(alias: str, columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'{alias}.`{name}`' for name in columns)})"
