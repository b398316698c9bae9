"""Lake inventory: row counts by table, batch, file and season, and the lineage of each fact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit

from gridlake.config import BRONZE, SILVER
from gridlake.lake import Lake
from gridlake.operators.dedupe import get_max_row_per_key
from gridlake.operators.joins import join_copartitioned, union_all
from gridlake.plans.gold import session_facts
from gridlake.plans.ledger import get_batch_states
from gridlake.plans.silver import get_valid_rows
from gridlake.schema import (
    CORE_TABLES,
    ENTITIES,
    FACT_KEY,
    FACTS,
    LEDGER,
    SESSION_ENTITIES,
    TableSpec,
)


def count_table_rows(lake: Lake) -> DataFrame:
    """Return the ``row_count`` of every core table, or 0 for a table that was never written."""
    return union_all(
        lake[spec]
        .read()
        .select(*_table_label_columns(spec), count("*").alias("row_count"))
        for spec in CORE_TABLES
    )


def count_rows_per_batch(lake: Lake) -> DataFrame:
    """Return the status and the bronze and silver row counts for each ledger batch and entity."""
    specs = [spec for entity in ENTITIES for spec in (entity.bronze, entity.silver)]
    labeled_rows = union_all(
        lake[spec].read().select("batch_id", *_table_label_columns(spec))
        for spec in specs
    )
    counts = labeled_rows.groupBy("batch_id", col("table_name").alias("entity")).agg(
        count_if(col("layer") == BRONZE).alias("bronze_rows"),
        count_if(col("layer") == SILVER).alias("silver_rows"),
    )
    batches = get_batch_states(lake[LEDGER].read()).select(
        "batch_id",
        explode(lit([entity.name for entity in ENTITIES])).alias("entity"),
        coalesce("state", lit("untracked")).alias("status"),
    )
    return batches.join(counts, ["batch_id", "entity"], "left").fillna(0)


def summarize_session_files(lake: Lake) -> DataFrame:
    """Return the bronze row count and total points for each results or sprints source file."""
    session_rows = union_all(
        lake.bronze(e).withColumn("entity", lit(e.name)) for e in SESSION_ENTITIES
    )
    return session_rows.groupBy("entity", "batch_id", "source_file").agg(
        count("*").alias("row_count"), F.sum("points").alias("total_points")
    )


def count_rows_per_season(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each season, counting null seasons as a separate group."""
    return df.groupBy("season").agg(count("*").alias("row_count"))


def facts_with_batch(lake: Lake) -> DataFrame:
    """Return the stored facts, each with the ``batch_id`` of its source row in silver."""
    silver_facts = session_facts(
        *(lake[entity.silver].read() for entity in SESSION_ENTITIES)
    )
    batch_lookup = silver_facts.select(*FACT_KEY, "batch_id")
    return join_copartitioned(
        lake[FACTS].read(), batch_lookup, FACT_KEY, FACTS.bucket_key, "left"
    )


def with_in_bronze_flag(facts: DataFrame, lake: Lake) -> DataFrame:
    """Add ``in_bronze``, which is false if a redelivery of a fact's batch dropped its key."""
    join_key = [*FACT_KEY, "batch_id"]
    bronze_facts = session_facts(
        *(get_valid_rows(lake.bronze(entity), entity) for entity in SESSION_ENTITIES)
    )
    layout = lake[FACTS].layout()
    bronze_keys = bronze_facts.select(lit(True).alias("in_bronze"), *join_key)
    distinct_keys = get_max_row_per_key(bronze_keys, join_key, ["in_bronze"], layout)
    flagged_facts = join_copartitioned(
        facts, distinct_keys, join_key, layout.columns, "left"
    )
    return flagged_facts.fillna(False, "in_bronze")


def _table_label_columns(spec: TableSpec) -> tuple[Column, Column]:
    return lit(spec.layer).alias("layer"), lit(spec.name).alias("table_name")
