"""Compute silver and gold rows directly from bronze, so reports can run without a stored lake."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridlake.config import MB
from gridlake.lake import Lake
from gridlake.operators.dedupe import PartitionLayout
from gridlake.operators.joins import union_all
from gridlake.plans.gold import to_facts, session_facts
from gridlake.plans.silver import get_current_rows, get_valid_rows
from gridlake.schema import RACE, RESULTS, SESSION_ENTITIES, Entity
from gridlake.sources.archive import Archive

_SCORING_COLUMNS = ("points", "finish_position")

# Co-locating each driver's rows improves partial aggregation before the shuffle and id compression.
_DRIVER_LAYOUT = PartitionLayout(("driver_id",))
# Tables up to this size are sorted within their input partitions, which avoids an upfront count.
SMALL_TABLE_BYTES = MB


class Snapshot:
    """DataFrames equivalent to a full rebuild from ``source``, without lineage columns.

    Evaluation is lazy, except for a key count on large tables. ``layout`` sets the partitioning of
    large session tables.
    """

    def __init__(
        self, source: Archive | Lake, layout: PartitionLayout = _DRIVER_LAYOUT
    ):
        self.source = source
        self.layout = layout

    @classmethod
    def of_archive(cls, spark: SparkSession, archive_dir: str) -> "Snapshot":
        return cls(Archive(spark, archive_dir))

    def silver(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the entity's current rows with the key and value ``columns`` (default: all)."""
        layout = None
        if self._sizes[entity.name] > SMALL_TABLE_BYTES:
            layout = (
                self.layout
                if entity in SESSION_ENTITIES
                else PartitionLayout(entity.key)
            )
        return get_current_rows(
            self.source.bronze(entity), entity, columns or entity.values, layout
        )

    def facts(self, *extra_columns: str) -> DataFrame:
        """Return race and sprint facts: key, points, position, flags and ``extra_columns``."""
        return session_facts(
            *(
                self.silver(entity, *_SCORING_COLUMNS, *extra_columns)
                for entity in SESSION_ENTITIES
            )
        )

    def race_facts(self, *extra_columns: str) -> DataFrame:
        """Return the same rows as ``facts``, excluding sprints."""
        return to_facts(self.silver(RESULTS, *_SCORING_COLUMNS, *extra_columns), RACE)

    def entries(self, *sessions: Entity) -> DataFrame:
        """Return the fact keys of the given sessions. Duplicates are kept to avoid a shuffle."""
        return union_all(
            get_valid_rows(self.source.bronze(s), s).select(*s.key) for s in sessions
        )

    @cached_property
    def _sizes(self) -> dict[str, int]:
        return self.source.sizes()
