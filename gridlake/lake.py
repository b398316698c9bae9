"""Access to a lake's four table layers and its landing zone."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlake.config import BRONZE, LAYERS, SILVER, LakeConfig
from gridlake.schema import (
    ENTITIES,
    FACTS,
    LEDGER,
    SESSION_ENTITIES,
    Entity,
    TableSpec,
    to_snake_case,
)
from gridlake.scratch import scratch_path
from gridlake.sources.keyed_tables import KeyedTable
from gridlake.sources.landing import LandingZone
from gridlake.sources.tables import Table, create_database


class Lake:
    """Provides table access for jobs: ``lake[FACTS].read()``, ``lake[RESULTS.silver].read()``.

    All state is persisted in storage, so a new ``Lake`` with the same configuration resumes where
    an earlier one stopped. Create a new instance to pick up writes from other applications.
    Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, config: LakeConfig):
        self.spark = spark
        self.config = config
        self.landing = LandingZone(spark, config.landing)
        self._tables: dict[str, Table | KeyedTable] = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, expected_bytes: Mapping[str, int] | None = None
    ) -> "Lake":
        """Create an empty lake for replays and trial runs. Files are deleted when the app exits."""
        name = f"scratch_{uuid4().hex}"
        root = scratch_path(spark, "lake")
        return cls(
            spark, LakeConfig(name, root, f"{root}/landing", expected_bytes or {})
        )

    def set_up(self) -> "Lake":
        """Create the layer databases and the ledger if missing. Existing data is preserved."""
        for layer in LAYERS:
            create_database(self.spark, self.config, layer)
        self[LEDGER].create()
        return self

    def bronze(self, entity: Entity) -> DataFrame:
        """Read an entity's bronze table. This lets a lake be used in place of an archive."""
        return self[entity.bronze].read()

    def sizes(self) -> dict[str, int]:
        """Return the size of each bronze table in bytes, keyed by entity name."""
        return {entity.name: self[entity.bronze].size() for entity in ENTITIES}

    def declared(self, entity: Entity) -> Entity:
        """Return the entity with its schema extended by the configured ``added_fields``."""
        return entity.with_fields(self.config.added_fields.get(entity.name, {}))

    def __getitem__(self, spec: TableSpec) -> Table | KeyedTable:
        spec = replace(spec, columns={**spec.columns, **self._added_columns(spec)})
        if spec.key:
            size_fn = partial(self._expected_bytes, spec)
            sources = [self[s] for s in spec.follows]
            table = KeyedTable(self.spark, self.config, spec, size_fn, sources)
        else:
            table = Table(self.spark, self.config, spec)
        return self._tables.setdefault(table.name, table)

    def _added_columns(self, spec: TableSpec) -> dict[str, str]:
        """Return added columns: the entity's for bronze and silver, session entities' for facts."""
        entity_names = [spec.name] if spec.layer in (BRONZE, SILVER) else []
        entity_names += [session.name for session in SESSION_ENTITIES if spec is FACTS]
        return {
            name if spec.layer == BRONZE else to_snake_case(name): data_type
            for entity_name in entity_names
            for name, data_type in self.config.added_fields.get(entity_name, {}).items()
        }

    def _expected_bytes(self, spec: TableSpec) -> int:
        size_hints = self.config.expected_bytes
        return sum(
            max(self[s].size(), size_hints.get(s.name, 0)) for s in spec.grows_with
        )
