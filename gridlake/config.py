"""Central configuration for a lake's database names and storage paths."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

BRONZE, SILVER, GOLD, CONTROL = LAYERS = ("bronze", "silver", "gold", "control")

MB = 2**20


@dataclass(frozen=True)
class LakeConfig:
    """Naming, storage and sizing settings for a lake.

    Attributes:
        name: Prefix of the four databases, as in ``racing_silver``.
        root: Folder or URI that holds the tables, one subfolder per layer.
        landing: Folder or URI in which each batch arrives as a subfolder.
        expected_bytes: Expected bronze table size, keyed by entity name. Used to allocate enough
            buckets for downstream tables up front instead of rebucketing as they grow.
        added_fields: Names and types of new source fields, keyed by entity name. Must be the same
            for every job on the lake; see ``jobs.adopt_field``.
    """

    name: str
    root: str
    landing: str
    expected_bytes: Mapping[str, int] = field(default_factory=dict)
    added_fields: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(
                f"a lake's name must be a plain identifier, not {self.name!r}"
            )
        if not self.root or not self.landing:
            raise ValueError("a lake needs a root folder and a landing folder")

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def folder(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def table_folder(self, layer: str, table: str) -> str:
        return f"{self.folder(layer)}/{table}"
