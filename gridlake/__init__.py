"""An incremental lakehouse for motor racing results, written in PySpark.

Dated batches of CSV and JSON files are loaded into bronze, cleaned and upserted into silver and
published as a star schema in gold, from which standings and other reports are computed.
"""

from gridlake.config import LakeConfig
from gridlake.lake import Lake

__all__ = ["Lake", "LakeConfig"]
