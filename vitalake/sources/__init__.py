"""Declared input schemas, raw readers and the layered table store."""

from vitalake.sources.raw import read_raw, read_seed
from vitalake.sources.schemas import RAW_SCHEMAS
from vitalake.sources.warehouse import Warehouse, scratch_root

__all__ = ["RAW_SCHEMAS", "Warehouse", "read_raw", "read_seed", "scratch_root"]
