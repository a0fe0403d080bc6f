"""The layered warehouse catalog and atomic publishing of table versions."""

from larder.storage.warehouse import BRONZE, GOLD, LAYERS, SILVER, RunLog, Warehouse

__all__ = ["BRONZE", "GOLD", "LAYERS", "SILVER", "RunLog", "Warehouse"]
