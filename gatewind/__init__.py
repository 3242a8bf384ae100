"""A flight and airport-weather data warehouse on PySpark, and the ETL operators that build it."""

from gatewind.plans.refresh import refresh_layers, refresh_warehouse
from gatewind.plans.settings import Settings
from gatewind.plans.warehouse import Warehouse
from gatewind.session import build_session

__all__ = [
    "Settings",
    "Warehouse",
    "build_session",
    "refresh_layers",
    "refresh_warehouse",
]
