"""A retail sales warehouse on PySpark: feed loads, data-quality checks, reports and models."""

from tillstar.schema import CALENDAR, CUSTOMERS, PRODUCTS, SALES, STORES
from tillstar.session import build_session
from tillstar.sources.dataset import Dataset
from tillstar.sources.warehouse import Warehouse

__all__ = [
    "CALENDAR",
    "CUSTOMERS",
    "PRODUCTS",
    "SALES",
    "STORES",
    "Dataset",
    "Warehouse",
    "build_session",
]
