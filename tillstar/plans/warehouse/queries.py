"""Entry points that transfer the tables in a data directory to a scratch warehouse or a database."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import build_period_filters
from tillstar.operators.conform import project_columns
from tillstar.plans.mart.queries import RUN_DATE, create_scratch_mart
from tillstar.plans.warehouse import copies
from tillstar.plans.warehouse.dashboard import build_dashboard
from tillstar.schemas import LINE_KEY, ORDER_LINES, TRANSACTIONS
from tillstar.session import materialize
from tillstar.sources.store import Store
from tillstar.sources.tables import read_table, read_tables
