import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import get_physical_plan


@pytest.fixture
def assert_native(monkeypatch):
    """Provide an assertion that neither a result nor any intermediate Parquet write runs Python on the executors."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def check_plans(result_df):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            "".join([*plans, get_physical_plan(result_df)]),
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return check_plans
