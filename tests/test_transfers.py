import pytest
from tillstar.schemas import DIM_SKU, TRANSACTIONS
from tillstar.sources.warehouse import (
    CatalogTable,
    ConnectorTable,
    DatabaseTable,
    append_table,
    replace_table,
)


def test_connector_rejects_overwriting_plain_folder(spark, tmp_path):
    replace_table(spark.range(1), ConnectorTable("noop", "anything"))
    orc_table = ConnectorTable("orc", str(tmp_path / "orc"))
    append_table(spark.range(1), orc_table)
    append_table(spark.range(1), orc_table)
    with pytest.raises(ValueError, match="use a store"):
        replace_table(spark.range(5), orc_table)
    assert orc_table.read(spark).count() == 2
