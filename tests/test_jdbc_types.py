"""Storage types as the JDBC writer receives them (no database is reached)."""

from __future__ import annotations

import pytest

from ratewire.sources.jdbc_targets import spark_column_type


@pytest.mark.parametrize(
    "sql, spark",
    [("TINYINT", "TINYINT"), ("DECIMAL(10,2)", "DECIMAL(10,2)"), ("VARCHAR(36)", "VARCHAR(36)"),
     ("VARCHAR(MAX)", "STRING"), ("DATETIME", "TIMESTAMP"), ("int", "INT")],
)
def test_column_types(sql, spark):
    assert spark_column_type(sql) == spark


def test_unknown_type_is_refused():
    with pytest.raises(ValueError):
        spark_column_type("GEOGRAPHY")
