"""Test column names that need quoting or collide with internal names, and types that Spark cannot hash."""

import pytest

from foldwright import detect_schema
from foldwright.operators.column_values import approximate_top_values

COLUMNS = {
    "row.id": "id",
    "label": "float(sin(id))",
    "features": "CAST(id / 7 AS DECIMAL(38, 18))",
    "prediction": "cos(id * id)",
    "class": "string(id % 3)",
    "back`tick": "id % 2 = 0",
    "select": "date_from_unix_date(int(id))",
    "a map": "map(id, 1)",
    "a struct": "struct(id AS `x y`)",
}


@pytest.fixture
def awkward(spark):
    return spark.range(100).selectExpr(*COLUMNS.values()).toDF(*COLUMNS)


def test_approximate_profiling_supports_all_column_types(awkward):
    variant_df = awkward.selectExpr("*", "parse_json('1') AS variant")
    assert (
        detect_schema(variant_df, approximate=True).count()
        == approximate_top_values(variant_df, top=1).count()
        == 10
    )
