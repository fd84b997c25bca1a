"""Physical plan checks for patterns that do not scale on a large cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO
from itertools import pairwise

from pyspark.sql import DataFrame

# Simulate planning for large tables: disable automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no forbidden operators, such as cross joins or row-wise Python UDFs.

    Only partial aggregates may be shuffled to a single partition.
    """
    plan = get_physical_plan(df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan], plan
    for parent, child in pairwise(plan.splitlines()):
        assert "Exchange SinglePartition" not in child or "Aggregate(" in parent, plan


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def aggregates_before_shuffling(df: DataFrame, column: str) -> bool:
    """Return whether the plan has a map-side aggregation keyed on `column` before a shuffle."""
    return bool(
        re.search(
            rf"Exchange .*\n.*Aggregate\(keys?=[^]]*{column}#", get_physical_plan(df)
        )
    )
