"""Look into physical plans."""

import re

from pyspark.sql import DataFrame


def get_shuffle_columns(rows: DataFrame) -> list[tuple[set[str], set[str]]]:
    """For each shuffle of the plan, the columns that it moves and those that it goes by."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    found = re.findall(r"\) Exchange\nInput \S+ (.*)\nArguments: (.*)", plan)
    return [
        tuple(set(re.findall(r"(\w+)#", names)) for names in each) for each in found
    ]


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Compute ``rows``, and count those that were written to a shuffle together with ``column``."""

    def below(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        names = re.findall(r"(\w+)#", node.output().toString())
        moves_it = node.nodeName() == "Exchange" and column in names
        own = node.metrics().apply("shuffleRecordsWritten").value() if moves_it else 0
        return own + sum(
            below(node.children().apply(n)) for n in range(node.children().size())
        )

    rows.collect()
    return below(rows._jdf.queryExecution().executedPlan())
