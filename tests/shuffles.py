"""Measure the rows a query shuffles, using the metrics of its executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(*dfs: DataFrame) -> int:
    """Collect the DataFrames and return the total number of shuffle records written."""
    for df in dfs:
        df.collect()
    return sum(
        _count_subtree_shuffled_rows(df._jdf.queryExecution().executedPlan())
        for df in dfs
    )


def _count_subtree_shuffled_rows(node) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_subtree_shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_subtree_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return records_written + sum(
        _count_subtree_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )
