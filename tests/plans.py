"""What a query did, read from its executed plan."""

from pyspark.sql import DataFrame


def _nodes(plan):
    kind = plan.getClass().getSimpleName()
    inner = plan.executedPlan() if kind == "AdaptiveSparkPlanExec" else plan.plan() if kind.endswith("QueryStageExec") else None
    yield plan
    children = plan.children()
    for child in [inner] if inner is not None else [children.apply(i) for i in range(children.size())]:
        yield from _nodes(child)


def metric(df: DataFrame, name: str) -> list[int]:
    """The values of a metric of all steps of ``df``, which is collected first."""
    df.collect()
    found = [node.metrics().get(name) for node in _nodes(df._jdf.queryExecution().executedPlan())]
    return [value.get().value() for value in found if value.isDefined()]


def shuffled_rows(df: DataFrame) -> int:
    """Rows that all shuffles of ``df`` write."""
    return sum(metric(df, "shuffleRecordsWritten"))
