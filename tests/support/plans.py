"""Helpers for inspecting the physical plan of a DataFrame."""

from collections.abc import Iterator


def iter_plan_nodes(df) -> Iterator:
    """Yield the JVM nodes of the physical plan. After `collect`, this is the final executed plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += (node.children().apply(i) for i in range(node.children().size()))


def exchanged_columns(df) -> set[str]:
    """Return the names of all columns that are shuffled or broadcast."""
    exchanges = (node for node in iter_plan_nodes(df) if "Exchange" in node.nodeName())
    return {name for node in exchanges for name in node.schema().fieldNames()}


def count_exchanges(df, column: str) -> int:
    """Count the shuffle and broadcast exchanges that include `column`."""
    exchanges = (node for node in iter_plan_nodes(df) if "Exchange" in node.nodeName())
    return sum(column in list(node.schema().fieldNames()) for node in exchanges)


def count_scanned_rows(df, column: str) -> int:
    """Count the rows output by scans that read `column`. The DataFrame must be collected first."""
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in iter_plan_nodes(df)
        if node.nodeName().startswith("Scan")
        and column in list(node.schema().fieldNames())
    )
