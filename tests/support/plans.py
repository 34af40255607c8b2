"""Helpers for inspecting a DataFrame's executed physical plan."""

from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame


class PlanNode(NamedTuple):
    name: str
    columns: list[str]
    plan: Any

    def metric(self, name: str) -> int:
        return self.plan.metrics().apply(name).value()


def executed_nodes(collected_df: DataFrame) -> Iterator[PlanNode]:
    """Yield every operator of the final plan, including those inside AQE query stages."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    while stack:
        plan = stack.pop()
        yield PlanNode(name := plan.nodeName(), list(plan.schema().fieldNames()), plan)
        if name == "AdaptiveSparkPlan":
            stack.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(plan.plan())
        stack += [plan.children().apply(n) for n in range(plan.children().size())]
