"""Validation that restricts untrusted SQL, such as LLM-generated queries, to an allowlist of tables.

The SQL is parsed with Spark's own parser. The syntax tree is inspected before any name resolution or file access.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_JAVA_REFLECTION_FUNCTIONS = {"reflect", "try_reflect", "java_method"}
_FORBIDDEN_SYNTAX = {
    "ScriptTransformation": "running a script",
    "PlanWithUnresolvedIdentifier": "computing a name",
    "ExpressionWithUnresolvedIdentifier": "computing a name",
}


class RefusedQuestion(ValueError):
    """Raised when a query uses a disallowed table, function or syntax."""


def validate_query_safety(
    spark: SparkSession, sql: str, tables: Collection[str]
) -> None:
    """Raise unless `sql` is a query that reads no file or catalog table, runs no script and calls no Java method."""
    for node_type, node in _walk_syntax_tree(spark, sql):
        if node_type in _FORBIDDEN_SYNTAX:
            raise RefusedQuestion(f"{_FORBIDDEN_SYNTAX[node_type]} is not allowed")
        if (
            node_type == "UnresolvedFunction"
            and (name := node.nameParts().last().lower()) in _JAVA_REFLECTION_FUNCTIONS
        ):
            raise RefusedQuestion(f"the function {name} is not allowed")
        if node_type == "UnresolvedRelation":
            name = node.tableName()
            is_qualified = node.multipartIdentifier().size() > 1
            # Any other unqualified name is either one of the query's own CTEs or fails to resolve.
            if is_qualified or (
                name.lower() not in tables and spark.catalog.tableExists(name)
            ):
                raise RefusedQuestion(
                    f"{name} is not among the tables {', '.join(tables)}"
                )


def _walk_syntax_tree(
    spark: SparkSession, sql: str
) -> Iterator[tuple[str, JavaObject]]:
    """Yield `(node_type, node)` pairs, traversing all fields to also reach non-child nodes such as named windows."""
    load_class = spark._jvm.java.lang.Class.forName
    iterable_class = load_class("scala.collection.Iterable")
    product_class = load_class("scala.Product")
    stack = [spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)]
    while stack:
        node = stack.pop()
        if iterable_class.isInstance(node):
            elements = node.iterator()
        elif product_class.isInstance(node):
            node_type = node.productPrefix()
            elements = node.productIterator()
            if node_type in ("Literal", "UnresolvedAttribute"):
                continue
            yield node_type, node
        else:
            continue
        while elements.hasNext():
            if isinstance(element := elements.next(), JavaObject):
                stack.append(element)
