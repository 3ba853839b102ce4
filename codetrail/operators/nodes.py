"""Structural selection over the syntax-tree node table.

A node row is (blob_id, pre, last, parent, type, token, roles, props): ``pre``
is the document-order position in its blob, ``last`` the largest ``pre`` in
its subtree and ``parent`` the parent's ``pre``.  So

* a child of n has ``parent = n.pre`` (an equi-join on (blob_id, pre)), and
* a descendant of n has ``n.pre < pre <= n.last``.

A path is a list of :class:`Step` values.  The first step picks nodes from the
whole table (``descendant``: any node, ``child``: roots); each later step keeps
candidates that are children or descendants of the current node set.  Child
steps are semi joins; descendant steps are a running maximum of ``last`` over
the context nodes in document order, in bounded chunks, so no pair of nodes
is ever formed.  Results are node sets: every node at most
once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codetrail.operators.scan import DEFAULT_CHUNK

CHILD = "child"
DESCENDANT = "descendant"
NODE_KEY = ["blob_id", "pre"]


@dataclass(frozen=True)
class Step:
    """One location step.

    ``type`` exact node type (dots kept, None = any); ``token`` exact token;
    ``has_token`` token not null; ``roles`` all must be present; ``props``
    (key, value) pairs that must all be present; ``having`` child paths that
    must exist below the node (existence predicates such as
    ``MethodDeclaration[Modifier[@token='public']]``).
    """

    axis: str = DESCENDANT
    type: str | None = None
    token: str | None = None
    has_token: bool = False
    roles: tuple[str, ...] = ()
    props: tuple[tuple[str, str], ...] = ()
    having: tuple[tuple["Step", ...], ...] = field(default=())


def child(**kw) -> Step:
    return Step(axis=CHILD, **kw)


def descendant(**kw) -> Step:
    return Step(axis=DESCENDANT, **kw)


def node_test(step: Step) -> Column:
    """The row predicate of a step (type, token, roles, properties)."""
    cond = F.lit(True)
    if step.type is not None:
        cond = cond & (F.col("type") == step.type)
    if step.token is not None:
        cond = cond & (F.col("token") == step.token)
    if step.has_token:
        cond = cond & F.col("token").isNotNull()
    for role in step.roles:
        cond = cond & F.coalesce(F.array_contains("roles", role), F.lit(False))
    for key, value in step.props:
        cond = cond & F.coalesce(F.exists("props", _prop_equals(key, value)), F.lit(False))
    return cond


def _prop_equals(key: str, value: str):
    def test(p: Column) -> Column:
        return (p["key"] == key) & (p["value"] == value)
    return test


def children_of(candidates: DataFrame, context: DataFrame) -> DataFrame:
    """Candidates whose parent is a context node (same blob)."""
    ctx = context.select("blob_id", F.col("pre").alias("parent"))
    return candidates.join(ctx, ["blob_id", "parent"], "left_semi")


def parents_of(context: DataFrame, children: DataFrame) -> DataFrame:
    """Context nodes having at least one of ``children`` as a child."""
    kids = children.select("blob_id", F.col("parent").alias("pre"))
    return context.join(kids, NODE_KEY, "left_semi")


def descendants_of(candidates: DataFrame, context: DataFrame,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Candidates lying strictly inside the subtree of some context node.

    Context and candidate rows are merged in document order; a candidate at
    ``pre`` is inside some context subtree exactly when the greatest ``last``
    among context nodes before it reaches ``pre``.  At equal ``pre`` the
    candidate row sorts first, so a node is never its own descendant.

    The order is cut into chunks of ``chunk`` positions so that no task holds
    a whole huge blob; a context node is copied into every later chunk its
    subtree reaches (at its own ``pre``, so it sorts first there).  Each input
    is read once and the scan is one window over (blob_id, chunk).
    """
    cols = candidates.columns
    size = F.lit(chunk)
    cand = (candidates.withColumn("__chunk", F.floor(F.col("pre") / size).cast("long"))
            .withColumn("__ctx_last", F.lit(None).cast("int")).withColumn("__kind", F.lit(0)))
    spans = F.sequence(F.floor(F.col("pre") / size).cast("long"),
                       F.floor(F.greatest("last", "pre") / size).cast("long"))
    ctx = context.select("blob_id", "pre", F.explode(spans).alias("__chunk"),
                         F.col("last").alias("__ctx_last"), F.lit(1).alias("__kind"))
    merged = cand.unionByName(ctx, allowMissingColumns=True)
    before = (Window.partitionBy("blob_id", "__chunk").orderBy("pre", "__kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max("__ctx_last").over(before)
    return (merged.withColumn("__reach", reach)
            .filter((F.col("__kind") == 0) & (F.col("__reach") >= F.col("pre")))
            .select(*cols))


def _apply_having(selected: DataFrame, nodes: DataFrame, step: Step, chunk: int) -> DataFrame:
    for path in step.having:
        # nodes reached from `selected` by `path`; keep those selected nodes
        # from which some path end is reachable
        if not path or path[0].axis != CHILD or any(s.axis != CHILD for s in path):
            raise ValueError("existence predicates support child steps only")
        reached = [selected]
        current = selected
        for s in path:
            current = _narrow(children_of(nodes.filter(node_test(s)), current), nodes, s, chunk)
            reached.append(current)
        # walk back up: parents of the path ends, level by level
        survivors = current
        for level in reversed(reached[:-1]):
            survivors = parents_of(level, survivors)
        selected = survivors
    return selected


def _narrow(selected: DataFrame, nodes: DataFrame, step: Step, chunk: int) -> DataFrame:
    return _apply_having(selected, nodes, step, chunk) if step.having else selected


def select_nodes(nodes: DataFrame, steps: list[Step] | tuple[Step, ...],
                 chunk: int = DEFAULT_CHUNK, within: DataFrame | None = None) -> DataFrame:
    """Nodes reached by ``steps``; each node once, all node columns kept.

    ``within`` (a DataFrame with a blob_id column) limits the selection to
    those blobs.  The first step and every descendant step are joined with
    it, so that no scan in document order sorts nodes of other blobs.  Child
    steps are joins with the current node set, which lies inside those blobs.
    """
    if not steps:
        raise ValueError("a path needs at least one step")
    first, rest = steps[0], steps[1:]
    current = nodes.filter(node_test(first))
    if within is not None:
        current = current.join(within.select("blob_id"), "blob_id", "left_semi")
    if first.axis == CHILD:
        current = current.filter(F.col("parent").isNull())
    current = _narrow(current, nodes, first, chunk)
    for step in rest:
        candidates = nodes.filter(node_test(step))
        if step.axis == CHILD:
            current = children_of(candidates, current)
        else:
            if within is not None:
                candidates = candidates.join(within.select("blob_id"), "blob_id", "left_semi")
            current = descendants_of(candidates, current, chunk)
        current = _narrow(current, nodes, step, chunk)
    return current


def union_nodes(*selections: DataFrame) -> DataFrame:
    """Union of node sets, each node once."""
    out = selections[0]
    for s in selections[1:]:
        out = out.unionByName(s)
    return out.dropDuplicates(NODE_KEY)


def nodes_of_blobs(nodes: DataFrame, files: DataFrame) -> DataFrame:
    """Nodes of the blobs that ``files`` mention (semi join on blob_id)."""
    return nodes.join(files.select("blob_id"), "blob_id", "left_semi")


def count_per_blob(selected: DataFrame, out: str = "n") -> DataFrame:
    return selected.groupBy("blob_id").agg(F.count(F.lit(1)).alias(out))


def tokens_per_blob(selected: DataFrame, out: str = "tokens") -> DataFrame:
    """Tokens of selected nodes per blob in document order, null token as ''."""
    item = F.struct(F.col("pre"), F.coalesce(F.col("token"), F.lit("")).alias("token"))
    return (selected.groupBy("blob_id")
            .agg(F.array_sort(F.collect_list(item)).alias("__items"))
            .select("blob_id", F.col("__items.token").alias(out)))


__all__ = [
    "Step", "child", "descendant", "node_test", "select_nodes", "children_of",
    "descendants_of", "parents_of", "union_nodes", "nodes_of_blobs",
    "count_per_blob", "tokens_per_blob",
]
