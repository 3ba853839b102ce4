"""Structural selection checked against a brute-force walk and Spark's xpath."""

import random

import pytest
from pyspark.sql import functions as F

from codetrail import schema as S
from codetrail.operators.nodes import child, descendant, select_nodes, union_nodes
from codetrail.operators.scan import exclusive_running

TYPES = ["A", "B", "C"]


def random_tree(rng, blob, size):
    """Random tree in document order: (blob, pre, last, parent, type, token, roles, props)."""
    children = {i: [] for i in range(size)}
    order, stack, nxt = [], [0], 1
    while stack:
        n = stack.pop()
        order.append(n)
        k = rng.randrange(0, 3) if nxt < size else 0
        for _ in range(k):
            if nxt >= size:
                break
            children[n].append(nxt)
            nxt += 1
        stack.extend(reversed(children[n]))
    pre = {n: i for i, n in enumerate(order)}
    parent = {c: p for p, cs in children.items() for c in cs}
    rows = []

    def last(n):
        return max([pre[n]] + [last(c) for c in children[n]])
    for n in order:
        rows.append((blob, pre[n], last(n), pre[parent[n]] if n in parent else None,
                     rng.choice(TYPES), rng.choice([None, "x", "y"]), [], []))
    return rows


def brute(rows, steps):
    by_blob = {}
    for r in rows:
        by_blob.setdefault(r[0], []).append(r)
    out = set()
    for blob, ns in by_blob.items():
        ctx = None
        for i, s in enumerate(steps):
            cand = [n for n in ns if (s.type is None or n[4] == s.type)
                    and (s.token is None or n[5] == s.token)]
            if i == 0:
                ctx = {n[1]: n for n in cand if s.axis == "descendant" or n[3] is None}
                continue
            if s.axis == "child":
                ctx = {n[1]: n for n in cand if n[3] in ctx}
            else:
                ctx = {n[1]: n for n in cand
                       if any(a[1] < n[1] <= a[2] for a in ctx.values())}
        out |= {(blob, p) for p in ctx}
    return out


PATHS = [
    (descendant(type="A"), descendant(type="B")),
    (descendant(type="A"), child(type="B"), descendant(token="x")),
    (descendant(type="B"), descendant(type="B"), child(type="C")),
    (descendant(), descendant(type="A")),
]


@pytest.mark.parametrize("chunk", [1, 3, 1 << 16])
def test_select_matches_brute_force(spark, chunk):
    rng = random.Random(11)
    rows = [r for b in range(6) for r in random_tree(rng, f"b{b}", rng.randrange(1, 40))]
    nodes = spark.createDataFrame(rows, S.NODES)
    for path in PATHS:
        got = {(r.blob_id, r.pre) for r in select_nodes(nodes, path, chunk=chunk).collect()}
        assert got == brute(rows, path)


def test_child_is_subset_of_descendant(spark):
    rng = random.Random(5)
    rows = [r for b in range(4) for r in random_tree(rng, f"b{b}", 30)]
    nodes = spark.createDataFrame(rows, S.NODES)
    kids = select_nodes(nodes, (descendant(type="A"), child(type="B")))
    desc = select_nodes(nodes, (descendant(type="A"), descendant(type="B")))
    assert kids.join(desc, ["blob_id", "pre"], "left_anti").count() == 0
    both = union_nodes(kids, desc)
    assert both.count() == both.select("blob_id", "pre").distinct().count()


def to_xml(rows):
    """Serialise one blob's nodes as nested elements (the test's independent view)."""
    by_parent = {}
    for r in rows:
        by_parent.setdefault(r[3], []).append(r)

    def emit(r):
        inner = "".join(emit(c) for c in sorted(by_parent.get(r[1], []), key=lambda x: x[1]))
        return f"<{r[4]}>{inner}</{r[4]}>"
    return "".join(emit(r) for r in by_parent[None])


def test_counts_equal_spark_xpath(spark):
    rng = random.Random(3)
    rows = random_tree(rng, "b0", 35)
    nodes = spark.createDataFrame(rows, S.NODES)
    xml = spark.createDataFrame([("<root>" + to_xml(rows) + "</root>",)], "x string")
    for path, xp in [((descendant(type="A"), child(type="B")), "//A/B"),
                     ((descendant(type="A"), descendant(type="C")), "//A//C"),
                     ((descendant(type="B"),), "//B")]:
        want = xml.select(F.size(F.xpath("x", F.lit(xp)))).first()[0]
        assert select_nodes(nodes, path).count() == want


def test_chunked_running_max_and_sum(spark):
    rng = random.Random(9)
    data = [("g", i, rng.choice([None, rng.randrange(100)])) for i in range(50)]
    df = spark.createDataFrame(data, "g string, pos int, v int")
    for chunk in (1, 4, 1000):
        mx = {r.pos: r.out for r in exclusive_running(df, "g", "pos", ["pos"], "v", "out", "max",
                                                      chunk).collect()}
        sm = {r.pos: r.out for r in exclusive_running(df, "g", "pos", ["pos"], "v", "out", "sum",
                                                      chunk).collect()}
        for i in range(50):
            before = [v for _, p, v in data if p < i and v is not None]
            assert mx[i] == (max(before) if before else None)
            assert sm[i] == sum(before)
