"""A small random history, made up for the tests, as lists of rows.

Repositories have linear and merged histories, forks, missing and binary
contents, deleted and restored files, repeated rows and no or empty URLs.
"""

import datetime as dt
import random

from codetrail import schema as S
from codetrail.sources.history import History

WORDS = ["if (x == null)", "if (null != y)", "", "   ", "}", "}", "return a;", "import os", "import a.b;", "import os, re as r", "x = 1", "call(a, b)", "\t}"]


def random_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    blobs, contents = {}, []

    def content(lines):
        text = "\n".join(lines) + rng.choice(["", "\n"])
        data = text.encode()
        if rng.random() < 0.03:
            data += b"\0"
        name = f"b{len(blobs)}" if data not in blobs else blobs[data]
        if data not in blobs:
            blobs[data] = name
            if rng.random() > 0.05:  # some contents are missing, some unreadable
                contents.append((name, None if rng.random() < 0.03 else data, len(data)))
        return name

    repositories, refs, commits, trees = [], [], [], []
    for r in range(8):
        repo = f"host/r{r}"
        repositories.append((repo, rng.choice([["u"], ["u"], ["u", "u"], [], None]) if r > 3 else ["u"], r == 5))
        files, history = {}, []
        if r == 5:  # a fork of the first repository
            history = [list(c) for c in first_history[:5]]
            files = dict(history[-1][2])
        for n in range(len(history), len(history) + rng.randint(2, 12)):
            for path in rng.sample(["a.java", "b.py", "c/d.java", "e", "f.py"], rng.randint(0, 3)):
                if path in files and rng.random() < 0.3:
                    del files[path]
                else:
                    lines = list(files[path][1]) if path in files else []
                    for _ in range(rng.randint(1, 4)):
                        if lines and rng.random() < 0.4:
                            lines.pop(rng.randrange(len(lines)))
                        else:
                            lines.insert(rng.randint(0, len(lines)), rng.choice(WORDS))
                    files[path] = (content(lines), tuple(lines))
            history.append([f"h{r}-{n}", rng.choice(["fix it", "prefix", "add", None, "FIX"]), dict(files)])
        if r == 0:
            first_history = history
        cut = rng.randint(1, len(history))
        apart = [[f"d{r}-{n}", "on dev", {p: (content([f"dev {n}"]), ()) for p in ("a.java", "b.py", f"new{n}")}] for n in range(rng.randint(0, 2))]
        branches = {"refs/heads/master": history, "refs/heads/dev": history[:cut] + apart, "refs/tags/v1.0": history[:cut], "refs/tags/v1.10": history[:cut + 1],
                    "refs/tags/v1.9": history[:max(1, cut - 1)], "refs/tags/vx": history[:1]}
        for name, listed in branches.items():
            refs.append((repo, name, listed[-1][0]))
            for i, (sha, message, _) in enumerate(reversed(listed)):
                at = listed[:len(listed) - i]
                when = dt.datetime(2015, 1, 28) + dt.timedelta(days=9 * len(at))
                who = f" {'AB'[len(at) % 2]}@x.org" if len(at) % 3 else "c@x.org"
                commits.append((repo, name, sha, i, message, "n", who, when, "n", who, when, [at[-2][0]] if len(at) > 1 else []))
        for sha, _, tree in history + apart:
            trees += [(repo, sha, path, blob, {"java": "Java", "py": "Python"}.get(path.split(".")[-1])) for path, (blob, _) in tree.items()]
    again = lambda rows: rows + rng.sample(rows, len(rows) // 10)
    return {"repositories": again(repositories), "refs": again(refs), "commits": again(commits), "tree_entries": again(trees), "blobs": contents, "nodes": random_nodes(rng)}


def random_nodes(rng) -> list[tuple]:
    nodes = []
    for b in range(60):
        rows = []

        def grow(parent, depth):
            pre = len(rows)
            kind = rng.choice(["MethodDeclaration", "FunctionDef", "Name", "Name", "Block"]) if pre else "Module"
            rows.append([f"b{b}", pre, pre, parent, kind, rng.choice(["get", "Set", "x", "", None, f"w{b % 5}"]), ["Identifier"] if kind == "Name" else [], []])
            for _ in range(rng.randint(0, 3) if depth < 4 else 0):
                grow(pre, depth + 1)
            rows[pre][2] = len(rows) - 1

        grow(None, 0)
        nodes += [tuple(r) for r in rows]
    return nodes


def history_of(spark, rows) -> History:
    return History(**{name: spark.createDataFrame(rows[name], S.TABLES[name]) for name in S.TABLES})
