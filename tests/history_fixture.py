"""A hand-made history small enough to check results by hand.

All hosts, names, e-mails, hashes and contents are made up for the tests.
"""

from datetime import datetime, timezone

from codetrail import schema as S
from codetrail.sources.history import History


def ts(y, m=1, d=1, hh=0):
    return datetime(y, m, d, hh, tzinfo=timezone.utc)


MIT = b"MIT License\nPermission is hereby granted"
APACHE = b"Apache License\nVersion 2.0, January 2004"
GPL3_WITH_V1 = b"GNU GENERAL PUBLIC LICENSE\nVersion 3\n... Version 1 of the program"
LOWER_MIT = b"mit license"
LATIN = bytes([0x4d, 0x49, 0x54, 0x20]) + b"License \xff\xfe"

REPOSITORIES = [
    ("r1", ["https://git.example/r1"], False),
    ("r2", ["https://git.example/r2"], True),
    ("r3", [], False),
    ("r4", None, False),
    ("r1", ["https://git.example/r1"], False),   # listed twice, identical
]

REFS = [
    ("r1", "HEAD", "c3"),
    ("r1", "refs/heads/master", "c3"),
    ("r1", "refs/heads/dev", "c2"),
    ("r2", "refs/heads/master", "c2"),
    ("r3", "refs/heads/master", "d1"),
]


def _commit(repo, ref, h, index, msg, date, author="Ann", email="ann@x.example", parents=()):
    return (repo, ref, h, index, msg, author, email, date, author, email, date, list(parents))


COMMITS = [
    _commit("r1", "refs/heads/master", "c3", 0, "fix a", ts(2016, 12, 31, 12), parents=["c2"]),
    _commit("r1", "refs/heads/master", "c2", 1, "prefix", ts(2016, 12, 31, 12), "Bob", "BOB@x.example ",
            ["c1"]),
    _commit("r1", "refs/heads/master", "c1", 2, "fIx", ts(2015, 3, 1)),
    _commit("r1", "HEAD", "c3", 0, "fix a", ts(2016, 12, 31, 12), parents=["c2"]),
    _commit("r1", "HEAD", "c2", 1, "prefix", ts(2016, 12, 31, 12), "Bob", "BOB@x.example ", ["c1"]),
    _commit("r1", "HEAD", "c1", 2, "fIx", ts(2015, 3, 1)),
    _commit("r1", "refs/heads/dev", "c2", 0, "prefix", ts(2016, 12, 31, 12), "Bob", "BOB@x.example ",
            ["c1"]),
    _commit("r1", "refs/heads/dev", "c1", 1, "fIx", ts(2015, 3, 1)),
    _commit("r2", "refs/heads/master", "c2", 0, "prefix", ts(2016, 12, 31, 12), "Bob", "bob@x.example",
            ["c1"]),
    _commit("r2", "refs/heads/master", "c1", 1, None, ts(2015, 3, 1)),
    _commit("r3", "refs/heads/master", "d1", 0, "FIX", ts(2017, 5, 5)),
    _commit("r3", "refs/heads/master", "d1", 0, "FIX", ts(2017, 5, 5)),   # repeated row
]

TREE_ENTRIES = [
    ("r1", "c3", "src/A.java", "bJ1", "Java"),
    ("r1", "c3", "src/B.java", "bJ1", "Java"),          # one blob at two paths
    ("r1", "c3", "app.py", "bP1", "Python"),
    ("r1", "c3", "build.gradle", "bG", "Gradle"),
    ("r1", "c3", "pom.xml", "bM", "Maven POM"),
    ("r1", "c3", "LICENSE", "bMIT", None),
    ("r1", "c3", "docs/license.txt", "bAPA", None),
    ("r1", "c3", "build.sbt", "bS1", "Scala"),
    ("r1", "c3", "notes.txt", "bNONE", None),
    ("r1", "c2", "src/A.java", "bJ0", "Java"),
    ("r1", "c2", "old.sh", "bSh", "Shell"),
    ("r1", "c1", "src/A.java", "bJ0", "Java"),
    ("r2", "c2", "src/A.java", "bJ1", "Java"),
    ("r2", "c2", "build.sbt", "bS2", None),
    ("r2", "c2", "LICENSE", "bGPL", None),
    ("r2", "c2", "nopy.py", "bP0", "Python"),             # no syntax tree
    ("r3", "d1", "build.xml", "bA", "Ant Build System"),
    ("r3", "d1", "db.txt", "bDB", None),
]

BLOBS = [
    ("bJ1", b"class A {}", 10), ("bJ0", b"class A", 7), ("bP1", b"def f(): pass", 13),
    ("bG", b"apply plugin", 12), ("bM", b"<project/>", 10), ("bMIT", MIT, len(MIT)),
    ("bAPA", APACHE, len(APACHE)), ("bS1", b"name := x", 9), ("bNONE", None, 0),
    ("bSh", b"echo mysql", 10), ("bS2", b"", 0), ("bGPL", GPL3_WITH_V1, len(GPL3_WITH_V1)),
    ("bP0", b"x = (", 5), ("bA", b"<project/> Mongo, mongo, MONGO", 30),
    ("bDB", b"uses mongo and PostgreSQL and sqlite", 36),
]


def _node(blob, pre, last, parent, type_, token=None, roles=(), props=()):
    return (blob, pre, last, parent, type_, token, list(roles), [{"key": k, "value": v} for k, v in props])


# Java tree of bJ1:
# 0 CompilationUnit [0..11]
#   1 TypeDeclaration "A" [1..11]
#     2 FieldDeclaration [2..3]
#       3 PrimitiveType "int"
#     4 FieldDeclaration [4..6]
#       5 SimpleType [5..6]
#         6 SimpleName "String"
#     7 MethodDeclaration [7..10]
#       8 Modifier "public"
#       9 Modifier "private"
#       10 SingleVariableDeclaration varargs=true
#     11 LineComment "// c"
NODES_JAVA = [
    _node("bJ1", 0, 11, None, "CompilationUnit"),
    _node("bJ1", 1, 11, 0, "TypeDeclaration", "A"),
    _node("bJ1", 2, 3, 1, "FieldDeclaration"),
    _node("bJ1", 3, 3, 2, "PrimitiveType", "int"),
    _node("bJ1", 4, 6, 1, "FieldDeclaration"),
    _node("bJ1", 5, 6, 4, "SimpleType"),
    _node("bJ1", 6, 6, 5, "SimpleName", "String"),
    _node("bJ1", 7, 10, 1, "MethodDeclaration"),
    _node("bJ1", 8, 8, 7, "Modifier", "public"),
    _node("bJ1", 9, 9, 7, "Modifier", "private"),
    _node("bJ1", 10, 10, 7, "SingleVariableDeclaration", "args", props=[("varargs", "true")]),
    _node("bJ1", 11, 11, 1, "LineComment", "// c", roles=["Comment"]),
]

# Python tree of bP1:
# 0 Module [0..12]
#   1 ClassDef [1..5]
#     2 ClassDef.body [2..5]
#       3 FunctionDef "m" (Function, Declaration, Identifier) [3..5]
#         4 FunctionDef "inner" [4..5]   nested definition
#           5 arg "x" (Argument, Identifier)
#   6 Call (Function, Call) [6..8]
#     7 Name "a" (Argument)
#     8 Name "" (Argument)   empty token
#   9 Lambda (Function, Declaration) token null
#   10 FunctionDef "g" [10..12]
#     11 arguments.defaults [11..12]
#       12 Num "1" (Literal)
NODES_PYTHON = [
    _node("bP1", 0, 12, None, "Module"),
    _node("bP1", 1, 5, 0, "ClassDef"),
    _node("bP1", 2, 5, 1, "ClassDef.body"),
    _node("bP1", 3, 5, 2, "FunctionDef", "m", ["Function", "Declaration", "Identifier"]),
    _node("bP1", 4, 5, 3, "FunctionDef", "inner"),
    _node("bP1", 5, 5, 4, "arg", "x", ["Argument", "Identifier"]),
    _node("bP1", 6, 8, 0, "Call", None, ["Function", "Call"]),
    _node("bP1", 7, 7, 6, "Name", "a", ["Argument"]),
    _node("bP1", 8, 8, 6, "Name", "", ["Argument"]),
    _node("bP1", 9, 9, 0, "Lambda", None, ["Function", "Declaration"]),
    _node("bP1", 10, 12, 0, "FunctionDef", "g"),
    _node("bP1", 11, 12, 10, "arguments.defaults"),
    _node("bP1", 12, 12, 11, "Num", "1", ["Literal"]),
]


def fixture_history(spark) -> History:
    return History(
        repositories=spark.createDataFrame(REPOSITORIES, S.REPOSITORIES),
        refs=spark.createDataFrame(REFS, S.REFS),
        commits=spark.createDataFrame(COMMITS, S.COMMITS),
        tree_entries=spark.createDataFrame(TREE_ENTRIES, S.TREE_ENTRIES),
        blobs=spark.createDataFrame(BLOBS, S.BLOBS),
        nodes=spark.createDataFrame(NODES_JAVA + NODES_PYTHON, S.NODES),
    )


def write_history(h: History, folder: str) -> str:
    for name in ("repositories", "refs", "commits", "tree_entries", "blobs", "nodes"):
        h.table(name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
