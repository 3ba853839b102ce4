"""The questions about changes, lines and structure answered by plain Python."""

import math
import re
from collections import Counter, defaultdict

MAIN = "refs/heads/master"


class Plain:
    def __init__(self, rows):
        self.urls = {r[0] for r in rows["repositories"] if r[1]}
        self.forks = {r[0] for r in rows["repositories"] if r[2]}
        self.refs = {(r[0], r[1]): r[2] for r in rows["refs"]}
        self.listed = defaultdict(dict)  # (repository, reference) -> hash -> row
        for c in rows["commits"]:
            self.listed[c[0], c[1]][c[2]] = c
        self.trees = defaultdict(dict)
        for repo, sha, path, blob, lang in rows["tree_entries"]:
            self.trees[repo, sha][path] = (blob, lang)
        self.blobs = {b: c for b, c, _ in rows["blobs"]}
        self.nodes = defaultdict(list)
        for n in sorted(set((n[0], n[1], n[2], n[3], n[4], n[5], tuple(n[6])) for n in rows["nodes"]), key=lambda n: (n[0], n[1])):
            self.nodes[n[0]].append(n)
        self.main = {repo: sorted(c.values(), key=lambda c: (c[3], c[2])) for (repo, name), c in self.listed.items() if name == MAIN and repo in self.urls}

    def lines(self, blob):
        data = self.blobs.get(blob)
        if data is None or b"\0" in data:
            return []
        lines = bytes(data).decode("latin-1").split("\n")
        return lines[:-1] if lines[-1] == "" else lines

    def changes(self, repo, new, old):
        a, b = self.trees.get((repo, old), {}), self.trees.get((repo, new), {})
        return {p: (a.get(p, (None,))[0], b.get(p, (None,))[0]) for p in {*a, *b} if a.get(p, (None,))[0] != b.get(p, (None,))[0]}

    def parent(self, c):
        return c[11][0] if c[11] else None


def line_churn_per_month(h):
    out = defaultdict(lambda: [0, 0, 0])
    for repo, commits in h.main.items():
        for c in commits:
            row = out[repo, c[10].date().replace(day=1)]
            row[0] += 1
            for old, new in h.changes(repo, c[2], h.parent(c)).values():
                a, b = Counter(h.lines(old)), Counter(h.lines(new))
                row[1] += sum((b - a).values())
                row[2] += sum((a - b).values())
    return {(*k, *v) for k, v in out.items()}


def line_ownership_per_project(h):
    out = set()
    for repo, commits in h.main.items():
        owned = Counter()
        for path, (blob, _) in h.trees.get((repo, commits[0][2]), {}).items():
            seen = [set(h.lines(h.trees[repo, c[2]][path][0])) if path in h.trees.get((repo, c[2]), {}) else set() for c in commits]
            for line in h.lines(blob):
                if line.strip(" \t\n\x0b\f\r"):
                    last = next((i for i, s in enumerate(seen) if line not in s), len(commits)) - 1
                    owned[commits[last][6].strip().lower()] += 1
        out |= {(repo, who, n, round(n / sum(owned.values()), 9)) for who, n in owned.items()}
    return out


def fixes_adding_null_checks(h):
    name = re.compile(r"[A-Za-z0-9_$]+|[=!]=|.", re.S)

    def checks(blob):
        data = h.blobs.get(blob)
        parts = [t for t in name.findall(bytes(data).decode("latin-1") if data else "") if t not in " \t\r\n"]
        return sum(p in ("==", "!=") and "null" in parts[max(0, i - 1):i + 2] for i, p in enumerate(parts))

    out = set()
    for repo, commits in h.main.items():
        fixes = [c for c in commits if re.search("fix|Fix|FIX", c[4] or "")]
        adding = [c for c in fixes if any(new and h.trees[repo, c[2]][p][1] == "Java" and checks(new) > checks(old)
                                          for p, (old, new) in h.changes(repo, c[2], h.parent(c)).items())]
        if fixes:
            out.add((repo, len(fixes), len(adding)))
    return out


def co_changed_files(h):
    out = set()
    for repo, commits in h.main.items():
        single, pairs = Counter(), Counter()
        for c in commits:
            if (repo, h.parent(c)) in h.trees:
                paths = sorted(h.changes(repo, c[2], h.parent(c)))
                single.update(paths)
                pairs.update((a, b) for i, a in enumerate(paths) for b in paths[i + 1:])
        out |= {(repo, a, b, n, single[a], single[b]) for (a, b), n in pairs.items()}
    return out


def branch_conflicts(h):
    out = set()
    for (repo, name), tip in h.refs.items():
        if name.startswith("refs/heads/") and name != MAIN and (repo, MAIN) in h.refs:
            on_main, own = h.listed[repo, MAIN], h.listed[repo, name]
            both = sorted((own[s][3], on_main[s][3], s) for s in own if s in on_main)
            if both:
                base = both[0][2]
                blob = lambda sha, path: h.trees.get((repo, sha), {}).get(path, (None,))[0]
                for path in {p for sha in (base, tip, h.refs[repo, MAIN]) for p in h.trees.get((repo, sha), {})}:
                    three = [blob(sha, path) for sha in (base, tip, h.refs[repo, MAIN])]
                    if len(set(three)) == 3:
                        out.add((repo, name, path, base, *three))
    return out


def changes_between_releases(h):
    out, tags = set(), defaultdict(list)
    for repo, name in h.refs:
        if re.fullmatch(r"refs/tags/v\d+(\.\d+)*", name):
            tags[repo].append(([int(n) for n in name[11:].split(".")], name))
    for repo, found in tags.items():
        before = None
        for _, name in sorted(found):
            new = [c for sha, c in h.listed[repo, name].items() if before is None or sha not in h.listed[repo, before]]
            sides = list(h.changes(repo, h.refs[repo, name], before and h.refs[repo, before]).values())
            out.add((repo, name, before, len(new), len({c[6].strip().lower() for c in new}), sum(bool(re.search("fix|Fix|FIX", c[4] or "")) for c in new),
                     sum(a is None for a, _ in sides), sum(b is None for _, b in sides), sum(None not in s for s in sides)))
            before = name
    return out


def repository_families(h):
    commits = defaultdict(set)
    for (repo, _), listed in h.listed.items():
        commits[repo] |= set(listed)
    family = {r: r for r in commits}
    for _ in commits:
        for a in commits:
            for b in commits:
                if commits[a] & commits[b]:
                    family[a] = family[b] = min(family[a], family[b])
    out = set()
    for repo in commits:
        members = [r for r in commits if family[r] == family[repo]]
        out.add((repo, family[repo], len(members), repo == min(members, key=lambda r: (r in h.forks, -len(commits[r]), r))))
    return out


def cloned_methods(h):
    groups = defaultdict(list)
    for blob, nodes in h.nodes.items():
        for _, pre, last, _, kind, _, _ in nodes:
            if kind in ("MethodDeclaration", "FunctionDef"):
                tree = [n for n in nodes if pre <= n[1] <= last]
                groups[tuple((n[4], n[3] - pre if n[1] > pre else None) for n in tree)].append((blob, pre))
    return {(*m, len(shape), len(members), *min(members)) for shape, members in groups.items() if len(members) > 1 for m in members}


def similar_repositories(h, k=10):
    words = {}
    for repo, commits in h.main.items():
        found = Counter()
        for blob, _ in h.trees.get((repo, next((c[2] for c in commits if c[3] == 0), None)), {}).values():
            found.update(n[5].lower() for n in h.nodes.get(blob, []) if "Identifier" in n[6] and n[5])
        if found:
            words[repo] = found
    spread = Counter(w for f in words.values() for w in f)
    weights = {r: {w: n * math.log(len(words) / spread[w]) for w, n in f.items()} for r, f in words.items()}
    out = set()
    for a, x in weights.items():
        scores = []
        for b, y in weights.items():
            size = math.sqrt(sum(v * v for v in x.values())) * math.sqrt(sum(v * v for v in y.values()))
            s = round(sum(v * y.get(w, 0) for w, v in x.items()) / size, 6) if size else 0
            scores += [(-s, b)] if a != b and s > 0 else []
        out |= {(a, b, -s, i) for i, (s, b) in enumerate(sorted(scores)[:k], 1)}
    return out


def library_imports(h):
    name, files = r"[A-Za-z0-9_$][A-Za-z0-9_$.]*", defaultdict(set)
    for repo, commits in h.main.items():
        for path, (blob, lang) in h.trees.get((repo, next((c[2] for c in commits if c[3] == 0), None)), {}).items():
            data = h.blobs.get(blob)
            for line in (bytes(data).decode("latin-1") if data else "").split("\n"):
                found = []
                if lang == "Java" and (m := re.match(rf"\s*import\s+(static\s+)?({name}(\.\*)?)\s*;", line, re.A)):
                    found = [m[2]]
                elif lang == "Python":
                    line = line.split("#")[0].strip()
                    if m := re.match(rf"from\s+({name})\s+import\b", line, re.A):
                        found = [m[1]]
                    elif m := re.match(r"import\s+(.*)", line, re.A):
                        items = [re.fullmatch(rf"\s*({name})(\s+as\s+\w+)?\s*", i, re.A) for i in m[1].split(",")]
                        found = [i[1] for i in items] if all(items) else []
                for n in found:
                    files[lang, n].add((repo, path))
    return {(*k, len({r for r, _ in v}), len(v)) for k, v in files.items()}


def bug_introducing_commits(h):
    out = Counter()
    for repo, commits in h.main.items():
        on_main = {c[2]: c for c in commits}
        above = lambda c: on_main.get(h.parent(c))
        texts = lambda c, path: {t for t in h.lines(h.trees[repo, c[2]].get(path, (None,))[0]) if t.strip(" \t\r")}
        for fix in commits:
            if re.search("fix|Fix|FIX", fix[4] or "") and above(fix):
                for path in h.trees[repo, above(fix)[2]]:
                    for text in texts(above(fix), path) - texts(fix, path):
                        origin = above(fix)
                        while above(origin) and text in texts(above(origin), path):
                            origin = above(origin)
                        out[repo, fix[2], origin[2]] += 1
    return {(*k, n) for k, n in out.items()}


def copies_missing_fixes(h):
    newest, fixes = {}, defaultdict(list)
    for repo, commits in h.main.items():
        for c in commits:
            for path, (blob, _) in h.trees[repo, c[2]].items():
                newest.setdefault((repo, path, blob), c[3])
            if re.search("fix|Fix|FIX", c[4] or ""):
                for path in h.changes(repo, c[2], h.parent(c)):
                    fixes[repo, path].append(c[3])
    out = set()
    for repo, commits in h.main.items():
        for path, (blob, _) in h.trees[repo, commits[0][2]].items():
            missed = [(-sum(i < at for i in fixes[r, p]), r, p) for (r, p, b), at in newest.items() if b == blob and r != repo]
            if missed and min(missed)[0] < 0:
                n, r, p = min(missed)
                out.add((repo, path, blob, r, p, -n))
    return out
