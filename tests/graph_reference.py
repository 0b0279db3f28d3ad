"""Brute-force collaboration-graph results in plain Python, for checking the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq

WS = "".join(c for c in map(chr, range(0x110000)) if c.isspace())


def clean(v):
    if v is None:
        return None
    s = v.strip(WS)
    return None if s == "" or s.lower() == "nan" else s


def rows_people(path):
    t = pq.read_table(path, columns=["director", "writer", "star"]).to_pylist()
    out = []
    for r in t:
        ppl = []
        for c in ("director", "writer", "star"):
            v = clean(r[c])
            if v is not None and v != "not mentioned" and v not in ppl:
                ppl.append(v)
        out.append((ppl, clean(r["director"])))
    return out


def graph(path):
    rows = rows_people(path)
    persons = {p for ppl, _ in rows for p in ppl}
    w = Counter()
    for ppl, _ in rows:
        for a in ppl:
            for b in ppl:
                if a != b:
                    w[(a, b)] += 1
    return rows, persons, w


def components(path):
    _, persons, w = graph(path)
    parent = {p: p for p in persons}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in w:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for p in persons:
        members[find(p)].append(p)
    out = {}
    for ms in members.values():
        smallest = min(ms)
        for m in ms:
            out[m] = (smallest, len(ms))
    return out


def distances(path):
    rows, persons, w = graph(path)
    counts = Counter(d for _, d in rows if d is not None and d != "not mentioned")
    if not counts:
        return {}
    best = max(counts.values())
    source = min(d for d, c in counts.items() if c == best)
    nbrs = defaultdict(set)
    for a, b in w:
        nbrs[a].add(b)
    dist = {source: 0}
    q = deque([source])
    while q:
        x = q.popleft()
        for y in nbrs[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def pagerank(path, d=0.85, rounds=300):
    _, persons, w = graph(path)
    n = len(persons)
    out_w = Counter()
    for (a, _), c in w.items():
        out_w[a] += c
    r = {p: 1.0 / n for p in persons}
    for _ in range(rounds):
        dangling = sum(r[p] for p in persons if out_w[p] == 0)
        new = {p: (1 - d) / n + d * dangling / n for p in persons}
        for (a, b), c in w.items():
            new[b] += d * r[a] * c / out_w[a]
        r = new
    return r
