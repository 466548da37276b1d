"""Walks, merge chains and components compared with plain Python (dict walks and union-find)."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from snapflat.plans import hierarchy as hi

# Current versions are unambiguous only without ties on the version order, which the odd copy has.
FOLDERS = ["sf0.001", "sf0.01"]


def _sk(u):
    return None if u is None else u.split(".org/")[-1]


def _current(df, key):
    df = df[df.id.notna()].copy()
    df[key] = df.id.map(_sk)
    df = df.sort_values(["updated_date", "ingested_at", "id"], ascending=False, kind="stable")
    return df.drop_duplicates(key, keep="first")


def _walk(starts, parent):
    out = {}
    for s in starts:
        path, cur, loop = [], s, False
        while cur in parent:
            n = parent[cur]
            if n == s or n in path:
                loop = True
                break
            path.append(n)
            cur = n
        out[s] = (path, None if loop else cur, None if loop else len(path), loop)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_hierarchy_roots(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    inst = pd.read_parquet(f"{base}/institution_docs.parquet")
    cur = _current(inst, "institution_key")
    parent = {}
    for k, arr in zip(cur.institution_key, cur.associated_institutions):
        targets = [_sk(e["id"]) for e in (arr if arr is not None else [])
                   if e is not None and e["relationship"] == "parent" and e["id"] is not None]
        if targets:
            parent[k] = min(targets)
    want = {k: v[1:] for k, v in _walk(list(cur.institution_key), parent).items()}
    got = {r.institution_key: (r.root_key, r.depth, r.in_loop) for r in hi.institution_hierarchy_roots(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_publisher_lineage_and_totals(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    pub = _current(pd.read_parquet(f"{base}/publisher_docs.parquet"), "publisher_key")
    pub["parent_key"] = pub.parent_publisher.map(_sk)
    parent = {k: p for k, p in zip(pub.publisher_key, pub.parent_key) if p is not None}
    walks = _walk(list(pub.publisher_key), parent)
    got = {r.publisher_key: (list(r.ancestors), r.top_key, r.depth, r.in_loop)
           for r in hi.publisher_lineage(spark, base).collect()}
    assert got == {k: (v[0], v[1], v[2], v[3]) for k, v in walks.items()}
    totals = defaultdict(lambda: [0, 0, 0])
    for k, w, c in zip(pub.publisher_key, pub.works_count, pub.cited_by_count):
        if not walks[k][3]:
            t = totals[walks[k][1]]
            t[0] += 1
            t[1] += 0 if pd.isna(w) else int(w)
            t[2] += 0 if pd.isna(c) else int(c)
    got = {r.top_key: [r.publishers, r.works, r.citations] for r in hi.publisher_group_totals(spark, base).collect()}
    assert got == dict(totals)
    levels = dict(zip(pub.publisher_key, pub.hierarchy_level))
    want_bad = {}
    for k, (_, _, depth, loop) in walks.items():
        lvl = None if pd.isna(levels[k]) else int(levels[k])
        if loop or lvl is None or lvl != depth:
            want_bad[k] = (lvl, depth)
    got = {r.publisher_key: (r.stated_level, r.computed_level) for r in hi.hierarchy_level_check(spark, base).collect()}
    assert got == want_bad


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_resolve_merged_ids(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    m = pd.read_parquet(f"{base}/merged_ids.parquet").drop_duplicates()
    m = m.sort_values(["merge_date", "merge_into_id"], ascending=False).drop_duplicates(["entity", "id"])
    parent = {(e, i): (e, t) for e, i, t in zip(m.entity, m.id, m.merge_into_id)}
    want = {k: (v[1][1] if v[1] else None, v[2], v[3]) for k, v in _walk(list(parent), parent).items()}
    got = {(r.entity, r.id): (r.final_id, r.hops, r.in_loop) for r in hi.resolve_merged_ids(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_family_components(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cur = _current(pd.read_parquet(f"{base}/institution_docs.parquet"), "institution_key")
    nodes, edges = set(cur.institution_key), []
    for k, arr in zip(cur.institution_key, cur.associated_institutions):
        for e in arr if arr is not None else []:
            if e is not None and e["id"] is not None:
                nodes.add(_sk(e["id"]))
                edges.append((k, _sk(e["id"])))
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            root[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.node_key: (r.component_key, r.component_size) for r in hi.institution_family_components(spark, base).collect()}
    assert got == want


def _union_find(nodes, edges):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            root[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


@pytest.mark.parametrize("folder", FOLDERS)
def test_publisher_family_components(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cur = _current(pd.read_parquet(f"{base}/publisher_docs.parquet"), "publisher_key")
    keys = set(cur.publisher_key)
    edges = [(k, _sk(p)) for k, p in zip(cur.publisher_key, cur.parent_publisher) if p is not None]
    nodes = keys | {b for _, b in edges}
    want = {n: (c, size, n in keys) for n, (c, size) in _union_find(nodes, edges).items()}
    got = {r.publisher_key: (r.family_key, r.family_size, r.has_document)
           for r in hi.publisher_family_components(spark, base).collect()}
    assert got == want
    assert any(size > 1 for _, size, _ in want.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_remap_merged_publisher_roles(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    final = {r.id: r.final_id for r in hi.resolve_merged_ids(spark, base).collect() if r.entity == "publishers"}
    pubs = {_sk(i) for i in pd.read_parquet(f"{base}/publisher_docs.parquet").id if i is not None}
    want = []
    for doc_id, arr in pd.read_parquet(f"{base}/institution_docs.parquet", columns=["id", "roles"]).itertuples(index=False):
        for e in arr if arr is not None else []:
            if e is not None and e["role"] == "publisher" and e["id"] is not None:
                rid = _sk(e["id"])
                merged = rid in final
                resolved = (final[rid] or rid) if merged else rid
                want.append((_sk(doc_id), rid, resolved, merged, resolved in pubs))
    got = [tuple(r) for r in hi.remap_merged_publisher_roles(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_upsert_partition_equals_current(spark, data_root):
    from snapflat.plans import entity_tables, versions

    base = f"{data_root}/sf0.01"
    merged = versions.upsert_institution_partition(spark, base)
    current = entity_tables.current_institutions(spark, base)
    assert merged.exceptAll(current).count() == 0 and current.exceptAll(merged).count() == 0


@pytest.mark.parametrize("folder", FOLDERS[:1])
def test_network_rank_solves_the_weight_equations(spark, data_root, folder):
    docs = _current(pd.read_parquet(f"{data_root}/{folder}/institution_docs.parquet"), "key")
    named = {k: {_sk(e["id"]) for e in (() if a is None else a) if e is not None and e["id"] is not None}
             for k, a in zip(docs.key, docs.associated_institutions, strict=True)}
    nodes = sorted(set(named) | set().union(*named.values()))
    place = {k: i for i, k in enumerate(nodes)}
    links = np.zeros((len(nodes), len(nodes)))
    for k, others in named.items():
        for other in others - {k}:
            links[place[other], place[k]] = 1
    out = links.sum(axis=0)
    spread = np.where(out > 0, links / np.maximum(out, 1), 1 / len(nodes))
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * spread, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.node_key: r for r in hi.institution_network_rank(spark, f"{data_root}/{folder}").collect()}
    assert sorted(got) == nodes
    np.testing.assert_allclose([got[k].weight for k in nodes], want, rtol=1e-3)
    assert [(got[k].links_in, got[k].links_out) for k in nodes] == list(zip(links.sum(axis=1), out, strict=True))
