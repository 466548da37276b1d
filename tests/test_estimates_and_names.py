"""Approximate answers against exact brute force, name normalisation and the type classifier."""

import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from snapflat.plans import classify, country_stats as cs, links

FOLDERS = ["odd", "sf0.01"]
# The odd copy holds rows tied on the version order that differ elsewhere; either may be current,
# so checks built on current versions use folders without such ties.
UNTIED = ["sf0.001", "sf0.01"]


def _sk(u):
    return None if u is None else u.split(".org/")[-1]


def _current(df, key):
    df = df[df.id.notna()].copy()
    df[key] = df.id.map(_sk)
    df = df.sort_values(["updated_date", "ingested_at", "id"], ascending=False, kind="stable")
    return df.drop_duplicates(key, keep="first")


def _code(v):
    return None if v is None or pd.isna(v) else v.strip().upper()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimate_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    d = pd.read_parquet(f"{base}/institution_docs.parquet")
    exact = defaultdict(set)
    for i, c in zip(d.id, d.country_code):
        exact[_code(c)]
        if i is not None:
            exact[_code(c)].add(_sk(i))
    got = {r.country_code: r.estimated_institutions for r in cs.approx_distinct_institutions_per_country(spark, base).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= 0.05 * len(keys), k


@pytest.mark.parametrize("folder", UNTIED)
def test_quantiles_within_rank_bound(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cur = _current(pd.read_parquet(f"{base}/institution_docs.parquet"), "institution_key")
    cur = cur[cur.cited_by_count.notna()]
    groups = defaultdict(list)
    for t, c in zip(cur.type, cur.cited_by_count):
        groups[None if t is None else t.strip().lower()].append(int(c))
    for r in cs.approx_citation_quantiles(spark, base).collect():
        vals = sorted(groups[r.type])
        n = len(vals)
        assert r.institutions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            nearest = vals[max(0, -(-int(q * n * 1000000) // 1000000) - 1)]
            assert any(abs(rk / n - q) <= 0.01 for rk in ranks) or got == nearest, (r.type, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_role_publishers_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    d = pd.read_parquet(f"{base}/institution_docs.parquet", columns=["roles"])
    counts, n = Counter(), 0
    for arr in d.roles:
        for e in arr if arr is not None else []:
            if e is not None and e["role"] == "publisher":
                n += 1
                if e["id"] is not None:
                    counts[_sk(e["id"])] += 1
    got = {r.role_id: r.estimated_roles for r in links.approx_top_role_publishers(spark, base).collect()}
    for k, c in counts.items():
        if c > 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


@pytest.mark.parametrize("folder", UNTIED)
def test_duplicate_names(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cur = _current(pd.read_parquet(f"{base}/institution_docs.parquet"), "institution_key")
    groups = defaultdict(list)
    for k, name, c in zip(cur.institution_key, cur.display_name, cur.country_code):
        if name is not None:
            groups[(_code(c), _norm(name))].append(k)
    want = {g: (len(ks), sorted(ks)) for g, ks in groups.items() if len(ks) >= 2}
    got = {(r.country_code, r.normalized_name): (r.institutions, list(r.keys))
           for r in cs.duplicate_institution_names(spark, base).collect()}
    assert got == want


def test_type_classifier_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = classify.labelled_sets(spark, base)
    model, to_label = classify.train(rows)
    scored = classify.predict(model, to_label, rows.where("set = 'heldout'"))
    acc = classify.held_out_accuracy(scored).collect()[0]
    assert acc.rows > 0 and acc.accuracy >= 0.85
    out = classify.institution_type_classifier(spark, base)
    sets = {r.set for r in out.select("set").distinct().collect()}
    assert sets <= {"heldout", "unlabelled"}
    assert out.where("predicted_type NOT IN ('education','healthcare','company','government','nonprofit',"
                     "'facility','archive','other')").count() == 0
