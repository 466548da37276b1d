"""The Merkle manifest against one built in plain Python, and against itself after changes."""

from hashlib import sha256

from pyspark.sql import functions as F

from snapflat.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, position int"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and per node the runs it and its ancestors stand in, with None in their own place."""
    above: list[list[list[str]]] = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for place in run:
                for i in owners[place]:
                    above[i].append([None if j == place else nodes[j] for j in run])
        owners = [[i for place in run for i in owners[place]] for run in runs]
        nodes = [_hash("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], above


def _expected(rows: list[tuple], found: dict) -> dict:
    """Per leaf (doc_id and hash): subroot, root, proof, folded root."""
    trees = {}
    for doc_id, source, lang, n_chars, text, *_ in rows:
        trees.setdefault(lang, []).append((doc_id, _leaf(doc_id, source, lang, n_chars, text), _leaf(doc_id, source, lang, n_chars, found.get(doc_id, text))))
    languages = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = [_tree([leaf for _, leaf, _ in sorted(trees[x])]) for x in languages]
    root, tops = _tree([subroot for subroot, _ in built])
    out = {}
    for lang, (subroot, above), top in zip(languages, built, tops, strict=True):
        for (doc_id, leaf, node), own in zip(sorted(trees[lang]), above, strict=True):
            for run in own + top:
                node = _hash("".join(node if x is None else x for x in run))
            out[doc_id, leaf] = (subroot, root, _hash("".join(x for run in own + top for x in run if x is not None)), node)
    return out


def _check(spark, rows: list[tuple]) -> list:
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), changed).collect()
    want = _expected(rows, {r[0]: r[4].lower() for r in rows if r[4] and r[0] % 3 == 0})
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["leaf"]): (r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) for r in got} == want
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)
    return got


def test_manifest_equals_a_plain_tree(spark):
    """Made-up documents: three tiers in one language, null and one-row languages, nulls and repeated ids."""
    rows = [(i, "s", "en", i, f"Text {i}", "x", 1) for i in range(2000, 700, -1)]
    rows += [(i, None, None, None, f"TEXT é {i}" if i % 2 else None, "x", 1) for i in range(20)]
    rows += [(30, "s", "é", 3, "One", "x", 1), (31, "s", "z", 3, "", "x", 1), (700, "s", "en", 1, "Aa", "x", 1), (700, "s", "en", 2, "Aa", "x", 1)]
    got = _check(spark, rows)
    by_id = {r["doc_id"]: r for r in got}
    assert not by_id[30]["verified"] and by_id[31]["verified"] and by_id[0]["verified"]
    # 1302 leaves of one language take four levels, four languages one more.
    assert len(by_id[900]["new_nodes"]) == 6 and by_id[901]["new_nodes"] == []
    assert by_id[900]["new_nodes"][-1] == by_id[900]["folded_root"] != by_id[900]["root"]


def test_small_manifests(spark):
    one = _check(spark, [(5, "s", "en", 3, "abc", "x", 1)])[0]
    assert one["leaf"] == one["subroot"] == one["root"]
    _check(spark, [(i, "s", "en", 3, "Abc", "x", 1) for i in range(9)])
    _check(spark, [(i, "s", f"l{i}", 3, "Abc", "x", 1) for i in range(9)])
    assert manifest.prove_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_unchanged_documents_verify(spark):
    docs = spark.createDataFrame([(i, "s", "en", 3, "Abc", "x", 1) for i in range(9)], SCHEMA)
    assert all(r["verified"] and not r["new_nodes"] for r in manifest.prove_documents(docs).collect())
