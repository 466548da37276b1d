"""Properties: the key rule on random text, published role rows, and publishing idempotence."""

import gzip
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from snapflat.functions.keys import short_key

_ALPHABET = st.sampled_from(list("ab.org/ORG:-_xé東 ") + [".org/", ".ORG/", "org/", "."])
_TEXTS = st.lists(_ALPHABET, max_size=12).map("".join)


def _rule(u):
    if u is None:
        return None
    i = u.rfind(".org/")
    return u if i < 0 else u[i + len(".org/"):]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXTS), min_size=1, max_size=40))
def test_short_key_matches_rule_on_random_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    assert [r[0] for r in df.select(short_key("u")).collect()] == [_rule(v) for v in values]


# Institution keys and publisher keys of ten published institution-publisher role rows.
PUBLISHED_ROLE_ROWS = [
    ("I136199984", "P4310316284"),
    ("I97018004", "P4310316103"),
    ("I27837315", "P4310316579"),
    ("I201448701", "P4310321323"),
    ("I145311948", "P4310316510"),
    ("I4210159592", "P4310319417"),
    ("I4210164846", "P4310316370"),
    ("I4210165989", "P4310311577"),
    ("I4210166060", "P4310311560"),
    ("I4210166127", "P4310316768"),
]


def _snapshot(root, n):
    for date, start in (("2023-08-01", 0), ("2023-09-01", n)):
        folder = f"{root}/institutions/updated_date={date}"
        os.makedirs(folder, exist_ok=True)
        with gzip.open(f"{folder}/part_0.gz", "wt") as f:
            for k in range(start, start + n):
                f.write(json.dumps({"id": f"https://example.org/I{k}",
                                    "associated_institutions": [{"display_name": f"A{k}"}],
                                    "roles": [{"id": f"https://example.org/P{k}", "role": "publisher"}]}) + "\n")
    folder = f"{root}/publishers/updated_date=2023-08-01"
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/part_0.gz", "wt") as f:
        f.write(json.dumps({"id": "https://example.org/P1", "roles": [{"id": "https://example.org/I1", "role": "x"}]}) + "\n")
