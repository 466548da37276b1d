from snapflat.functions.keys import short_key

KEY_CASES = [
    ("https://example.org/I1", "I1"),
    (None, None),
    ("", ""),
    ("I1", "I1"),
    ("https://example.com/I1", "https://example.com/I1"),
    ("https://doi.org/10.1/x", "10.1/x"),
    ("x.org/y.org/z", "z"),
    ("a.org/", ""),
    ("xaorg/b", "xaorg/b"),
    ("A.ORG/b", "A.ORG/b"),
    ("https://example.org/I1/", "I1/"),
]


def test_short_key_rule(spark):
    df = spark.createDataFrame([(a,) for a, _ in KEY_CASES], "u string")
    got = [r[0] for r in df.select(short_key("u")).collect()]
    assert got == [b for _, b in KEY_CASES]
