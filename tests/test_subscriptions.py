"""Deliveries to many patterns against the filter for one pattern, on keys and patterns made up here."""

from __future__ import annotations

import itertools
import random

from civicflow.operators.subscriptions import deliveries


def matches(pattern: list[str], key: list[str]) -> bool:
    if not pattern:
        return not key
    if pattern[0] == "**":
        return matches(pattern[1:], key) or bool(key) and matches(pattern, key[1:])
    return bool(key) and pattern[0] in ("*", key[0]) and matches(pattern[1:], key[1:])


def test_each_pattern_gets_what_it_would_get_alone(spark):
    r = random.Random(3)
    chunks = ["a", "b", "A", "a ", "é", r"\E.+", "$"]
    keys = ["/".join(r.choices(chunks, [9, 5, 1, 1, 2, 2, 1], k=r.randint(1, 6))) for _ in range(300)]
    keys += ["a//b", "/a", "a/", "", "a/*", "**/b", None, "a\n", *["a/b"] * 50]
    samples = [(i, key) for i, key in enumerate(keys)] + [(0, keys[0]), (1, keys[1])]
    patterns = ["/".join(p) for n in range(1, 4) for p in itertools.product(["a", "b", "é", r"\E.+", "*", "**"], repeat=n)]
    patterns += ["**/a/**/b/**", "a/**/b/**/a", "**/**/**/**", "none", "a/**/**/b", "a/*/**/*/b", "a//b", "", None, "a", "a"]
    got = deliveries(spark.createDataFrame(samples, "seq long, key string"), spark.createDataFrame([(p,) for p in patterns], "pattern string"))
    got = {row.pattern: (row.messages, row.last_seq) for row in got.collect()}
    assert got.keys() == set(patterns) - {None}
    valid = [(i, key.split("/")) for i, key in enumerate(keys) if key and not {"", "*", "**"} & set(key.split("/"))]
    for pattern in got:
        hits = [i for i, key in valid if matches(pattern.split("/"), key)]
        assert got[pattern] == (len(hits), max(hits, default=None)), pattern


def test_no_patterns_get_nothing(spark):
    samples = spark.createDataFrame([(1, "a")], "seq long, key string")
    assert deliveries(samples, spark.createDataFrame([], "pattern string")).count() == 0
    none = deliveries(samples.limit(0), spark.createDataFrame([("a",), ("**",)], "pattern string"))
    assert [tuple(row)[1:] for row in none.collect()] == [(0, None)] * 2
