"""Language, repetition and source comparison against brute force and known answers, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from civicflow.llm import jobs, language_id, periodic_runs, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, runs int, term string, p double"


def table(spark, rows):
    """Rows of (doc_id, text, lang, source) with extra columns named like the operators' own."""
    return spark.createDataFrame([(*row, 1, "x", 0.5) for row in rows], SCHEMA)


def brute_runs(words, least=6, repeats=4):
    found = set()
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            part = words[start:start + length]
            if end > start and length >= max(least, repeats * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.add((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    r = random.Random(2)
    for _ in range(3000):
        n = r.randint(0, 70)
        words = r.choices(range(r.randint(1, 3)), k=n)
        if n and r.random() < 0.6:
            a, p = r.randrange(n), r.randint(1, max(1, n // 4))
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)] if a + p <= n else words
        hashed = np.array([hash(str(w)) for w in words], np.int64)
        assert [tuple(run) for run in periodic_runs.find_runs(hashed).tolist()] == brute_runs(words)


def test_collapsed_texts_lose_repetitions_only(spark):
    r = random.Random(5)
    prose = lambda n: " ".join(r.choices(["ab", "cd", "ef", "gé", "h\x1ci", "j"], k=n))
    long = [str(i) for i in range(5000)]
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "x a b  a b\ta b\na b a y", prose(300), prose(300),
             " ".join([*long, *long[-900:] * 4, "end"]), " ".join(["w"] * 250_000), " ".join(f"v{i}" for i in range(250_000))]
    rows = [(i, text, "en", "s") for i, text in enumerate(texts)]
    rows += [rows[5], (None, texts[5], None, None)]
    got = periodic_runs.collapse_runs(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for (doc_id, text, *_), row in zip(sorted(rows, key=str), sorted(got, key=lambda g: str((g.doc_id, texts[5 if g.doc_id is None else g.doc_id])))):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(run) for run in row.runs]
        assert row.doc_id == doc_id and runs == ({9: [(4100, 4500, 900)], 10: [(0, 250_000, 1)], 11: []}[doc_id] if doc_id in (9, 10, 11) else brute_runs(words))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(table(spark, [])).count() == 0
    digests = {row.doc_id: row for row in jobs.repeated_runs(table(spark, rows[:7])).collect()}
    assert (digests[6].start, digests[6].length, digests[6].period, digests[6].exponent_milli) == (1, 9, 2, 4500)
    assert digests[3].n_runs == 0 and digests[3].start is None and digests[0].runs_sha256 == digests[3].runs_sha256


def test_languages_are_told_apart(spark):
    r = random.Random(7)
    syllables = {"aa": "ba do mi ke lu so", "bb": "shra tov grel pun wick osk", "cc": "éa çou ñi ßer öl üt"}
    text = lambda lang, n: " ".join("".join(r.choices(syllables[lang].split(), k=r.randint(1, 3))) for _ in range(n))
    learn = [(i, text(lang, 60), lang, "s") for i, lang in enumerate(list(syllables) * 100)]
    odd = [(900, None, "aa", "s"), (901, "", "aa", None), (902, "something else", None, "s"), learn[0], learn[0]]
    dictionaries = language_id.fit(table(spark, learn + odd), pieces=50)
    assert sorted(dictionaries) == sorted(syllables) and max(map(len, dictionaries.values())) <= 50 * 2 * 101
    asked = [(i, text(lang, n).upper() if i % 2 else text(lang, n), lang, "s") for i, (lang, n) in enumerate(
        (lang, n) for lang in syllables for n in (5, 8, 20, 200, 5000) for _ in range(6))]
    rows = {row.doc_id: row for row in language_id.identify(table(spark, asked), dictionaries).collect()}
    assert all(rows[i].language == lang and 0 <= rows[i].margin <= 1 for i, _, lang, _ in asked)
    assert np.mean([rows[i].accepted for i, *_ in asked]) > 0.9
    blank = [(0, None, "aa", "s"), (1, "", "aa", "s"), (2, "12 ²! 。", "aa", "s"), (2, "12 ²! 。", "aa", "s"), (None, "ba", None, None)]
    got = language_id.identify(table(spark, blank), dictionaries).collect()
    assert [row.language for row in got if row.doc_id is not None] == ["und"] * 4 and len(got) == 5
    assert not any(row.accepted for row in got if row.doc_id is not None)
    mixed = language_id.identify(table(spark, [(0, text("aa", 100) + " " + text("bb", 100), None, None)]), dictionaries, 0.5).first()
    assert mixed.language in ("aa", "bb") and not mixed.accepted
    assert language_id.fit(table(spark, [])) == {}
    assert language_id.identify(table(spark, learn[:1]), {}).first().language == "und"
    assert language_id.identify(table(spark, learn[:1]), {"aa": b""}).first().language == "aa"
    assert language_id.identify(table(spark, []), dictionaries).count() == 0


def brute_audit(rows, least, top):
    terms = {i: re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or "")) for i, row in enumerate(rows)}
    groups, found = defaultdict(Counter), defaultdict(Counter)
    for i, (_, _, lang, source) in enumerate(rows):
        groups[lang or "", source or ""].update(terms[i])
        found[lang or ""].update(set(terms[i]))
    out = set()
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= least]
        mine = {s: c for (l, s), c in groups.items() if l == lang}
        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole, each = shares(sum(mine.values(), Counter())), {s: shares(c) for s, c in mine.items()}
        for s in mine:
            pairs = [(sum(f(each[s][t], each[o][t]) for t in kept), o) for o in mine if o != s]
            single = [(f(each[s][t], whole[t]), t) for t in kept if mine[s][t] and each[s][t] > whole[t]]
            for part, items, last in (("pair", pairs, None), ("term", single, top)):
                ordered = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:last]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


@pytest.mark.parametrize("least,top", [(2, 3), (10, 10), (1000, 10)])
def test_source_differences_equal_brute_force(spark, least, top):
    r = random.Random(least)
    words = ["the", "The", "éa", "Éa", "x1y", "of", "😀", "İz", "\x85a", *("w" + "abcdefghij"[i % 10] * (1 + i // 10) for i in range(40))]
    rows = [(i, " ".join(r.choices(words, r.choices(range(1, len(words) + 1), k=len(words)), k=r.randint(0, 60))),
             r.choice(["en", "en", "de", None, "a\nb"]), r.choice(["s1", "s2", "S3", "é", None, ""])) for i in range(300)]
    rows += [(301, None, "en", "only null"), (302, "1 2 3", "en", "no term"), (303, "the", "fr", "alone"), rows[0], rows[0],
             (304, "the of " * 30_000, "de", "s1")]
    got = source_divergence.audit(table(spark, rows), least, top).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == brute_audit(rows, least, top)


def test_no_documents_have_no_sources(spark):
    assert source_divergence.audit(table(spark, [])).count() == 0
