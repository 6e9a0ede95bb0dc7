"""Collocations, source profiles and fingerprints against brute-force versions, on small rows built here."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tidewater.llm import fingerprints, phrases, source_profiles

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, row string, n long, phrase string, shard int"


def made_up_texts():
    """Invented texts of few different words, so that phrases repeat, with copies and odd cases."""
    rnd = random.Random(5)
    words = [*"abcdefgh", "New", "york", "city", "été", "Ünion", "x1", "\x00", "o'clock"]
    texts = []
    for _ in range(120):
        text = ""
        for _ in range(rnd.randint(0, 60)):
            text += rnd.choice([" ", "  ", "\t", " ", " ", ", ", ".", "\n", "\r\n", "\x0b"]) + (rnd.choice(words) if rnd.random() < 0.8 else "in New York City")
        texts.append(text)
    base = [str(rnd.randrange(10**6)) for _ in range(200)]
    for k in range(60):
        near = list(base)
        near[k * 3] = "changed"
        texts.append(" ".join(near))
    return texts + [texts[0]] * 4 + [None, None, "", "   ", "one", "ONE", "one two", "." * 50, "word " * 3000]


@pytest.fixture(scope="module")
def rows():
    langs, sources = ["en", "en", "fr", None, "und", ""], ["s1", "s2", "s3", None, "", "s1", "s2"]
    found = [(i, t, langs[i % 6], sources[i % 7], "kept", 5, "kept", 6) for i, t in enumerate(made_up_texts())]
    return [*found, (9000, None, "xx", "alone", "kept", 5, None, 6), (9001, "", "xx", "other", "kept", 5, None, 6)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def expected_phrases(rows, least, top, percent):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    within = lambda p, q: len(p) < len(q) and p[0] == q[0] and any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q) - len(p) + 2))
    ranked = collections.defaultdict(list)
    for p, a in candidates.items():
        if any(within(p, q) and 100 * f >= percent * a for q, f in candidates.items()):
            continue
        cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        ranked[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, all_ in ranked.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:top])}


@pytest.mark.parametrize("least, top, percent", [(30, 2000, 80), (2, 10, 50)])
def test_collocations_equal_brute_force(docs, rows, least, top, percent):
    found = [tuple(r) for r in phrases.collocations(docs, least, top, percent).collect()]
    assert len(found) == len(set(found)) > 4
    assert set(found) == expected_phrases(rows, least, top, percent)


def test_long_texts_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD_BYTES", 100)
    text = ("a b c. " * 20 + "d " * 30 + "\n") * 5
    assert b"".join(phrases.short_parts(text.encode(), 64)).decode() == text
    rows = [(1, text * 2000, "en", "", "", 0, "", 0)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 30).collect()
    assert {tuple(r) for r in found} == expected_phrases(rows, 30, 2000, 80)


def expected_divergence(rows, least, top):
    documents, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents.update((lang or "", t) for t in set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for (other, t), n in documents.items() if other == lang and n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        groups[None] = sum(groups.values(), collections.Counter())
        share = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept) + 5 * len(kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}
        for s in groups.keys() - {None}:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in groups if o not in (s, None)]
            terms = [(share[None][t] - share[s][t], t) for t in kept if groups[s][t] and share[s][t] > share[None][t]]
            found |= {(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))}
            found |= {(lang, s, "term", t, -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])}
    return found


@pytest.mark.parametrize("held, cells", [(10**6, 10**6), (7, 10)])
def test_source_divergence_equals_brute_force(docs, rows, monkeypatch, held, cells):
    monkeypatch.setattr(source_profiles, "HELD_TERMS", held)
    monkeypatch.setattr(source_profiles, "TEXT_PART", held)
    monkeypatch.setattr(source_profiles, "PIECE_CELLS", cells)
    found = [tuple(r) for r in source_profiles.source_divergence(docs, 5, 6).collect()]
    assert len(found) == len(set(found)) > 50
    assert set(found) == expected_divergence(rows, 5, 6)


def test_shares_are_exact_beyond_64_bits():
    import numpy as np

    counts, totals = np.array([[10**14 + 7, 3]]), np.array([9 * 10**14 + 1, 7])
    assert source_profiles.shares(counts, totals).tolist() == [[1 + 10**9 * (10**14 + 7) // (9 * 10**14 + 1), 1 + 10**9 * 3 // 7]]


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_components(prints):
    """Smallest linked id of each of ``prints`` (id to fingerprint)."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(least[j] for j, b in prints.items() if (a ^ b).bit_count() <= 2)
            changed |= low < least[i]
            least[i] = low
    return least


@pytest.mark.parametrize("sizes", [(1000, 100_000), (4, 100_000), (16, 8)])
def test_fingerprints_and_components_equal_brute_force(docs, rows, monkeypatch, sizes):
    monkeypatch.setattr(fingerprints, "SEARCHES", 3)
    monkeypatch.setattr(fingerprints, "STEP", 16)
    prints = {i: expected_fingerprint(text) for i, text, *_ in rows}
    least = expected_components(prints)
    found = fingerprints.similar_documents(docs, *sizes).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, f"{p:016x}", least[i]) for i, p in prints.items())
    assert len(set(prints.values())) > len(set(least.values()))


def test_fingerprints_of_long_texts_are_read_in_runs(monkeypatch):
    text = "One two  three\tfour " * 50 + "a" * 100 + " " * 100 + "End"
    monkeypatch.setattr(fingerprints, "TEXT_BYTES", 7)
    for one in (text, " " * 50 + "a" + " " * 50 + "b" + " " * 9, "", " "):
        assert fingerprints.fingerprint(one.encode()) % 2**64 == expected_fingerprint(one)


def test_tables_without_rows_or_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(none).collect() == []
    assert source_profiles.source_divergence(none).collect() == []
    assert fingerprints.similar_documents(none).collect() == []
    rows = [(None, "a b c", "en", "s", "", 0, "", 0), (4, "a b c", "en", "s", "", 0, "", 0), (None, "other words here", "en", "s", "", 0, "", 0)]
    found = fingerprints.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.component_id) == [(0, 4), (4, 4)] and len(found) == 3


def test_a_tally_hands_its_phrases_on_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_PHRASES", 4)
    tally = phrases.Tally(np.full((1 << phrases.BITMAP_BITS) // 8, 255, dtype=np.uint8), None)
    tally.add(["en", "de"], pa.array(["A b\ta  b, c", "a"]))
    batches = list(tally.rows())
    rows = [tuple(r[c] for c in ("lang", "phrase", "n")) for batch in batches for r in batch.to_pylist()]
    assert [batch.num_rows for batch in batches] == [4, 4, 1]
    assert sorted(rows) == [("de", "a", 1), *(("en", p, n) for p, n in [("a", 2), ("a b", 2), ("a b a", 1), ("a b a b", 1), ("b", 2), ("b a", 1), ("b a b", 1), ("c", 1)])]
