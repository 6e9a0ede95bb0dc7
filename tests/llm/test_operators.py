"""Corpus operators against brute-force versions and exact round trips, on small rows built here."""

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm import benchmarks, bpe, html_text, language, near_duplicates, personal_data, quality, repeats, sharding, token_files

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, row string"


def made_up_texts():
    """Invented texts: random words, copies, near copies, a shared passage, and odd cases."""
    rnd = random.Random(7)
    words = ["".join(rnd.choice("abcdefghijé") for _ in range(rnd.randint(2, 8))) for _ in range(4000)]
    some = lambda n: [rnd.choice(words) for _ in range(n)]
    passage, base = some(60), some(300)
    texts = [" ".join(some(rnd.randint(20, 200))) for _ in range(40)]
    texts += [" ".join(some(30) + passage + some(rnd.randint(0, 30))) for _ in range(6)]
    for k in range(12):
        near = list(base)
        near[k * 20] = "changed"
        texts.append(" ".join(near))
    texts += [texts[0]] * 5
    texts += [None, "", "  ", "one", "ONE", "a b\n\na b\n  c", "x " * 500, "Σας ΟΔΟΣ <|endoftext|> don't   stop\x1c now 12", " ".join(some(30_000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], "s", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_encoding_equals_the_tokenizer_library(docs, texts):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.row.doc_id: r for r in bpe.token_digests(docs, ["doc_id", "row"]).collect()}
    lists = {r.row.doc_id: r.ids for r in bpe.encode(docs, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert lists[i] == ids
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_tokens(docs, str(tmp_path / "tokens"))
    found = {r.doc_id: r for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (found[i].start, found[i].n_tokens, bytes(found[i].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_byte_planes_restore_ids():
    ids = np.random.default_rng(1).integers(0, 1 << 32, token_files.BLOCK_IDS + 5, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids)) == ids).all()
    assert len(token_files.from_planes(token_files.to_planes(ids[:0]))) == 0


def test_benchmark_words_equal_brute_force(spark, docs, texts):
    parts = [" ".join(texts[3].split()[5:25]).upper(), texts[45], "one", "c", None, "", "not in any text at all"]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(parts)], "item_id long, text string")
    split = lambda t: WORD.findall((t or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for i, part in enumerate(map(split, parts)):
        length = min(10, len(part))
        for k in range(len(part) - length + 1) if length else ():
            windows[tuple(part[k : k + length])].add(str(i))
    one_pass = {r.row.doc_id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in benchmarks.find_items(docs, items, ["doc_id"]).collect()}
    passes = {r.row.doc_id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in benchmarks.find_items(docs, items, ["doc_id"], pass_bytes=500).collect()}
    for i, text in enumerate(texts):
        words, hits, found = split(text), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(words) - length + 1):
                if names := windows.get(tuple(words[k : k + length])):
                    hits.update(range(k, k + length))
                    found |= names
        assert one_pass[i] == passes[i] == (len(words), sorted(hits), sorted(found))


def test_repeated_passages_equal_brute_force(docs, texts):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    owners = collections.defaultdict(set)
    for i, words in split.items():
        for k in range(len(words) - 49):
            owners[tuple(words[k : k + 50])].add(i)
    wanted, found = collections.defaultdict(set), collections.defaultdict(set)
    for i, words in split.items():
        for k in range(len(words) - 49):
            if len(owners[tuple(words[k : k + 50])]) > 1:
                wanted[i].update(range(k, k + 50))
    for r in repeats.repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.start_word, r.stop_word))
    assert found == wanted


def test_passages_are_found_among_many_shorter_quotes(spark):
    """Two documents share 50 words each, of which 300 others quote the last 45 only."""
    rnd = random.Random(11)
    some = lambda n: [str(rnd.randrange(10**6)) for _ in range(n)]
    rows, wanted = [], {}
    for k in range(10):
        passage = some(50)
        for i in range(302):
            rows.append((1000 * k + i, " ".join(some(20) + passage[0 if i in (100, 200) else 5 :] + some(20))))
        wanted |= {1000 * k + 100: (20, 70, 1000 * k + 200), 1000 * k + 200: (20, 70, 1000 * k + 100)}
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start_word, r.stop_word, r.other_doc_id) for r in found} == wanted


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = dict.fromkeys(sets)
    for i in sets:
        group[i] = next((group[j] for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])), i)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == group
    different = {frozenset(s) for s in sets.values() if s}
    links = {i: sum(s != other and len(s & other) >= 0.8 * len(s | other) for other in different) for i, s in sets.items()}
    assert max(links.values()) == 11
    assert {r.doc_id: r.n_links for r in found} == links


@pytest.mark.parametrize("rows_in_a_batch", [10_000, 3])
def test_texts_meet_below_their_deepest_shared_prefix(spark, rows_in_a_batch):
    """Random paths of few branches in one tree, in one range and in batches of any size."""
    rnd = random.Random(11)
    long, wide = near_duplicates.LONG_PREFIX, near_duplicates.LEVEL_BYTES
    levels = {i: [rnd.choice([0, 0, 0, 255]) for _ in range(long)] for i in range(60)}
    paths = {i: bytes([0, *(x for level in path for x in [level] * wide)]) for i, path in levels.items()}
    expected = set()
    for i, path in paths.items():
        for length in range(long, 3, -1):
            first = min((p, j) for j, p in paths.items() if p[: 1 + length * wide] == path[: 1 + length * wide])[1]
            if first != i:
                expected.add((min(i, first), max(i, first)))
                break
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_a_batch)
    try:
        nodes = spark.createDataFrame([(i, [p]) for i, p in paths.items()], "node long, paths array<binary>")
        found = near_duplicates.trie_pairs(nodes, 4).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.a, r.b) for r in found} == expected


@pytest.mark.parametrize("block_sets", [512, 9])
def test_links_are_counted_across_blocks(spark, block_sets):
    rnd = random.Random(5)
    sets = {i: {*rnd.sample(range(60), rnd.randint(50, 60)), *rnd.sample(range(100, 9000), rnd.randint(0, 3))} for i in range(80)}
    rows = [(i, i % 2, np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()]
    found = near_duplicates.link_counts(spark.createDataFrame(rows, "node long, root long, shingles binary"), 0.8, block_sets).collect()
    similar = lambda i, j: i != j and i % 2 == j % 2 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    assert {r.node: r.n_links for r in found} == {i: sum(similar(i, j) for j in sets) for i in sets}


def test_pairs_across_groups_hold_every_similar_pair(spark):
    """Sets around one common core: few pairs are proposed, and none of the similar ones is missing."""
    rnd = random.Random(3)
    core = range(1000, 1040)
    sets = {i: {*rnd.sample(core, rnd.randint(34, 40)), *rnd.sample(range(200), rnd.randint(0, 12))} for i in range(120)}
    rows = [(i, i, np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()]
    rare = near_duplicates.rarest_shingles(spark.createDataFrame(rows, "node long, root long, shingles binary"), 0.8)
    proposed = {(r.a, r.b) for r in near_duplicates.pairs_across(rare, 0.8).collect()}
    pairs = [(i, j) for i in sets for j in range(i + 1, len(sets))]
    similar = {(i, j) for i, j in pairs if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert similar and similar <= proposed
    assert len(proposed) < len(pairs)


@pytest.mark.parametrize("bucket_groups", [10_000, 7])
def test_balanced_shards_keep_every_group(spark, bucket_groups):
    rows = [(str(i), i * i % 997 + 1) for i in range(200)]
    found = sharding.balance(spark.createDataFrame(rows, "node string, size long"), 4, bucket_groups).collect()
    sizes, sums = dict(rows), collections.Counter()
    for r in found:
        sums[r.shard] += sizes[r.node]
    assert len(found) == 200 and set(sums) == {0, 1, 2, 3}
    assert max(sums.values()) - min(sums.values()) <= 20


def test_shard_slots_have_no_gaps(docs, texts):
    found = sharding.shard_documents(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if texts[r.doc_id] == texts[0]}) == 1


def test_quality_statistics_equal_brute_force(docs, texts):
    found = {r.row.doc_id: r for r in quality.assessed(docs, ["doc_id", "row"]).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        twice = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_junk_in_small_groups_is_rejected(spark):
    # Made-up junk for this test.
    rnd = random.Random(2)
    prose = lambda: " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(60))
    junk = lambda: " ".join("#$%&" * 3 + str(rnd.random()) for _ in range(60))
    rows = [(i, prose(), "en", "web") for i in range(60)] + [(100, junk(), "en", "rare"), (101, prose(), "en", "rare"), (102, junk(), "xx", None), (103, prose(), "xx", None)]
    found = quality.assessed(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"]).collect()
    assert {r.row.doc_id for r in found if not r.kept} == {100, 102}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data for this test.
    rows = [
        (1, "Mail ann.b42@mail.example.com, card 4539 1488 0343 6467, born 1984-02-29, +1 (988) 555-2485, IP 10.20.30.40."),
        (2, "ann.b42@mail.example.com paid; 4539148803436468 fails its check; DE89 3704 0044 0532 0130 00"),
        (3, None),
        (4, "Chapter 12, version 3."),
    ]
    found = {r.doc_id: r.text for r in personal_data.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    shape = lambda t: re.sub(r"[0-9]+", "9", re.sub(r"[a-z]", "a", re.sub("[A-Z]", "A", t)))
    assert shape(found[1]) == shape(rows[0][1]) and found[3] is None and found[4] == rows[3][1]
    for secret in ("ann.b42", "4539 1488", "1984-02-29", "555-2485", "10.20.30.40"):
        assert secret not in found[1]
    assert found[1].split()[1].strip(",") == found[2].split()[0]
    assert "4539148803436468" in found[2] and "3704 0044" not in found[2]


def test_secrets_after_names_in_any_case(spark):
    # Made-up secrets for this test.
    rows = [(f'{name} = "abcdefghQRSTUVWX"',) for name in ("token", "TOKEN", "Password", "API_KEY")]
    for r in personal_data.pseudonymised(spark.createDataFrame(rows, "text string"), "key").collect():
        assert "abcdefghQRSTUVWX" not in r.text and r.text.count('"') == 2


def test_cards_beside_other_numbers(spark):
    # Made-up card numbers, dates and phone numbers for this test.
    four, six = "4111 1111 1111 1111", "3782 822463 10005"
    rows = [f"{four} 12/27", f"{four} 123", f"2 {four}", f"2027 {four}", f"12345678 {four}", f"{six} 1234", f"7 {six}", "4111111111111111 12/27", "4111-1111-1111-1111 12/27"]
    rows += [f"{four} {four}", f"{four} {six}", f"{four} 2027-01-31", f"{four} 555-123-4567", "1234 5678 1234 5678 12/27"]
    found = [r.text for r in personal_data.pseudonymised(spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1), "key").collect()]
    assert [re.sub("[0-9]", "9", t) for t in found] == [re.sub("[0-9]", "9", t) for t in rows]
    for text in found[:-1]:
        assert not re.search("1111.?1111|822463|2027-01-31|555-123-4567", text)
    assert found[0][19:] == " 12/27" and found[3][:5] == "2027 " and found[-1] == rows[-1]


def test_language_of_held_out_texts(spark):
    samples = {"en": "the and that with from this have were which there", "de": "der und nicht mit auf eine werden sich über auch", "fr": "les des est dans pour que une avec sur être"}
    rnd = random.Random(3)
    rows = [(lang, " ".join(rnd.choice(words.split()) for _ in range(30))) for lang, words in samples.items() for _ in range(30)]
    model = language.fit(spark.createDataFrame(rows[::2] + [(None, "x"), ("en", None)], "lang string, text string"))
    held_out = spark.createDataFrame([*rows[1::2], (None, None), (None, "12 34")], "lang string, text string")
    for r in language.predict(held_out, model, ["lang"]).collect():
        assert r.lang_pred == (r.row.lang or "und") and 0 <= r.score <= 1
    nothing = language.fit(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in language.predict(held_out, nothing, ["lang"]).collect()} == {"und"}


def test_language_with_many_copies_of_one_text(spark):
    """Many copies do not keep a language's other texts out, and no language is left out for being small."""
    rows = [("en", "the same text again")] * 60_000 + [("en", f"the words of text {i}") for i in range(20)] + [(f"l{i}", f"{chr(0x4E00 + i)} " * 5) for i in range(510)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert set(model.languages) == {lang for lang, _ in rows}


def test_sample_of_a_language_does_not_grow_with_its_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 0.02)
    rows = spark.range(5_000_000).selectExpr("'en' as lang", "concat('text ', id) as text")
    # One text in 250 million is wanted, so none of these is taken.
    assert language.fit(rows).languages == []


def test_result_columns_over_tables(spark, docs, texts, tmp_path):
    """The digests and flags that the jobs over whole tables add to their operators' results."""
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = [("b", " ".join(texts[3].split()[5:25])), ("a", " ".join(texts[3].split()[40:52])), ("c", "found nowhere at all")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = lambda job: {r.doc_id: r for r in job(spark, str(tmp_path)).collect()}
    languages, leaks, rules, tokens = map(rows, (language.document_languages, benchmarks.document_contamination, quality.document_quality, token_files.document_token_files))
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        text = text or ""
        assert languages[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        names = ["a", "b"] if i == 3 else []
        assert (leaks[i].n_items, leaks[i].items_sha256) == (len(names), hashlib.sha256(",".join(names).encode()).hexdigest())
        assert (leaks[i].n_hit, leaks[i].contaminated) == ((32, True) if i == 3 else (0, False))
        assert rules[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        ids = [*reference.encode(text, add_special_tokens=False).ids, 0]
        assert tokens[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_page_layout():
    page = (
        "<title>no</title><p>One<p>two <b>bold</b>  x<br>next<ul><li>a<li>b<ol><li>c<li>d</ol></ul>"
        "<table><tr><th>Name<th>N<tr><td>Ann<td>1<tr><td>Bartholomew<td>22</table><div style='display: none'>no</div><pre>a\n  b</pre>end<script>no</script>"
    )
    assert html_text.visible_text(page).split("\n") == [
        "One", "", "two bold x", "next", "", "- a", "- b", "  1. c", "  2. d", "", "Name         N", "Ann          1", "Bartholomew  22", "", "a", "  b", "", "end",
    ]
    assert html_text.visible_text("") == "" and html_text.visible_text("<li>x</ol></td><b>") == "- x"
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_page_without_head_end_and_body():
    assert html_text.visible_text("<head><title>T</title>\n<meta charset=utf-8><style>x</style><p>Text<p>more") == "Text\n\nmore"
    assert html_text.visible_text("<html><head><title>T</title> Text <b>more</b>") == "Text more"
    assert html_text.visible_text("<head><template><p>no</template><title>T</title></head><body>yes") == "yes"


def test_text_in_form_fields():
    page = "<p>Size <select><option>small<option selected>large</select><p><textarea>two\n  lines</textarea> end"
    assert html_text.visible_text(page).split("\n") == ["Size", "small", "large", "", "two", "  lines end"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert sharding.shard_documents(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
    assert quality.assessed(none, ["doc_id"]).count() == 0
    assert benchmarks.drop_contaminated(docs, items).count() == docs.count()
    assert bpe.encode(none, ["doc_id"]).count() == 0


def test_pipeline_keeps_the_right_documents(spark, tmp_path):
    """Made-up documents: one kept, with a card number, and one for each reason to go."""
    import corpus_pipeline

    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(3, 8))) for _ in range(3000)]
    some = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    leaked, base = some(15), some(200)
    texts = {i: some(120) for i in range(1, 40)}
    texts |= {50: base, 51: base, 52: base + " more", 60: some(60) + " " + leaked + " " + some(60), 61: "too few words", 62: "again and again and again " * 20, 63: None}
    texts[70] = some(50) + " card 4111 1111 1111 1111 " + some(50)
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(1, 40), 50, 70}
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in found.values())
    decoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert "4111" not in decoder.decode(found[70]["ids"])


def test_pseudonyms_link_values_in_any_layout(spark):
    # Made-up personal data for this test.
    layouts = [
        ("4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6467"),
        ("(988) 555-2485", "988-555-2485", "988.555.2485", "+1 988 555 2485"),
        ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000"),
    ]
    for same in layouts:
        rows = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(same)], "doc_id long, text string")
        found = [r.text[4:-4] for r in personal_data.pseudonymised(rows, "key").orderBy("doc_id").collect()]
        plain = {re.sub("[^0-9A-Z]", "", t.removeprefix("+1")) for t in found}
        assert len(plain) == 1 and plain != {re.sub("[^0-9A-Z]", "", same[0])}
        assert [re.sub("[0-9]", "9", t) for t in found] == [re.sub("[0-9]", "9", v) for v in same]


def test_secrets_in_settings_and_json(spark):
    # Made-up secrets for this test.
    rows = ['{"password": "hunter2hunter2"}', '{"api_key":"hunter2hunter2"}', "secret_key=hunter2hunter2", "api-key: hunter2hunter2", 'password = "hunter2!@ hunter2"', "token: 'hunter2!x1'"]
    found = [r.text for r in personal_data.pseudonymised(spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1), "key").collect()]
    assert not any("hunter2" in text for text in found)
    assert [re.sub("[A-Za-z0-9]", "a", t) for t in found] == [re.sub("[A-Za-z0-9]", "a", t) for t in rows]


def test_instructions_shared_by_many_items(spark):
    """2,000 made-up items begin alike, and a text repeats that beginning 4,000 times."""
    prompt = "read the text and answer with one of the four letters below"
    search = benchmarks.searcher([(str(i), f"{prompt} question{i}") for i in range(2000)], 10)
    n_words, hits, items = search(pa.array([f"{prompt}. " * 4000, "nothing of it"]))
    assert n_words.to_pylist() == [48_000, 3] and len(hits[0]) == 48_000 and len(hits[1]) == 0
    assert items.to_pylist() == [sorted(map(str, range(2000))), []]


def test_many_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert html_text.visible_text("<p>x<table><tr><td>" + "<b>" * 100_000 + "<div>y" * 100_000).count("y") == 100_000
    assert time.process_time() - start < 60


def test_closed_parts_and_numbered_lists():
    page = "<dialog>no</dialog><dialog open>a</dialog><details><summary>b</summary>no</details><details open><summary>c</summary>d</details><ol start=5><li>e<li>f</ol>"
    assert html_text.visible_text(page).split() == ["a", "b", "c", "d", "5.", "e", "6.", "f"]
