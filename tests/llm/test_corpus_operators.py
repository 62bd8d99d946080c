"""Each corpus operator against a plain version of itself, on texts made up for these tests."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railspark.llm import near_duplicates as near
from railspark.llm import repeated_text
from railspark.llm.decontamination import common_subsequence, leaked_items
from railspark.llm.fingerprints import edited, fingerprint, fingerprint_documents, likeness
from railspark.llm.hashing import shingle_hashes, text_blocks, word_hashes
from railspark.llm.language import identify_languages
from railspark.llm.packing import pack_documents, plan_windows
from railspark.llm.page_text import main_text
from railspark.llm.personal_data import personal_data
from railspark.llm.repeated_text import remove_repeats
from railspark.llm.secret_scan import ChainField, scan_secrets, without_secrets
from railspark.llm.sharding import assign_shards, fill_table

SCHEMA = "doc_id long, text string, lang string, row string"


def _words(rng, n, first="bdfglmnprst", then="aeiou"):
    return [" ".join("".join(rng.choice(first) + rng.choice(then) for _ in range(rng.randint(1, 4))) for _ in range(1)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random prose with near copies, exact copies, odd and empty texts, and one very long text."""
    rng = random.Random(5)
    out = [None, "", "   ", "one", "Größe 漢字 \U0001f600 end", "x" * 5000, "ab " * 3000]
    for _ in range(12):
        words = _words(rng, rng.randint(60, 300))
        out.append(" ".join(words))
        for edits in (0, 1, 3, 12):
            changed = list(words)
            for at in rng.sample(range(len(words)), edits):
                changed[at] = "changed"
            out.append(" ".join(changed).upper() if edits == 1 else " ".join(changed))
    out.append(" ".join(_words(rng, 30_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The further column has the name of one that the operators use inside.
    return spark.createDataFrame([(n, t, "en", "x") for n, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_hashes_separate_exactly_what_differs(texts):
    import pyarrow as pa

    seen = {}
    for first, end, data, offsets in text_blocks(pa.array(texts), 4000):
        hashes, at = shingle_hashes(*word_hashes(data, offsets))
        for i in range(end - first):
            seen[first + i] = set(hashes[at[i] : at[i + 1]].tolist())
    plain = [_shingles(t) for t in texts]
    assert [len(seen[i]) for i in range(len(texts))] == [len(s) for s in plain]
    for i in range(0, 50, 3):
        assert len(seen[i] & seen[i + 1]) == len(plain[i] & plain[i + 1])


@pytest.mark.parametrize("block", [512, 3])
def test_near_duplicates_equal_all_pairs(docs, texts, block, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", block)
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].kept for i in range(len(texts))] == [i == r for i, r in enumerate(root)]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_one_of_each_group_stays_also_of_repeated_rows(docs):
    left = near.without_near_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert left.count() == near.near_duplicates(docs).where("kept").count()


def test_only_copies_leave_where_ids_are_missing_or_repeated(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(_words(rng, 80)) for _ in range(5))
    rows = [(None, a + " end"), (7, a), (None, b), (None, c), (8, d), (8, e), (8, d), (None, c), (None, ""), (None, None)]
    left = near.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(7, a), (None, b), (None, c), (8, d), (8, e), (None, ""), (None, None)]
    assert Counter(map(tuple, left)) == Counter(want)


def test_pipeline_links_documents_from_80_percent_overlap(spark):
    rng = random.Random(7)
    words = _words(rng, 204)
    rows = []
    for n, edits in enumerate((0, 4, 5)):  # overlaps of 180 / 220 and of 175 / 225 with the first
        changed = list(words)
        for at in range(edits):
            changed[10 + 10 * at + n] = f"changed{n}"
        rows.append((n, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {0, 2}
    assert near.without_near_duplicates(docs).count() == 3
    assert (near.tree_count(85), near.tree_count(80)) == (20, 29)


def test_repeats_equal_counting_every_string(docs, texts, monkeypatch):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    want = {}
    for n, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[n] = len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()
    for common in (50_000, 2):
        monkeypatch.setattr(repeated_text, "COMMON", common)
        assert {r[0]: tuple(r[1:]) for r in remove_repeats(docs).collect()} == want
        twice = remove_repeats(docs.unionByName(docs)).collect()
        assert all(r.n_removed == (r.n_bytes if r.n_bytes >= 200 else 0) for r in twice)


def test_fingerprints_estimate_overlap(docs, texts):
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    plain = [t or "" for t in texts]
    for n, text in enumerate(plain):
        later = plain[(n + 1) % len(plain)]
        changed = edited(text, later)
        assert rows[n].n_chars == len(text)
        assert rows[n].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        a, b, c = _shingles(text), _shingles(changed), _shingles(later)
        assert abs(rows[n].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.12
        assert abs(rows[n].near_next - (len(a & c) / len(a | c) if a | c else 1)) < 0.12


def test_short_fingerprints_do_not_agree_by_one_chance():
    ones = [fingerprint(np.array([h], np.uint64)) for h in np.random.default_rng(1).integers(0, 2**63, 60)]
    assert max(likeness(a, b) for i, a in enumerate(ones) for b in ones[:i]) < 0.2


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs).collect()
    by_doc = {n: sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start) for n in range(len(texts))}
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for r in by_doc[n]:
            piece = ids[at : at + r.length]
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and sorted(ends) == list(range(len(ends)))


def test_packing_survives_very_long_runs_of_one_character(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    runs = [f"start{character * 1_000_000}end" for character in " \na7"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")).collect()
    for n, text in enumerate(runs):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = {r.start: (r.length, r.ids_crc32) for r in rows if r.doc_id == n}
        assert pieces == {at: (len(ids[at : at + 1024]), zlib.crc32(ids[at : at + 1024])) for at in range(0, len(ids), 1024)}


def test_window_plan_equals_best_fit_decreasing_piece_by_piece():
    rng = random.Random(3)
    counts = Counter(rng.randint(1, 50) for _ in range(400))
    rooms = []
    for length in sorted(counts.elements(), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        at = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        if not fits:
            rooms.append(50)
        rooms[at] -= length
    plan = plan_windows(counts, 50)
    used = Counter()
    for length, first, end, each, window, _ in plan:
        for n in range(end - first):
            used[window + n // each] += length
    assert sorted(50 - u for u in used.values()) == sorted(rooms)


def test_shards_are_even_and_stay_when_one_leaves(docs):
    names = [f"s{n}" for n in range(20)]
    table, fewer = fill_table(names, 4999), fill_table(names[:-1], 4999)
    assert max(Counter(table.tolist()).values()) - min(Counter(table.tolist()).values()) <= 1
    assert np.mean((table != fewer)[table != 19]) < 0.2
    rows = assign_shards(docs, names, 4999).collect()
    assert len(rows) == docs.count() and all(names[table[r.slot]] == r.shard for r in rows)


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up addresses and numbers; none belongs to anyone.
    pieces = ["a.b@x.example.com%c@d.org", "é 1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
              "+49 30 1", "x@y@z.com", "9" * 3000, "a" * 30_000, "0001.02.3.255", "+1+22 333 4444 5555 ", None, "", "😀 me@home.example 10.0.0.1"]
    rng = random.Random(2)
    rows = [*pieces, *(" ".join(rng.sample([p for p in pieces if p], 6)) for _ in range(30))]
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]

    def plain(text):
        text = "" if text is None or len(text) == 30_000 else text
        return ",".join(f"{k}:{m.start()}:{m.end()}" for k, r, ok in rules for m in re.finditer(r, text) if ok(m[0]))

    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    for n, text in enumerate(rows):
        assert found[n].base_sha256 == hashlib.sha256(plain(text).encode()).hexdigest(), text


def test_personal_data_learns_identifiers_from_their_contexts(spark):
    # Made-up numbers: ten valid phone numbers teach the context, the last has no plus sign.
    rows = [(n, f"please call us at +1 555 010 {1000 + n} today") for n in range(30)] + [(99, "please call us at 555 010 7777 today"), (100, "about 555 010 8888 grams")]
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[99] == "phone:18:30" and found[100] == ""


def test_personal_data_learns_addresses_without_digits(spark):
    # Made-up addresses: sixty real ones teach the context of those that are spelled out.
    rows = [(n, f"please write to user{chr(97 + n % 26)}{n}@mail.example today") for n in range(60)]
    rows += [(70, "please write to jane at host dot org today"), (71, "please write to joe (at) host (dot) org today"), (72, "please write to @jane_doe today"),
             (73, "we looked at the dot on a map"), (74, "the road is 555 010 8888 long"), (75, "type b12 is sold out")]
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[n] for n in range(70, 76)] == ["email:16:36", "email:16:39", "email:16:25", "", "", ""]


def test_personal_data_is_learned_until_nothing_new_is_found(spark):
    # Made-up numbers: each phrase is taught by numbers that the phrase before it has made known.
    sizes, steps = [22_000, 2_100, 200, 19, 1], ["call", "ring", "dial", "phone", "reach"]
    rows = [f"call us +1 555 {n:07d} call" for n in range(sizes[0])]
    for k in range(1, len(steps)):
        rows += [f"{step} us 555 {k}{n:05d} {step}" for n in range(sizes[k]) for step in (steps[k - 1], steps[k])]
    found = personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert found.where("spans like 'phone:%'").count() == len(rows)


def test_secrets_without_digits_are_found_by_their_context(spark):
    # Made-up credentials and filler.
    rng = random.Random(5)
    words = "the river stone house walks green over under table light moves page garden winter".split()

    def filler(n):
        return " ".join(rng.choices(words, k=n))

    rows = [(n, f"{filler(20)} login with passphrase {rng.getrandbits(128):032x} {filler(20)}") for n in range(300)]
    rows += [(n, filler(60)) for n in range(300, 800)]
    hidden = f"é {filler(90)} login with passphrase "
    rows += [(900, hidden + "CorrectHorseBattery " + filler(4)), (901, hidden + "CorrectHorseBattery " + filler(4)), (902, None), (903, " \n")]
    found = {r.doc_id: r.spans for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900] == found[901] == f"learned:{len(hidden)}:{len(hidden) + 19}"
    assert found[902] == found[903] == "" and not any("learned" in found[n] for n in range(800))


def test_best_tags_equal_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(400):
        field = ChainField()
        field.follow = rng.normal(0, 2, (3, 3))
        scores = rng.normal(0, 4, (int(rng.integers(1, 7)), 3)) + [rng.choice([0, 6]), 0, 0]

        def total(tags, scores=scores, follow=field.follow):
            if tags[0] == 2 or (0, 2) in pairwise(tags):
                return -np.inf  # nothing continues a secret that has not begun
            return scores[range(len(tags)), tags].sum() + sum(follow[pair] for pair in pairwise(tags))

        best = max(map(total, product(range(3), repeat=len(scores))))
        assert abs(total(tuple(field.best(scores).tolist())) - best) < 1e-9


def test_secrets_found_and_hidden(spark):
    # Made-up credentials.
    rows = [(n, f'setup token = "k{n:02d}Zq8Lw3Xv9Pt5{n:02d}" then go on to page {n}') for n in range(40)]
    rows += [(50, "key AKIA" + "B7" * 9 + " and " + "0a" * 15), (51, None), (52, ""), (53, "password: short"), (54, "api_key=abc ſecret=abcdefgh")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in scan_secrets(df).collect()}
    assert found[0].spans == "assign:6:32" and found[0].n_assign == 1
    assert (found[50].n_access, found[50].n_hex, found[50].spans) == (1, 1, "access:4:26,hex:31:61")
    assert found[53].n_assign == found[54].n_assign == found[51].n_assign == 0
    hidden = {r.doc_id: r.text for r in without_secrets(df).collect()}
    assert hidden[0] == 'setup [secret]" then go on to page 0' and hidden[51] is None and len(hidden) == len(rows)


def test_leaks_also_when_reworded(spark):
    rng = random.Random(8)
    items = [" ".join(_words(rng, 40)) for _ in range(20)]
    plain = [" ".join(_words(rng, 200)) for _ in range(60)]
    reworded = items[3].split()
    reworded[5:5], reworded[20] = ["so", "to", "say"], "other"
    rows = [*plain, plain[0] + " " + items[1].upper() + " " + plain[1], " ".join([plain[2], *reworded, plain[3]]), None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (77, None), (78, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()} == {(60, 1), (61, 3)}
    assert leaked_items(docs, benchmark.limit(0)).count() == 0


def test_leaks_beside_runs_of_a_repeated_word(spark):
    rng = random.Random(9)
    items = [" ".join(_words(rng, n)) for n in (5, 5, 9, 17, 17, 33, 33, 40)]
    rows = [" ".join(_words(rng, 200)) for _ in range(40)]
    for n, item in enumerate(items):
        run = " ".join([max(items[n - 1].split(), key=len)] * 60)
        rows.append(f"{rows[n]} {run} {item} {run} {rows[n + 8]}")
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.shared for r in leaked_items(docs, benchmark).collect()}
    assert all(found.get((40 + n, n)) == 1 for n in range(len(items)))


def test_common_subsequence_equals_the_table():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_languages_held_out(spark):
    rng = random.Random(4)
    kinds = {"aa": ("bdg", "aou"), "bb": ("kpt", "eiy")}
    rows = [(n, " ".join(_words(rng, 30, *kinds[lang])), lang) for n in range(200) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(900, None, "aa"), (901, "123 !", "aa"), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(df).collect()}
    assert all(found[n].held_out == (zlib.crc32(str(n).encode()) % 4 == 2) for n, _, _ in rows)
    assert all(found[n].lang_pred == lang and 0 <= found[n].score <= 1 for n, _, lang in rows[:200])
    assert {found[n].lang_pred for n in (900, 901, 902)} == {"und"}


def test_page_text(spark):
    frame = "<p>Home of news</p><p>All rights reserved</p>"
    pages = [
        (1, "https://a.example/x/1", "<nav>menu</nav><article><h1>T &amp; t</h1><p>one\n two<br>three<p>four</article><footer>f</footer>"),
        (2, "https://b.example/x/1", f"<body>{frame}<p>First story</p><div class='comments'>me too</div></body>"),
        (3, "https://b.example/x/2", f"<body>{frame}<p>Second story</p><script>var p = '<p>no</p>'</script></body>"),
        (4, None, None),
        (5, "::", ""),
    ]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1].text == "T & t\none two\nthree\nfour"
    assert (found[2].text, found[3].text, found[4].text, found[5].text) == ("First story", "Second story", "", "")
    assert found[1].n_chars == len(found[1].text)


@pytest.mark.parametrize(
    "job",
    [near.near_duplicates, near.without_near_duplicates, remove_repeats, fingerprint_documents, pack_documents, assign_shards,
     personal_data, scan_secrets, without_secrets, identify_languages],
)
def test_empty_tables_and_rows_without_ids(spark, docs, nothing, job):
    assert job(nothing).count() == 0
    some = docs.limit(12).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    rows = job(some).count()
    assert rows >= 12 or job is near.without_near_duplicates and rows > 0
