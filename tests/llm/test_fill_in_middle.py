"""Fill-in-the-middle texts against a plain version that cuts a list of tokens."""

import hashlib
import random
import re

import pytest

from railspark.llm.fill_in_middle import FAN, Lanes, fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(11)
    letters = "abé\U0001f600 \t\n\x0b\x1c   "
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 900))) for _ in range(150)]
    return [None, "", " ", "\n\n", "one", " one", "one ", "a <P> b", "a < P> b <S", "x<M>", "w " * 40_000, "y" * 50_000, *made]


def _plain(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_rank_is_reached():
    for text in _texts():
        tokens = TOKEN.findall(text or "")
        lanes = Lanes(text or "")
        assert lanes.tokens == len(tokens)
        ranks = range(len(tokens) + 1) if len(tokens) < 3 * FAN**2 else (0, 1, FAN, FAN**3 - 1, FAN**3, len(tokens))
        for rank in ranks:
            assert lanes.chars_before(rank) == len("".join(tokens[:rank]))


def test_cuts_equal_plain_ones_and_texts_come_back(spark):
    texts = _texts()
    rows = [(n, text, "kept") for n, text in enumerate(texts)] + [(None, "a b c d", "kept"), (7, "twice", "kept"), (7, "twice", "kept")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string").withColumnRenamed("form", "mark"))
    found = made.select("*", restored(made.output, made.form).alias("again")).collect()
    assert len(found) == len(rows) and {r.mark for r in found} == {"kept"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain(r.doc_id, r.text)
        assert r.again == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("columns", ["doc_id long, text string", "text string, n string, doc_id string, output int"])
def test_empty_tables_and_clashing_names(spark, columns):
    nothing = fill_in_middle(spark.createDataFrame([], columns))
    assert nothing.count() == 0 and nothing.columns[-5:] == ["n", "form", "prefix_chars", "middle_chars", "output"]
    assert len(set(nothing.columns)) == len(nothing.columns)
