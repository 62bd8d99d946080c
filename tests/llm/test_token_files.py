"""Token files give back what the tokenizer says, on texts made up for these tests."""

import heapq
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from railspark.llm.token_files import Codes, code_lengths, read_token_files, write_token_files
from railspark.session import work_path

ODD = [
    None, "", "   ", "Don't  stop, O'Neil's\x0bcafé\x85ÄRGER　J̌ KK", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b", "x" * 5000,
    " " * 100_000, "a.b,,c! 12.5% (é.) É.", "漢字かな \U0001f600\U0001f600! é \u0301x", "\x1c\x1d   Ωσς ΑΣ İı", "1234 5,678.9.", "...!? ,a ;B; C:",
    "Éé.%%% ª². ŉſ. ÇA!? İ. ǅ. J\u030c. ß&&& x.\u0301 5é!\u0301 ŀ. ŒUVRE, ÿ* ²# É\u0301.",
]


def _random_texts(n):
    rng = random.Random(3)
    letters = "abcdeABCDE012.,;:!?%&#'\"-éÉßΣ\u0301 \t\n\r  "
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 300))) for _ in range(n)]


@pytest.mark.parametrize("block_ids", [1 << 18, 100])
def test_files_give_back_the_tokenizers_ids(spark, block_ids):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ODD + _random_texts(150)
    order = random.Random(1).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(3 * n - 40, texts[n], "x") for n in order], "doc_id long, text string, range string")
    path = work_path(spark, "files")
    write_token_files(docs.repartition(5), path, block_ids=block_ids)
    found = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    start = 0
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        row = found.pop(3 * n - 40)
        assert (row.start, bytes(row.ids)) == (start, struct.pack(f"<{len(ids)}I", *ids)), text
        start += len(ids)
    assert not found


def test_no_documents_and_documents_without_ids(spark):
    for rows in ([], [(None, "b"), (None, None), (5, "a"), (5, "a"), (None, "b")]):
        path = work_path(spark, "files")
        write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path)
        found = read_token_files(spark, path).orderBy("start").collect()
        assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: i or 0)
        assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)])[:-1].tolist()


def _huffman_bits(counts):
    heap, bits = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        bits += both
        heapq.heappush(heap, both)
    return bits


def test_codes_are_shortest_and_keep_the_limit():
    rng = random.Random(2)
    for n in (2, 3, 17, 300):
        counts = np.array([rng.randint(1, 10 ** rng.randint(1, 4)) for _ in range(n)])
        free, tight = code_lengths(counts, 30), code_lengths(counts, max(1, (n - 1).bit_length()))
        assert (free * counts).sum() == _huffman_bits(counts.tolist())
        assert tight.max() <= max(1, (n - 1).bit_length()) and (0.5**tight).sum() == (0.5**free).sum() == 1
    fibonacci = [1, 1]
    while len(fibonacci) < 30:
        fibonacci.append(sum(fibonacci[-2:]))
    assert code_lengths(np.array(fibonacci), 30).max() == 29 and code_lengths(np.array(fibonacci), 12).max() == 12


@pytest.mark.parametrize("kinds", [1, 2, 40, 5000])
def test_codes_round_trip(kinds):
    ids = (np.random.default_rng(kinds).pareto(1, 20_000) * 3).astype(np.int64) % kinds * 9
    counts = Counter(ids.tolist())
    names = np.array(sorted(counts))
    codes = Codes(names, code_lengths(np.array([counts[n] for n in names])))
    for n in (1, 255, 256, 257, 20_000):
        packed, marks = codes.encode(ids[:n])
        assert (codes.decode(packed, marks, n) == ids[:n]).all()
