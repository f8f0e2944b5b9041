"""Linked vectors, words and tokens against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm import near_vectors, spelling, token_alignment


def reachable(links: dict) -> dict:
    """For every key, all keys that links lead to, itself included."""
    found = {}
    for start in links:
        seen, waiting = {start}, [start]
        while waiting:
            new = links[waiting.pop()] - seen
            seen |= new
            waiting += new
        found[start] = seen
    return found


# --- vectors --------------------------------------------------------------------------------


def vector_rows() -> list[tuple]:
    """Groups around a few directions, chains, copies, odd vectors and repeated ids."""
    draw = np.random.default_rng(1)
    rows = []
    for centre in draw.normal(size=(12, 16)):
        for _ in range(25):
            rows.append((centre + draw.normal(size=16) * draw.choice([0.02, 0.3]), int(draw.integers(3))))
    rows += [(rows[0][0], 0), (rows[0][0], 0), (rows[0][0] * 7, 0), (rows[1][0], None), (None, 0),
             ([0.0] * 16, 0), ([None] * 16, 0), ([float("nan")] * 16, 0), ([float("inf")] * 16, 0),
             ([], 0), ([1.0, 0.0], 0), ([1.0, 0.1], 0), ([1.0], 0)]
    table = [(i, None if v is None else [None if x is None else float(x) for x in v], label, "x")
             for i, (v, label) in enumerate(rows)]
    return table + [(5, table[40][1], table[40][2], "an id that occurs twice")]


def test_vector_groups_equal_brute_force(spark):
    rows = vector_rows()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, name string")

    def linked(a: tuple, b: tuple) -> bool:
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array(r[1], float) for r in (a, b))
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93

    links = {i: {j for j, b in enumerate(rows) if i != j and linked(a, b)} for i, a in enumerate(rows)}
    groups = {i: min(rows[j][0] for j in js) for i, js in reachable(links).items()}
    want = Counter((rows[i][0], len(links[i]), groups[i], rows[i][0] == groups[i]) for i in links)
    found = near_vectors.near_vector_groups(table, "vec_id", "embedding", "label")
    assert Counter(map(tuple, found.collect())) == want
    assert near_vectors.near_vector_groups(table.limit(0), "vec_id", "embedding", "label").count() == 0


def test_vectors_in_many_lists_and_tiles(spark, monkeypatch):
    """More centres and smaller tiles give the same groups."""
    table = spark.createDataFrame(vector_rows(), "vec_id bigint, embedding array<double>, label int, name string")
    usual = near_vectors.near_vector_groups(table, "vec_id", "embedding", "label")
    monkeypatch.setattr(near_vectors, "LIST", 20)
    monkeypatch.setattr(near_vectors, "TILE", 7)
    small = near_vectors.near_vector_groups(table, "vec_id", "embedding", "label")
    assert Counter(map(tuple, small.collect())) == Counter(map(tuple, usual.collect()))


# --- words ----------------------------------------------------------------------------------


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def word_table() -> dict[str, int]:
    """Invented words and misspelt copies of them, over few letters so that many are near."""
    draw = random.Random(2)
    words = {"aaaaaaa": 5000, "aaaaaaaa": 40, "baaaaaa": 40, "é" * 9: 3, "é" * 8 + "e": 30, "z" * 3000: 2,
             "z" * 3001: 90}
    for _ in range(150):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(7, 12)))
        words[word] = draw.choice([2, 3, 50, 700])
        at = draw.randrange(len(word))
        for other in (word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1:]):
            words.setdefault(other, draw.choice([2, 5, 60]))
    return words


@pytest.mark.parametrize("tile", [2000, 5])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    counts = word_table()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    want = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = [tuple(row) for row in spelling.spelling_variants(table).collect()]
    assert len(found) == len(want) and set(found) == want
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Straßen, STRASSEN\nÉcoles_Écoles short"), (2, None), (3, ""), (4, "strassen")],
        "doc_id bigint, text string")
    words = spelling.long_words(docs.withColumn("word", F.lit(1)))
    assert Counter(row.word for row in words.collect()) == {"straßen": 1, "strassen": 2}
    assert spelling.word_counts(words).collect() == [("strassen", 2)]


# --- tokens ---------------------------------------------------------------------------------

TEXTS = ["The quick brown fox", " two  spaces ", "x\n y\t z ", "", None, "a▁b", "<s> and <|endoftext|>",
         "déjà vu 中文 😀", "don't stop 12345", "The quick brown fox", "word " * 3000]


def test_token_alignment_equals_a_plain_version(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    aligner = token_alignment.Aligner(*paths)

    def ends(ids: list[int], tokens: list[bytes], text: str) -> dict[int, int] | None:
        """Where each token ends, if the tokens spell the text."""
        found, at = {}, 0
        for place, i in enumerate(ids):
            at += len(tokens[i])
            found[at] = place
        return found if b"".join(tokens[i] for i in ids) == text.encode() else None

    plain, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        ends_a, ends_b = (ends(ids, side.tokens, f" {text}")
                          for ids, side in ((ids_a, aligner.a), (ids_b, aligner.b)))
        if not text or ends_a is None or ends_b is None:
            plain[i] = (0, 0, [], "")
            continue
        links, groups, last = [], [], (0, 0)
        for at in sorted(ends_a.keys() & ends_b.keys()):
            to = (ends_a[at] + 1, ends_b[at] + 1)
            links.append((ids_a[to[0] - 1], ids_b[to[1] - 1]))
            groups.append("|".join(",".join(map(str, ids[first:end]))
                                   for ids, first, end in zip((ids_a, ids_b), last, to)))
            last = to
        counts.update(links)
        plain[i] = (len(ids_a), len(ids_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    highest = Counter()
    for (_, token), n in counts.items():
        highest[token] = max(highest[token], n)
    want = {(i, n_a, n_b, len(links), len(links), sum(counts[k] == highest[k[1]] for k in links),
             sum(counts[k] for k in links), digest) for i, (n_a, n_b, links, digest) in plain.items()}

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").withColumn("links", F.lit(1))
    assert {tuple(row) for row in token_alignment.align_documents(docs, *paths).collect()} == want
    assert token_alignment.align_documents(docs.limit(0), *paths).count() == 0
    assert want > {(5, 0, 0, 0, 0, 0, 0, "")}  # one tokenizer takes this mark for a space


def test_tokens_of_a_group_are_linked():
    ends_a, ends_b = np.array([1, 3, 6]), np.array([3, 4, 6])
    assert list(zip(*token_alignment.links(ends_a, ends_b))) == [(1, 0), (2, 2)]
    assert set(zip(*token_alignment.shared_groups(ends_a, ends_b))) == {(0, 0), (1, 0), (2, 1), (2, 2)}


def test_word_alignments_are_remembered_between_batches():
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = token_alignment.Aligner(*paths)
    texts = pa.array(["some words here", "words again"])
    assert aligner.align_batch(pa.array([1, 2]), texts).equals(aligner.align_batch(pa.array([1, 2]), texts))
