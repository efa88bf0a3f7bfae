"""Repeated passages, near-duplicate texts and vectors against brute force."""

import math
import random
import re

import pyarrow as pa
from brute import LOWER, WORD, components, made_up_texts

from syncframe.llm import graph
from syncframe.llm.embeddings import _join_cell, embedding_components
from syncframe.llm.near_duplicates import jaccard_components
from syncframe.llm.repeats import remove_repeats

DOCS = "doc_id long, text string, spans int, bucket string"


def table(spark, rows):
    """Texts with two more columns, named like some that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS).repartition(3)


def test_repeated_passages(spark):
    rows = made_up_texts(60)
    rows.append((100, "a b c d e f a b c d e f"))
    seen, want = {}, {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 4):
            if seen.setdefault(tuple(words[k : k + 5]), (i, k)) != (i, k):
                gone.update(range(k, k + 5))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(table(spark, [*rows, (None, "x")]), 5).collect()}
    assert got == want
    assert any(w[1] for w in want.values())
    assert remove_repeats(table(spark, []), 5).count() == 0


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "x a b c d e"), (2, "x a b c d e")]
    for parts in (1, 4):
        got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts), 5).collect()
        assert sorted((r.doc_id, r.kept_text) for r in got) == [(1, "a b c d e f g")] * 2 + [(2, "x")] * 2


def test_near_duplicate_texts(spark):
    rows = made_up_texts(80)
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    of = components(list(sets), links)
    for family_tokens in (4_000_000, 60):  # each family in one task, then large ones in blocks
        groups = jaccard_components(table(spark, [*rows, (None, "x")]), family_tokens=family_tokens)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == {i: (len(s), of[i]) for i, s in sets.items()}
    assert len(links) > 10
    assert jaccard_components(table(spark, [])).count() == 0


def test_near_duplicate_vectors(spark):
    rnd = random.Random(1)
    rows = []
    for k in range(240):
        if k % 3 and rows:
            base = rnd.choice(rows)[1]
            vector = [x + rnd.gauss(0, 0.12) for x in base] if k % 6 else list(base)
        else:
            vector = [rnd.gauss(0, 1) for _ in range(6)]
        rows.append((k, vector, k % 2))
    odd = [(900, None, 1), (901, [0.0] * 6, 1), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (903, [math.nan] * 6, 1), (904, rows[0][1], None), (905, [], 1), (906, [1.0], 1)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = [(a, b) for a, u, s in rows for b, v, t in rows if a < b and s == t and cosine(u, v) >= 0.93]
    of = components([r[0] for r in rows + odd], links)
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for cell_rows in (4096, 20):  # one cell for each label, then several with borders
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_components(df, 0.93, cell_rows).collect()}
        assert got == {i: (sum(i in x for x in links), c, i == c) for i, c in of.items()}
    assert len(links) > 50
    assert embedding_components(df.where("false")).count() == 0


def test_rows_find_their_vector_without_moving_it(spark):
    x, y, zero = [1.0, 0.0, 0.1], [0.0, 1.0, 0.1], [0.0] * 3
    rows = [(1, x, 1), (2, x, 1), (2, x, 1), (3, [1.0, -0.0, 0.1], 1), (4, [1.0, 0.1, 0.1], 1), (5, y, 1), (6, x, 2), (None, x, 1), (7, None, 1), (8, zero, 1), (8, zero, 1), (9, x, None)]
    want = [(1, 4, 1), (2, 4, 1), (2, 4, 1), (3, 4, 1), (4, 4, 1), *[(k, 0, k) for k in (5, 6, 7, 8, 8, 9)]]
    for number in ("float", "double"):
        groups = embedding_components(spark.createDataFrame(rows, f"vec_id long, embedding array<{number}>, label int"))
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in groups.collect()) == want
        moved = [line for line in groups._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line or "Exchange" in line]
        assert moved and not any(re.search(r"\bv#", line) for line in moved)


def test_border_vectors_look_for_no_partners():
    near = [math.cos(0.1), math.sin(0.1)]
    cell = pa.table({"id": [1, 2, 3, 4], "copies": [1, 1, 1, 1], "own": [True, True, False, False], "v": [[1.0, 0.0], near, [0.0, 1.0], [0.0, 1.0]]})
    assert _join_cell(cell, 0.93).to_pydict() == {"id": [1, 2, 3, 4], "n_links": [1, 1, None, None], "linked": [1, 1, 3, 4]}


def test_components(spark):
    rnd = random.Random(2)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1040)]
    want = components({x for link in links for x in link}, links)
    found = {r.id: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found.keys() == want.keys()
    assert len({(found[i], want[i]) for i in want}) == len(set(want.values())) == len(set(found.values()))
