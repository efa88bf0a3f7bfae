"""Divergence of sources against plain counts, and the transducer against a sorted list."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from brute import LOWER

from syncframe.llm.divergence import _compare, source_divergence
from syncframe.llm.transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    docs, counts, langs = Counter(), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        docs.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
        langs[lang].add(source)
    out = set()
    ranked = lambda found: sorted(found, key=lambda x: (-x[1], x[0].encode()))
    for lang, sources in langs.items():
        kept = [t for (own, t), n in docs.items() if own == lang and n >= min_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        of, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (of[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and of[s][t] > q[t]]
            for part, found in (("pair", ranked(pairs)), ("term", ranked(terms)[:top])):
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(found, 1)}
    return out


def test_divergence_against_plain_counts(spark):
    rnd = random.Random(2)
    names = ["the", "The", "of", "straße", "é", "x1y", "a_b", "Zoo", "zoo's", "été", "\U0001f600z"] + [f"w{chr(97 + k)}{chr(97 + k % 7)}" for k in range(26)]
    rows = [(rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "c", None]), " ".join(rnd.choices(names, k=rnd.randint(0, 40)))) for _ in range(200)]
    rows += [("en", "a", None), ("en", "quiet", ""), ("fr", "a", "once only"), ("fr", "b", ""), ("fr", None, "123"), rows[0], rows[0], ("xx", "alone", "one")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "lang string, source string, text string, shard string")
    got = source_divergence(docs.repartition(5), top=12).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 3, 12) and len(got) == len({tuple(r) for r in got})
    assert source_divergence(docs.where("false")).count() == 0


def test_a_shard_compares_sources_in_one_row_each():
    n = 30
    rows = {"lang": ["en"] * n, "shard": [0] * n, "source": [f"s{k:02}" for k in range(n)], "number": list(range(n)), "total": [10] * n, "n_terms": [2] * n}
    table = pa.table({**rows, "ordinals": [[0, 1]] * n, "counts": [[k % 10, 10 - k % 10] for k in range(n)]})
    got = _compare(5)((pa.scalar("en"), pa.scalar(0)), table)
    assert got["source"].to_pylist() == rows["source"] and {len(x) for x in got["gaps"].to_pylist()} == {n}


def test_transducer_numbers_terms_in_byte_order():
    rnd = random.Random(3)
    terms = sorted({"".join(rnd.choices("abcé", k=rnd.randint(1, 7))).encode() for _ in range(2000)})
    machine = Transducer.build(terms)
    asked = [*terms, b"", b"zzz", b"abcabcabcabc", terms[0] + b"?"]
    ends = np.cumsum([len(t) for t in asked])
    got = machine.ordinals(np.frombuffer(b"".join(asked), np.uint8), ends - [len(t) for t in asked], ends)
    known = {t: k for k, t in enumerate(terms)}
    assert got.tolist() == [known.get(t, -1) for t in asked]
    assert len(machine.final) < len({t[:k] for t in terms for k in range(len(t) + 1)}) / 3  # endings are shared
    assert Transducer.build([]).ordinals(np.zeros(1, np.uint8), np.array([0]), np.array([1])).tolist() == [-1]
