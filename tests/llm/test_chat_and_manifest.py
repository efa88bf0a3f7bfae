"""Formatted conversations read back as they were, and Merkle proofs against a tree built in plain Python."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from syncframe.llm import chat, manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_escapes_are_reversible():
    rnd = random.Random(1)
    for text in ["".join(rnd.choices("<|\\>a", k=rnd.randint(0, 9))) for _ in range(3000)]:
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_conversations_read_back_as_they_were(spark):
    # made-up turns for the test, some of which look like the template's own markers
    says = ["hi", "<|end|>", "a <", "|b", r"<\|turn|>user<|says|>", "", None, "\U0001f600 é\n", "<|image 0|>"]
    rnd = random.Random(7)
    rows = [(c, t, rnd.choice(["user", "assistant", "<|says|>", None]), rnd.choice(says), 1) for c in (None, 1, 2, 3) for t in range(rnd.randint(1, 9))]
    rows += [(5, t, "assistant", "long " * 50, 1) for t in range(300)] + [(6, None, "user", "no turn", 1), (6, 0, "user", "turn", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece int")
    pieces = chat.format_conversations(turns.repartition(3), max_chars=5000)
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(pieces).collect()}
    assert got.keys() == own.keys()
    for conv, said in own.items():
        said.sort(key=lambda x: x[0])
        trained = "".join(text for _, role, text in said if role == "assistant")
        want = (len(said), digest(*[f"{role}\n{text}\n" for _, role, text in said]), len(trained), digest(trained))
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == want
    sizes = [(r.conv_id, len(r.text)) for r in pieces.collect()]
    assert max(n for _, n in sizes) < 5400 and sum(c == 5 for c, _ in sizes) > 10
    assert sum(n for c, n in sizes if c == 5) == got[5].formatted_chars
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_parts_become_placeholders(spark):
    part = lambda kind, **more: {"kind": kind, "text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None} | more
    parts = [
        part("text", text="a <"), part("text", text="| b "), part("image", ref="cat.png", width=600, height=300), part("audio", ref="x.wav", seconds=1.5),
        part("document", ref="y.pdf", pages=3), part("video", ref="z.mp4"), part("image"), part(None, text="end"), None,
    ]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [part("text", text="A cat."), part("image", ref="drawn.png", width=1, height=1), part("text", text="!")]), (1, 2, "user", None)]
    piece = chat.format_conversations(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {chat.PARTS}")).first()
    assert [(a.number, a.kind, a.ref, a.tokens) for a in piece.attachments] == [
        (0, "image", "cat.png", 340), (1, "audio", "x.wav", 38), (2, "document", "y.pdf", 1800), (3, "file", "z.mp4", 0), (4, "image", None, 170), (5, "image", "drawn.png", 170)
    ]
    assert chat.read_turns(piece.text) == [("user", ["a <| b ", 0, "", 1, "", 2, "", 3, "", 4, "end"]), ("assistant", ["A cat.", 5, "!"]), ("user", [""])]
    assert [piece.text[s.start : s.start + s.length] for s in piece.loss] == ["A cat.", "!"]


def plain_tree(groups: dict, fanout: int) -> dict:
    """(subroot, root, way to the root) of each leaf."""
    ways, tops = {}, {}
    for group, leaves in groups.items():
        nodes = [(leaf, [(group, k)]) for k, leaf in enumerate(leaves)]
        ways |= {(group, k): [] for k in range(len(leaves))}
        while len(nodes) > 1:
            above = []
            for a in range(0, len(nodes), fanout):
                run = nodes[a : a + fanout]
                for k, (_, own) in enumerate(run):
                    for leaf in own:
                        ways[leaf].append(("".join(x for x, _ in run[:k]), "".join(x for x, _ in run[k + 1 :])))
                above.append((digest(*[x for x, _ in run]), [leaf for _, own in run for leaf in own]))
            nodes = above
        tops[group] = nodes[0][0]
    order = sorted(tops, key=lambda g: (g is not None, (g or "").encode()))
    last = {g: ("".join(tops[x] for x in order[:k]), "".join(tops[x] for x in order[k + 1 :])) for k, g in enumerate(order)}
    return {leaf: (tops[leaf[0]], digest(*[tops[g] for g in order]), [*way, last[leaf[0]]]) for leaf, way in ways.items()}


def test_proofs_against_a_plain_tree(spark):
    sizes = {"en": 65, None: 9, "de": 8, "é": 1, "": 3, "fr": 64}
    rows = [(g, i - 2 if i else None, f"text {g} {i // 2}") for g, n in sizes.items() for i in range(n)]
    rows += [("en", 3, "text again"), ("en", 3, "text again")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "lang string, doc_id long, text string, root string").repartition(4)
    leaves = docs.withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("text")))
    proofs = manifest.merkle_proofs(leaves, fanout=4)
    proofs = proofs.withColumn("same", manifest.folded_root(F.col("leaf"), F.col("path"))).withColumn("other", manifest.folded_root(F.sha2(F.lit("x"), 256), F.col("path")))
    got = proofs.withColumn("proof", manifest.proof_digest(F.col("path"))).collect()
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = defaultdict(list)
    for group, key, text in rows:
        groups[group].append((key is not None, key or 0, digest(value(key), value(text))))
    groups = {g: [leaf for *_, leaf in sorted(own)] for g, own in groups.items()}
    want = [(g, groups[g][k], top, root, way) for (g, k), (top, root, way) in plain_tree(groups, 4).items()]
    order = lambda x: (str(x[0]), x[1], str(x[4]))
    assert sorted(((r.lang, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got), key=order) == sorted(want, key=order)
    assert all(r.same == r.root != r.other and r.proof == digest(*[b + a for b, a in r.path]) for r in got)
    assert manifest.merkle_proofs(leaves.where("false")).count() == 0
