"""Plain Python versions of what the operators compute, and rows to try them on."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {a: a + 32 for a in range(65, 91)}


def made_up_texts(n: int, seed: int = 3) -> list[tuple[int, str | None]]:
    """Texts from few words, so that runs repeat: near copies, copies, odd white space, null and empty ones."""
    rnd = random.Random(seed)
    names = [f"w{k}" for k in range(40)] + ["É", "ß,", "Total", "total"]
    texts = [" ".join(rnd.choice(names) for _ in range(rnd.randint(1, 60))) for _ in range(n)]
    for k in range(0, n - 1, 5):
        words = texts[k].split(" ")
        words[rnd.randrange(len(words))] = "changed"
        texts[k + 1] = " ".join(words)
    texts += [None, "", " \t\n", texts[0], texts[0], "\x0bone  two\nthree four\r\n", " ".join(names * 40)]
    return list(enumerate(texts, 1))


def components(ids: list, links: list[tuple]) -> dict:
    """The smallest id that links reach from each id."""
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of
