"""Plain single-process versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def profile(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    seen, dups = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dups += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated), failed)


def groups(pairs: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def near_duplicates(docs: dict[int, str | None], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        words = WORD.findall(ascii_lower(text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
    holders = defaultdict(list)
    for i, own in sets.items():
        for s in own:
            holders[s].append(i)
    shared = Counter((a, b) for at in holders.values() for a in at for b in at if a < b)
    pairs = [(a, b) for (a, b), n in shared.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    own = groups(pairs, list(docs))
    return {i: (len(sets[i]), own[i]) for i in docs}


def dedup_lines(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    def key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def repeated_passages(docs: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    words = {i: WORD.findall(text or "") for i, text in docs.items()}
    found = Counter(tuple(w[j:j + window]) for w in words.values() for j in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - window + 1) if found[tuple(w[j:j + window])] > 1 for k in range(j, j + window)}
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out
