"""The results of each corpus job, computed in plain Python without any of
its shortcuts: all pairs, all windows, all rules one by one."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(0x41, 0x5B)}


def near_duplicate_rows(docs, size=2, percent=80):
    """``(id, set size, smallest linked id)``, all pairs compared."""
    sets = {}
    for key, text in docs:
        words = WORD.findall((text or "").translate(FOLD))
        sets[key] = {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    holders = defaultdict(list)
    for key, found in sets.items():
        for shingle in found:
            holders[shingle].append(key)
    shared = Counter()
    for keys in holders.values():
        shared.update((a, b) for a in keys for b in keys if a < b)
    root = {key: key for key in sets}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((top(a), top(b)))
            root[b] = a
    return {(key, len(found), top(key)) for key, found in sets.items()}


def nearest_rows(vectors, every=20, k=20, scale=64):
    """``(query, rank, id, score)``, every query against every vector."""
    usable = [(key, np.floor(np.array(v, float) * scale)) for key, v in vectors
              if key is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    ids, table = np.array([key for key, _ in usable]), np.array([v for _, v in usable])
    out = set()
    for at in np.flatnonzero(ids % every == 0):
        scores = (table @ table[at]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[at]][:k]
        out |= {(int(ids[at]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    return out


def token_rows(docs, tokenizer, end_id=0):
    """``(id, ids before, ids, checksum)`` for documents in order of id."""
    start, out = 0, set()
    for key, text in sorted(docs, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out.add((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


BASE_RULES = [
    ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def base_secrets(text):
    """``(kind, start, end)`` of the three base rules, each on its own."""
    found = []
    for order, (kind, rule, least) in enumerate(BASE_RULES):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(rule, text or "") if len(m[1]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def contamination_rows(docs, items, size=13):
    """``(id, words, words hit, items found)``, item by item."""
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(FOLD))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i: i + size])].add(item)
    sizes = {len(w) for w in windows}
    out = set()
    for key, text in docs:
        words = ALPHANUMERIC.findall((text or "").translate(FOLD))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                owners = windows.get(tuple(words[i: i + n]))
                if owners:
                    hit.update(range(i, i + n))
                    found |= owners
        out.add((key, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    return out


def repeat_rows(docs, size=20):
    """``(id, words, words removed, digest of the kept ones)``."""
    seen, out = set(), set()
    for key, text in sorted(docs, key=lambda d: d[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i: i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.add((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def mix_targets(sizes, weights=(5, 2, 1), total=1.5, most=2.0):
    """The target of each source from its size: capped sources leave their
    excess to the others until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, capped = {}, set()
    while True:
        left = total * sum(sizes.values()) - sum(most * sizes[n] for n in capped)
        free = sum(weight[n] for n in names if n not in capped)
        target = {n: most * sizes[n] if n in capped else left * weight[n] / free for n in names}
        above = {n for n in names if n not in capped and target[n] > most * sizes[n]}
        if not above:
            return target
        capped |= above


def filter_audit_rows(docs, labels):
    """``(part, order, step, kept, removed, redundant, only this filter, good
    lost, toxic lost, removed in all orders)``: each order applied to each
    document in turn.  ``docs`` are ``(id, text, part)``, ``labels`` map ids to
    ``(quality, toxic)``."""
    fails = []
    for key, text, part in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = {letter for letter, fail in [
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)), ("D", re.search("[#$%&*|]", text)),
            ("E", any(k is not None and key is not None and k < key and (t or "") == text for k, t, _ in docs))] if fail}
        fails.append((part or "", failed, *labels.get(key, (None, None))))
    out, total = [], Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in fails}:
            left = [f for f in fails if f[0] == part]
            everything = left
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                failing = [f for f in everything if letter in f[1]]
                total[part, letter] += len(gone)
                out.append((part, order, step, len(left), len(gone), len(failing) - len(gone), sum(f[1] == {letter} for f in failing),
                            sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone)))
    return {(*row, total[row[0], row[1][row[2] - 1]]) for row in out}


def measure_row(text):
    """``(words, their characters, symbols, lines that repeat an earlier one,
    words in repeated windows of three)``."""
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def vector_codes(vectors, parts=4, entries=256, rounds=4, scale=1024):
    """``({id: (code, error)}, codebooks)``, every part compared with every
    entry."""
    usable = sorted((key, np.floor(np.array(v, float) * scale).astype(int).tolist()) for key, v in vectors
                    if v is not None and None not in v and np.isfinite(np.array(v, float)).all())
    width = len(usable[0][1]) // parts
    cut = {key: [v[p * width: (p + 1) * width] for p in range(parts)] for key, v in usable}
    books = [[v[p * width: (p + 1) * width] for _, v in usable[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            for number, found in members.items():
                book[number] = [sum(column) // len(found) for column in zip(*found)]
    out = {}
    for key, v in cut.items():
        found = [nearest(part, book) for part, book in zip(v, books)]
        out[key] = ("".join(f"{number:02x}" for _, number in found), sum(error for error, _ in found))
    return out, books
