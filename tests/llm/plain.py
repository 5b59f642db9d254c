"""Plain-Python versions of the corpus operators, for comparison on small rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def shingles(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}


def groups(texts, percent):
    """{key: smallest key of its group} for {key: text}."""
    sets = {key: shingles(text) for key, text in texts.items()}
    group = {key: key for key in texts}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    keys = sorted(sets)
    by_shingle = {}
    for key in keys:
        for shingle in sets[key]:
            by_shingle.setdefault(shingle, []).append(key)
    for a in keys:
        common = Counter(b for shingle in sets[a] for b in by_shingle[shingle] if b > a)
        for b, n in common.items():
            if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {key: root(key) for key in keys}


def without_repeats(texts, width):
    """[(words, removed, kept words)] of every text."""
    split = [words(text) for text in texts]
    times = Counter(tuple(s[i:i + width]) for s in split for i in range(len(s) - width + 1))
    out = []
    for s in split:
        gone = {j for i in range(len(s) - width + 1) if times[tuple(s[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((len(s), len(gone), " ".join(x for i, x in enumerate(s) if i not in gone)))
    return out


def measures(text):
    text = text or ""
    found = words(text)
    triples = Counter(zip(found, found[1:], found[2:]))
    repeated = {j for i in range(len(found) - 2) if triples[tuple(found[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = Counter(line for line in text.split("\n") if words(line))
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(repeated))


def nearest(vectors, queries, k):
    """[(query, rank, id, score)] by integer inner product, ties to smaller ids."""
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


def aligned(documents, encode):
    """{key: (A tokens, B tokens, groups, links, links with the highest count of their B id, sum of counts)};
    ``encode`` gives two lists of (id, bytes), or None for texts without tokens."""
    found, times = {}, Counter()
    for key, text in documents:
        both = encode(text)
        if both is None:
            found[key] = ([], [], [], [])
            continue
        a, b = both
        links, groups, i, j, a_end, b_end, first = [], [], 0, 0, len(a[0][1]), len(b[0][1]), (0, 0)
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            step_a, step_b = a_end <= b_end, b_end <= a_end
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(([x for x, _ in a[first[0]:i]], [x for x, _ in b[first[1]:j]]))
                first = i, j
            a_end += len(a[i][1]) if step_a and i < len(a) else 0
            b_end += len(b[j][1]) if step_b and j < len(b) else 0
        times.update(links)
        found[key] = (a, b, groups, links)
    highest = Counter()
    for (_, b), n in times.items():
        highest[b] = max(highest[b], n)
    text = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return {key: (len(a), len(b), len(groups), text(groups), len(links), sum(times[x] == highest[x[1]] for x in links),
                  sum(times[x] for x in links)) for key, (a, b, groups, links) in found.items()}


def resampled(documents, target, percent):
    """{key: (features, weight, score, rank)} of an importance draw with seed 42."""
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(found[i:i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1)]
        return len(found), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    of = {key: features(text) for key, text in documents}
    s, t = Counter(b for _, f in of.values() for b in f), Counter(b for text in target for b in features(text)[1])
    ratio = (s.total() + 10_000) / (t.total() + 10_000)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * ratio)) for b in s}
    out = {}
    for key, (_, f) in of.items():
        u = (int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[b] for b in f)
        out[key] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    order = sorted((-out[key][2], key) for key, (n, _) in of.items() if n >= 20)
    for rank, (_, key) in enumerate(order[:percent * len(order) // 100], 1):
        out[key][3] = rank
    return {key: tuple(row) for key, row in out.items()}
