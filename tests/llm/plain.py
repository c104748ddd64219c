"""Plain, slow versions of what the operators compute, to compare them with."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict


def token_index(rows, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, start, out = Tokenizer.from_file(tokenizer_file), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return out


def secrets(text):
    text, found = text or "", []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate((("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    spans = [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]
    n = Counter(k for *_, k in found)
    return (n["assign"], n["access"], n["hex"], hashlib.sha256(",".join(spans).encode()).hexdigest()), spans


def small(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def license_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
    at, labels = [], set()
    for phrase, label in {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}.items():
        p = phrase.split()
        places = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        at += places
        labels |= {label} if places else set()
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def quality_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", small(text))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def duplicate_groups(rows, least=85):
    """doc_id: (n_shingles, component_id), by comparing all pairs that share a shingle."""
    sets = {d: shingles(t) for d, t in rows}
    parent, holders = {d: d for d in sets}, defaultdict(list)

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for d, s in sorted(sets.items()):
        shared = Counter(o for x in s for o in holders[x])
        for other, n in shared.items():
            if 100 * n >= least * (len(s) + len(sets[other]) - n):
                a, b = sorted((root(d), root(other)))
                parent[b] = a
        for x in s:
            holders[x].append(d)
    return {d: (len(s), root(d)) for d, s in sets.items()}


def url_verdict(url, rules):
    rest = (url or "").partition("://")[2]
    host = small(re.split(r"[/?#]", rest)[0])
    path = re.split(r"[?#]", rest[len(host) :])[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, False, None, None))
    return host, path, best[3], best[4]


def cheapest_repair(turns):
    """Cost and edits for (role, fault) of each turn, by trying edits in the order of their cost."""
    import heapq

    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            more = fault == "truncated"
            steps.append((3, "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                steps += [(2 + more, "R", at + 1, r) for r in "ua"] + [(more, "K", at + 1, role[0])]
        for price, edit, then, r in steps:
            if edit == "D" or r in follows[last]:
                heapq.heappush(waiting, (cost + price, edits + edit, then, r))


def repair_report(turns):
    """Faults, edits and digest of one conversation: (turn, role, text) in any order."""
    rows = sorted(((n, r if r is not None else " ", t if t is not None else " ") for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        held = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not held else "duplicate" if (role, text) in seen else "truncated" if held[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {n for n, *_ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, edits = cheapest_repair([(r, f) for (_, r, _), f in zip(rows, faults, strict=True)])
    lines, last, left = [], "", iter(rows)
    for e in edits:
        _, role, text = (0, "", "") if e == "I" else next(left)
        if e != "D":
            role = role if e == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def importance(docs, target, longest=1, percent=10):
    """(doc_id, n_features, weight, score, rank) by counting words one text after another."""
    import math

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
        return [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)], len(words)

    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    s, t = (Counter(bucket(r) for text in texts for r in runs(text)[0]) for texts in ([x for _, x in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    out = []
    for d, text in docs:
        found, n = runs(text)
        h = int(hashlib.sha256(f"2024:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(r)] for r in found)
        out.append((n < 20, -(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))), d is not None, d or 0, len(found), weight))
    out.sort()
    last = percent * sum(not x[0] for x in out) // 100
    return [(d if known else None, n, w, -low, i + 1 if i < last else None) for i, (_, low, known, d, n, w) in enumerate(out)]
