"""Slow, plain versions of the text operators that tests compare results with."""

import re
from collections import Counter
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def quality_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def luhn(digits):
    double = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in double) % 10 == 0


def personal_spans(text):
    text = text or ""
    found = [("email", m) for m in EMAIL.finditer(text)]
    found += [("ip", m) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    only = lambda m: re.sub("[^0-9]", "", m[0])
    found += [("card", m) for m in CARD.finditer(text) if 16 <= len(only(m)) <= 19 and luhn(only(m))]
    found += [("phone", m) for m in PHONE.finditer(text) if 8 <= len(only(m)) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in found]


def secret_spans(text):
    text = text or ""
    found = [(m.start(), 1, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 2, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 3, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def shingles(text, size):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(words)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def near_groups(texts, size, percent):
    """Smallest reachable key by key, from ``{key: text}``, comparing every pair."""
    sets = {k: shingles(t, size) for k, t in texts.items()}
    group = {k: k for k in sets}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {k: root(k) for k in sets}


def without_repeats(docs, window):
    """``{key: (words, removed, text left)}`` from sorted ``(key, text)``, remembering every window."""
    seen, out = set(), {}
    for key, text in docs:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def cheapest_audit(rows):
    """The least cost and audit of a conversation of ``(role, text)``, trying all edits that are no dearer."""
    after, seen, states = {"": "u", "s": "u", "u": "a", "a": "u"}, set(), {"": {("", ())}}
    costs = {"": 0}

    def reach(states, costs, role, cost, paths):
        if cost <= costs.get(role, cost):
            states[role] = paths | (states.get(role, set()) if cost == costs.get(role) else set())
            costs[role] = cost

    def insert():
        for _ in range(3):
            for role in list(states):
                reach(states, costs, after[role], costs[role] + 5, {(a + "I", t + (after[role] + ":",)) for a, t in states[role]})

    for role, text in rows:
        insert()
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        gone = not letters or (role, text) in seen
        seen.add((role, text))
        then, then_costs = {}, {}
        for before, paths in states.items():
            cost = costs[before]
            reach(then, then_costs, before, cost + 2, {(a + "D", t) for a, t in paths})
            if not gone:
                cost += 5 * (letters[-1] not in ".!?")
                new = after[before]
                reach(then, then_costs, new, cost + 1, {(a + "R", t + (f"{new}:{text}",)) for a, t in paths})
                if role[:1] == new or role[:1] == "s" and not before:
                    reach(then, then_costs, role[:1], cost, {(a + "K", t + (f"{role[:1]}:{text}",)) for a, t in paths})
        states, costs = then, then_costs
    insert()
    least = min(costs[r] for r in ("", "a") if r in costs)
    return least, *min(p for r in ("", "a") if costs.get(r) == least for p in states[r])
