"""Plain-Python statements of what the text operations return, one document at a time."""

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lower_ascii(text))


def quality_counts(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(ws[i:i + 8]) for i in range(len(ws) - 7))
    inside = {j for i in range(len(ws) - 7) if windows[tuple(ws[i:i + 8])] > 1 for j in range(i, i + 8)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    failed = len(ws) < 20 or 100 * len(inside) > 30 * len(ws)
    return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside), failed


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def fixed_spans(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    for k, (kind, pattern, valid) in enumerate(rules):
        out += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if valid(m)]
    return [x[2] for x in sorted(out)]


def phrase_places(text):
    ws = words(text)
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    return len(ws), sorted((i, label) for phrase, label in phrases.items() for i in range(len(ws))
                           if ws[i:i + len(phrase.split())] == phrase.split())


def benchmark_hits(text, benchmark):
    ws, hit, found = words(text), set(), set()
    places = {}
    for i, w in enumerate(ws):
        places.setdefault(w, []).append(i)
    for item_id, item in benchmark:
        item = words(item)
        size = min(13, len(item))
        for s in range(len(item) - size + 1) if item else ():
            window = item[s:s + size]
            for i in places.get(window[0], ()):
                if ws[i:i + size] == window:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
    return len(ws), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
