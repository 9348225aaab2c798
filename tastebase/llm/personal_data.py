"""Personal data and secrets in documents.

Fixed patterns find e-mail and IP addresses, payment cards and phone numbers.
Secrets such as access tokens have no fixed form: three labelers (a pattern, a
word list and the context) vote on every long mixed string and on every value
that is given to a word such as "password", however short it is.  An
expectation-maximisation over the vote counts estimates how reliable each
labeler is, and the resulting soft labels train a naive Bayes classifier on
the string's own features.  All work on the documents is done by built-in
DataFrame functions; the driver sees only counts of votes and features.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

# A search that fails at the start of a run of one class fails everywhere in
# it; the leading look-behind skips those retries, and \G still allows a match
# right after the previous one.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
_WORDS = "token|secret|password|passwd|pwd|api_?key|access_?key|private_?key|bearer|credential"
_SECRET_WORDS = f"(?i)(?:{_WORDS})"
# Each of these words holds one of these parts.
_WORD_PARTS = ("token", "secret", "passw", "pwd", "key", "bearer", "credential")
_TOKEN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+"
# A value of any length that is given to a secret word.
_VALUE = (rf"(?<=[=:\s\"'])(?<=(?i:{_WORDS})[\"']?\s{{0,2}}[=:]\s{{0,2}}[\"']?)[^\s\"'=:,;<>\[\]]{{4,}}+")
_CONTEXT_CHARS = 24
_LABELERS = ("by_pattern", "by_words", "by_context")
_FEATURES = ("length", "digits", "before", "after")


# Put around matches to read their places off; texts that hold these characters have another one there.
_OPEN, _CLOSE, _OTHER = "\ue000", "\ue001", "\ue002"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used, also within loops over arrays."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _no_matches() -> Column:
    return F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places, counted in code points, and what stands around them.

    An array of (start, end, found, before, after).  The time grows with the
    text, not with the number of matches times the text.
    """
    plain = F.translate(text, _OPEN + _CLOSE, _OTHER * 2)
    marked = F.split(F.regexp_replace(plain, pattern, f"{_OPEN}$0{_CLOSE}"), "")
    marks = F.filter(F.transform(marked, lambda c, i: F.when(c.isin(_OPEN, _CLOSE), i)), lambda i: i.isNotNull())
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     marks.alias("marks"))

    def describe(x: Column) -> Column:
        def one(found: Column, i: Column) -> Column:
            last = F.when(i > 0, x["found"][i - 1]).otherwise("")
            return F.struct((x["marks"][2 * i] - 2 * i).alias("start"), (x["marks"][2 * i + 1] - 2 * i - 1).alias("end"),
                            found.alias("found"), F.right(F.concat(last, x["gaps"][i]), F.lit(_CONTEXT_CHARS)).alias("before"),
                            F.left(x["gaps"][i + 1], F.lit(1)).alias("after"))

        return F.transform(x["found"], one)

    return F.when(text.rlike(pattern), _with(parts, describe)).otherwise(_no_matches())


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def fixed_spans(text: Column) -> Column:
    """Sorted array of (start, kind, end) for the four fixed kinds; ``kind`` is a position in ``KINDS``.

    Matches of a kind do not overlap; one that fails its test (number range,
    check digit, number of digits) is dropped.  A null text has none.
    """
    tests = (
        (text.contains("@"), _EMAIL, lambda m: F.lit(True)),
        (text.rlike(r"[0-9]\.[0-9]"), _IP, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        (text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), _CARD,
         lambda m: F.length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m))),
        (text.contains("+"), _PHONE, lambda m: F.length(_digits(m)).between(9, 15)),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.sort_array(F.concat(*[F.when(possible, _valid_spans(text, kind, pattern, valid)).otherwise(none)
                                   for kind, (possible, pattern, valid) in enumerate(tests)]))


def _valid_spans(text: Column, kind: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
    return F.transform(F.filter(_matches(text, pattern), lambda m: valid(m["found"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def candidates(text: Column) -> Column:
    """Strings that may be secrets (long ones with a digit, and values of secret words): place, labeler votes (1, 0, or null to abstain) and features."""
    def describe(m: Column) -> Column:
        found = m["found"]
        before, after = m["before"], m["after"]
        share = F.length(_digits(found)) / F.length(found)
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"),
            F.when(found.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$|^(?:AKIA|gh[pousr]_|sk-|xox[abp]-)"), 1)
            .when(found.rlike("^[0-9_+/-]+$"), 0).alias("by_pattern"),
            F.when(before.rlike(_SECRET_WORDS), 1).otherwise(0).alias("by_words"),
            F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).when(before.rlike(r"[\pL,]\s*$"), 0).alias("by_context"),
            F.least(F.floor(F.length(found) / 8), F.lit(8)).cast("string").alias("length"),
            F.floor(share * 5).cast("string").alias("digits"),
            F.regexp_replace(F.right(before, F.lit(1)), r"[\pL\pN]", "a").alias("before"),
            F.regexp_replace(after, r"[\pL\pN]", "a").alias("after"))

    kind = ("array<struct<start:int,end:int,by_pattern:int,by_words:int,by_context:int,"
            "length:string,digits:string,before:string,after:string>>")
    lower = F.lower(text)
    names_secrets = reduce(Column.__or__, (lower.contains(part) for part in _WORD_PARTS))
    long_ones = F.when(text.rlike("[0-9]"), _matches(text, _TOKEN)).otherwise(_no_matches())
    found = F.transform(F.when(names_secrets, _matches(text, f"{_TOKEN}|{_VALUE}")).otherwise(long_ones), describe)
    return found.cast(kind)


def labeler_posteriors(votes: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability of a secret for each combination of votes, by expectation-maximisation.

    Each labeler has an accuracy on secrets and one on other strings, both
    starting at 0.8 and held there by a few pseudo-counts, so that rare
    combinations cannot turn a labeler's meaning around.
    """
    right = {(i, truth): 0.8 for i in range(len(_LABELERS)) for truth in (0, 1)}
    prior, post = 0.5, {}
    for _ in range(rounds):
        for combination in votes:
            weight = [1 - prior, prior]
            for i, vote in enumerate(combination):
                for truth in (0, 1) if vote is not None else ():
                    weight[truth] *= right[i, truth] if vote == truth else 1 - right[i, truth]
            post[combination] = weight[1] / sum(weight)
        prior = (1 + sum(n * post[c] for c, n in votes.items())) / (2 + sum(votes.values()))
        for (i, truth) in right:
            cast = [(c[i] == truth, n * (post[c] if truth else 1 - post[c])) for c, n in votes.items() if c[i] is not None]
            right[i, truth] = (8 + sum(n for hit, n in cast if hit)) / (10 + sum(n for _, n in cast))
    return post


def fit(found: DataFrame, column: str = "candidates") -> dict[tuple[str, str], float]:
    """Weights of the span classifier, learnt from all candidates in ``found``.

    The keys are (feature, value); ("", "") holds the intercept.  Values not
    seen in training weigh nothing.  Without candidates nothing is a secret.
    """
    each = found.select(F.inline(column))
    groups = each.groupBy(*_LABELERS, *_FEATURES).count().collect()
    votes: dict[tuple, int] = {}
    for r in groups:
        key = tuple(r[x] for x in _LABELERS)
        votes[key] = votes.get(key, 0) + r["count"]
    post = labeler_posteriors(votes)
    sums: dict[tuple[str, str], list[float]] = {}
    for r in groups:
        p = post[tuple(r[x] for x in _LABELERS)]
        for key in (("", ""), *((f, r[f]) for f in _FEATURES)):
            total = sums.setdefault(key, [0.0, 0.0])
            total[0] += r["count"] * (1 - p)
            total[1] += r["count"] * p
    no, yes = (1 + n for n in sums.pop(("", ""), (0.0, 0.0)))
    share = yes / (no + yes)
    # One more string of each value, as often a secret as all are, so that rare values weigh little.
    weights = {key: math.log((b + share) / (a + 1 - share)) - math.log(yes / no) for key, (a, b) in sums.items()}
    return {("", ""): math.log(yes / no), **weights}


def secrets(found: Column, weights: dict[tuple[str, str], float]) -> Column:
    """Spans of the candidates that the classifier takes for secrets."""
    if len(weights) == 1:
        return F.array().cast("array<struct<start:int,kind:int,end:int>>")
    table = F.create_map(*chain.from_iterable((F.lit(f"{f}={v}"), F.lit(w)) for (f, v), w in weights.items() if f))

    def score(c: Column) -> Column:
        return sum((F.coalesce(table[F.concat(F.lit(f"{f}="), c[f])], F.lit(0.0)) for f in _FEATURES), F.lit(weights["", ""]))

    return F.transform(F.filter(found, lambda c: score(c) > 0), lambda c: F.struct(
        c["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), c["end"].alias("end")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first one names the kind."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def add(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(s["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.array_append(done, s))

    overlap = F.exists(F.zip_with(F.slice(spans, F.lit(2), F.size(spans)), F.slice(spans, F.lit(1), F.size(spans) - 1),
                                  lambda s, last: s["start"] < last["end"]), lambda x: x)
    apart = F.when(overlap, F.aggregate(spans, F.array().cast("array<struct<start:int,kind:int,end:int>>"), add)).otherwise(spans)

    def replaced(x: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            done = F.when(i > 0, x["apart"][i - 1]["end"]).otherwise(0)
            return F.concat(F.array_join(F.slice(x["chars"], done + 1, s["start"] - done), ""), names[s["kind"]])

        done = F.element_at(x["apart"], -1)["end"]
        rest = F.slice(x["chars"], done + 1, F.size(x["chars"]))
        return F.concat(F.array_join(F.transform(x["apart"], piece), ""), F.array_join(rest, ""))

    parts = F.struct(apart.alias("apart"), F.split(text, "").alias("chars"))
    return F.when(F.size(spans) > 0, _with(parts, replaced)).otherwise(text)
