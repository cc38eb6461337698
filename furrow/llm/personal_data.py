"""Personal data in text: exact patterns and a semi-Markov CRF.

Patterns find e-mail and IP addresses, card numbers and phone numbers that
stand alone.  Numbers that follow each other, such as a phone number and an IP
address with one space between them, break the patterns.  There a semi-Markov
conditional random field chooses boundaries and kinds together: features of
the whole span score each candidate segment, and dynamic programming over
segments of limited length finds the best segmentation.  The same model judges
what stands around an ``@`` where letters beyond ASCII break the pattern.

Order numbers, times and years look like card numbers, so the check digit is one
of the features.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import whole_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

_LOCAL = ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
          "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]{0,2}[0-9][0-9 ().+-]{5,}")
_PARTS = re.compile(r"[0-9]+|[^0-9]")
_AROUND_AT = re.compile(r"[^\s@<>\"'()\[\]{},;:/]+@[^\s@<>\"'()\[\]{},;:/]+")
_WORD_PARTS = re.compile(r"[^\W_]+|[\W_]")


def _digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _is_octet(s: str) -> bool:
    s = s.lstrip("0")
    return len(s) <= 3 and int(s or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns by kind and start; each kind by itself."""
    found: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        left = text[max(done, text.rfind("@", done, m.start()) + 1):m.start()]
        local = len(left) - len(left.rstrip(_LOCAL))
        if local:
            done = m.end()
            found.append((0, m.start() - local, done))
    for m in _IP.finditer(text):
        if all(map(_is_octet, m.group().split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m.group())) <= 15:
            found.append((3, *m.span()))
    return found


# --- the model -----------------------------------------------------------

_LONGEST = 16    # parts of a segment at most
_FEATURES = 1 << 12


def _shape(parts: list[str]) -> tuple[str, ...]:
    """Digit runs by length (``o``: also a byte value), others as they are."""
    return tuple(f"{'o' if _is_octet(p) else 'd'}{min(len(p), 20)}"
                 if p.isdigit() else p for p in parts)


def _word_shape(parts: list[str]) -> tuple[str, ...]:
    """Words by what they consist of and their length, others as they are."""
    return tuple(f"w{'n' if p.isdigit() else 'a' if p.isalpha() else 'm'}"
                 f"{min(len(p), 4)}" if p.isalnum() else p for p in parts)


def _checks(parts: list[str], i: int, j: int) -> bool:
    """Whether a segment has as many digits as a card number and the right
    check digit.  Where the same cells go on beside it, as in a row of a table,
    all of them have to be card numbers."""
    cell, gap = len(parts[i]), parts[i + 1] if i + 1 < j else " "

    def goes_on(at: int, mark: int) -> bool:
        return 0 <= at < len(parts) and parts[mark] in (gap, " ") \
            and parts[at].isdigit() and len(parts[at]) == cell
    first, end, step = i, j, j - i + 1
    if all(len(p) == cell for p in parts[i:j:2]):
        while goes_on(first - 2, first - 1):
            first -= 2
        while goes_on(end + 1, end):
            end += 2
    if (i - first) % step or (end + 1 - first) % step:
        return False
    numbers = ["".join(parts[k:k + step - 1:2])
               for k in range(first, end, step)]
    return all(13 <= len(n) <= 19 and n.isdigit() and passes_luhn(n)
               for n in numbers)


def _places(names: tuple[str, ...]) -> np.ndarray:
    return np.array([int(hashlib.md5(f.encode()).hexdigest()[:8], 16)
                     % _FEATURES for f in names])


def _address_features(segment: tuple[str, ...]) -> np.ndarray | None:
    at = segment.index("@")
    name, host = segment[:at], segment[at + 1:]
    if not name or not host or "@" in host or any(
            len(p) < 2 for p in (name[0], name[-1], host[0], host[-1])):
        return None
    marks = ["".join(sorted({p for p in side if len(p) == 1 and p != "."}))
             for side in (name, host)]
    return _places((
        f"name {name[0][:2]}", f"name marks {marks[0]}",
        f"host marks {marks[1]}", f"host ends {host[-1]}",
        f"host dots {min(host.count('.'), 3)} {host[-1][:2]}",
        f"host doubled {any(len(a + b) == 2 for a, b in zip(host, host[1:]))}"))


@lru_cache(1 << 14)
def _features(segment: tuple[str, ...], checks: bool = False) \
        -> np.ndarray | None:
    """Places of the features of a whole segment, or None if no entity can
    look like it.  ``checks``: see :func:`_checks`."""
    if "@" in segment:
        return _address_features(segment)
    if any(p[0] == "w" for p in segment):
        return None
    runs = [p for p in segment if len(p) > 1]
    n = sum(int(p[1:]) for p in runs)
    # A number with different marks is at most a phone number.
    if len(segment[-1]) < 2 or segment[0] in " ).-" or not 4 <= n <= 19 \
            or segment.count("(") != segment.count(")"):
        return None
    marks = "".join(sorted({p for p in segment if len(p) == 1}))
    if len(marks) > 1 and segment[0] not in "+(":
        return None
    plus = segment[0] == "+"
    octets = all(p[0] == "o" for p in runs) and marks == "." \
        and len(runs) == 4 and len(segment) == 7
    lengths = "-".join(p[1:] for p in runs)
    return _places((
        f"checks {checks}" if n > 12 and not plus else "short",
        f"digits {n} {plus}", f"marks {marks} {len(runs)}",
        f"octets {octets}", "any" if octets else f"runs {lengths}",
        f"plus {plus} {'+' in segment[1:]}",
        "doubled" if re.search(r"[^0-9+(]{3}| -|- ", "".join(
            "0" if len(p) > 1 else p for p in segment)) else "even"))


def _segments(shape: tuple[str, ...], cards: set[tuple[int, int]]) \
        -> list[tuple[int, int, np.ndarray]]:
    return [(i, j, f) for i in range(len(shape))
            for j in range(i + 1, min(len(shape), i + _LONGEST) + 1)
            if (f := _features(shape[i:j], (i, j) in cards)) is not None]


#: Ways to write the entities, and numbers that are none; a digit stands for
#: a run of so many digits (0: ten more than the next), `o` for a byte value.
_WRITTEN = {
    1: ["o.o.o.o"],
    2: ["06", "05", "4 4 4 4", "4-4-4-4", "4 6 5", "4-6-5", "03", "09"],
    3: ["+1 (3) 3-4", "+1 3 3 4", "+1-3-3-4", "+2 3 3 4", "+2 2 4 4",
        "+01", "+02", "+2 (3) 3-4", "+3 2 3 4", "+1.3.3.4", "(3) 3-4",
        "+2 4 6", "+2 3 7"],
}
_OTHER = ["4", "5", "6", "7", "8", "9", "00", "4-2-2", "2.2.4", "2-2-4", "1.1",
          "1.1.1", "3.3.3", "4-4", "4 4", "3 3", "2 2 2", "1 1 1 1 1", "2 4",
          "4 2 2", "1-2", "3 3 3", "5-4", "1.2 3.4", "3-1-2-6-1",
          # As long as card numbers: times, orders, years, book numbers.
          "03", "04", "05", "06", "06", "08", "4 4 4 4", "4 4 4 4", "4-4-4-4",
          "4 6 5", "3-1-5-3-1", "3 1 5 3 1", "03 03", "06 06", "4 4 4 4 4 4"]
#: Made-up addresses, and other text around an `@`.
_ADDRESSES = ["anna@müller.de", "jörg.weiß@firma.com", "x_y@a-b.co.uk",
              "пётр@почта.рф", "andré2@exemple.fr", "eva+news@köln.museum",
              "m.núñez@correo.com.mx", "7of9@schiff.info", "zoë@b2b.example"]
_NO_ADDRESSES = ["tool@1.2.3", "größe@2.5", "user@host", "ab@v2.0", "x@y..z",
                 "π@3.14", "médias@home", "a.b@c", "pièces@5.90", "w@x.5"]


def _written(pattern: str, rng: np.random.Generator) -> list[str]:
    out = []
    for p in re.findall(r"0.|.", pattern):
        if p == "o":
            out.append(f"o{rng.integers(1, 4)}")
        elif p[0] in "0123456789":
            n = 10 + int(p[1]) if len(p) == 2 else int(p)
            small = n < 3 or n == 3 and rng.random() < 0.25
            out.append(f"{'o' if small else 'd'}{n}")
        else:
            out.append(p)
    return out


def _examples() -> list[tuple[tuple[str, ...], list[tuple[int, int, int]]]]:
    """Addresses, and each way to write a number, alone and followed by
    others."""
    rng = np.random.default_rng(7)
    ways = [(k, p) for k, all_ in _WRITTEN.items() for p in all_]
    ways += [(0, p) for p in _OTHER]
    rows = [[w] for w in ways for _ in range(2 if w[0] != 1 else 12)]
    rows += [[ways[rng.integers(len(ways))] for _ in range(2)]
             for _ in range(120)]
    out = []
    for row in rows:
        shape, gold = [], []
        for kind, pattern in row:
            shape += [" "] if shape else []
            part = _written(pattern, rng)
            if kind:
                gold.append((len(shape), len(shape) + len(part), kind))
            shape += part
        out.append((tuple(shape), gold))
    for text in _ADDRESSES * 3 + _NO_ADDRESSES * 3:
        own = _word_shape(_WORD_PARTS.findall(text))
        out.append((own, [(0, len(own), 0)] if text in _ADDRESSES else []))
    return out


def _log_sums(n: int, segments: list, scores: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log sums over all segmentations."""
    ahead, back = np.zeros(n + 1), np.zeros(n + 1)
    by_end: dict[int, list] = {}
    by_start: dict[int, list] = {}
    for s, (i, j, _) in enumerate(segments):
        by_end.setdefault(j, []).append((i, s))
        by_start.setdefault(i, []).append((j, s))
    whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else scores
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(
            ahead[i] + whole[s] for i, s in by_end.get(j, ()))])
    for i in range(n - 1, -1, -1):
        back[i] = np.logaddexp.reduce([back[i + 1], *(
            back[j] + whole[s] for j, s in by_start.get(i, ()))])
    return ahead, back


@lru_cache(1)
def train_spans(rounds: int = 40, rate: float = 0.5) -> np.ndarray:
    """Weights (feature, kind) of greatest likelihood on written-out formats.
    A part outside any entity scores 0."""
    data = [(shape, _segments(shape, {(i, j) for i, j, k in gold if k == 2}),
             gold) for shape, gold in _examples()]
    weights = np.zeros((_FEATURES, len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        slope = -0.01 * weights
        for shape, segments, gold in data:
            if not segments:
                continue
            places = np.array([f for _, _, f in segments])
            scores = weights[places].sum(1)
            ahead, back = _log_sums(len(shape), segments, scores)
            start = np.array([i for i, _, _ in segments])
            end = np.array([j for _, j, _ in segments])
            likely = np.exp(scores + (ahead[start] + back[end]
                                      - ahead[-1])[:, None])
            np.add.at(slope, places, -likely[:, None, :])
            for i, j, kind in gold:
                slope[_features(shape[i:j], kind == 2), kind] += 1
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
    return weights


def _decode(parts: list[str], shape: tuple[str, ...], weights: np.ndarray) \
        -> list[tuple[int, int, int]]:
    """The best segmentation: entities as (first part, end part, kind)."""
    n = len(shape)
    best = np.zeros(n + 1)
    back: list[tuple[int, int]] = [(0, -1)] * (n + 1)
    for j in range(1, n + 1):
        best[j], back[j] = best[j - 1], (j - 1, -1)
        for i in range(max(0, j - _LONGEST), j):
            places = _features(shape[i:j])
            if places is None:
                continue
            if parts[i].isdigit() and sum(map(len, parts[i:j])) > 12 \
                    and "@" not in parts and _checks(parts, i, j):
                places = _features(shape[i:j], True)
            scores = weights[places].sum(0)
            kind = int(scores.argmax())
            if best[i] + scores[kind] > best[j]:
                best[j], back[j] = best[i] + scores[kind], (i, kind)
    out, j = [], n
    while j:
        i, kind = back[j]
        if kind >= 0:
            out.append((i, j, kind))
        j = i
    return out[::-1]


def model_spans(text: str, weights: np.ndarray) -> list[Span]:
    """Entities that the model finds in runs of numbers and around ``@``."""
    found = []
    for candidates, cut, shape in (
            (_NUMBERS, _PARTS, _shape),
            (_AROUND_AT if "@" in text else None, _WORD_PARTS, _word_shape)):
        for m in candidates.finditer(text) if candidates else ():
            parts = cut.findall(m.group())
            at = np.cumsum([m.start(), *map(len, parts)])
            found += [(kind, int(at[i]), int(at[j])) for i, j, kind
                      in _decode(parts, shape(parts), weights)]
    return found


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the model's where they are free."""
    base = pattern_spans(text)
    taken = sorted((s, e) for _, s, e in base)
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else []
    starts = [s for s, _ in taken]
    extra = []
    for kind, s, e in model_spans(text, weights):
        k = int(np.searchsorted(starts, e)) - 1  # last that begins before e
        if k < 0 or ends[k] <= s:
            extra.append((kind, s, e))
    return base, sorted(base + extra)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of pattern matches per kind, the SHA-256 of
    their list, and ``spans``, the list of all spans, for every row.

    Spans are ``kind:start:end`` in characters, ordered by kind and start.
    Null and empty texts have none.
    """
    weights = train_spans()

    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    @F.pandas_udf(", ".join(f"n_{k} long" for k in KINDS)
                  + ", base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = all_spans(text or "", weights)
            kinds = [k for k, _, _ in base]
            rows.append((*(kinds.count(k) for k in range(len(KINDS))),
                         hashlib.sha256(written(base).encode()).hexdigest(),
                         written(spans)))
        return pd.DataFrame(rows, columns=names)
    return whole_texts(docs).select("doc_id", find("text").alias("found")).select(
        "doc_id", *(f"found.{n}" for n in names))


def mask_personal_data(text: Column) -> Column:
    """The text with every span replaced by its kind, such as ``[PHONE]``;
    of overlapping spans the longest run is replaced once.  Null stays null."""
    weights = train_spans()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            if not t:
                return t
            out, at = [], 0
            for s, neg_e, k in sorted((s, -e, k) for k, s, e in
                                      all_spans(t, weights)[1]):
                if s >= at:
                    out += [t[at:s], f"[{KINDS[k].upper()}]"]
                at = max(at, -neg_e)
            return "".join([*out, t[at:]])
        return texts.map(one, na_action="ignore")
    return mask(text)
