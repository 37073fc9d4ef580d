"""Personal data in texts: fixed patterns plus a character-level tagger.

The tagger is a bidirectional LSTM with a linear-chain CRF, trained in numpy
from labelled spans.  It finds what the patterns lose: cards that run on into an
expiry date, a check number or another card, and phone numbers without a plus
sign.  It reads overlapping windows around every place that could hold personal
data (an at sign, or four digits close together, without which none of the kinds
can be written), and the windows' tags are reconciled in the document's own
positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# The look-behind skips starts inside a run of digits, where a match would have begun before.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![\w+.(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-]|\.[0-9])")
DIGITS = re.compile(r"(?<![0-9])[0-9]++")
NOT_DIGIT = re.compile(r"[^0-9]")
LONGEST_CARD = 38  # 19 digits and what separates them


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Searches from at sign to at sign, so long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str | None) -> list[Span]:
    """Spans of the fixed patterns: leftmost and not overlapping within a kind, failing matches dropped."""
    if not text:
        return []
    found = list(emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return ordered(found)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


WINDOW, STRIDE, MARGIN = 64, 32, 20
PLACE = re.compile(r"@|[0-9](?:[^\w@]{0,3}[0-9]){3,}")


def windows(text: str) -> list[int]:
    """Starts of the windows that cover every possible place with a margin on both sides."""
    starts: list[int] = []
    covered = -1
    for m in PLACE.finditer(text):
        begin, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if end <= covered:
            continue
        start = begin if begin > covered - MARGIN else covered - WINDOW + STRIDE
        while True:
            starts.append(start)
            covered = start + WINDOW
            if covered >= end:
                break
            start += STRIDE
    return starts


def characters(texts: list[str]) -> np.ndarray:
    """(windows, WINDOW) numbers: ASCII as it is, other letters 1, padding 0."""
    out = np.zeros((len(texts), WINDOW), np.int64)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        row[:len(codes)] = np.where(codes < 128, codes, 1)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SpanTagger:
    """BiLSTM-CRF over characters; tag 0 is outside, tag k is KINDS[k - 1]."""

    def __init__(self, hidden: int = 16, dim: int = 8, seed: int = 11):
        rng = np.random.default_rng(seed)
        tags = len(KINDS) + 1
        self.hidden = hidden
        draw = lambda *shape: rng.normal(0, 0.25, shape).astype(np.float32)  # noise breaks the symmetry of units
        self.weights = {"embed": draw(128, dim), "out": draw(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32),
                        "moves": np.zeros((tags, tags), np.float32)}
        for side in ("forward", "backward"):
            self.weights[side] = draw(dim + hidden, 4 * hidden)
            self.weights[side + "_bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)

    def run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, batch, hidden) of one direction and what its gradient needs."""
        w, bias, h = self.weights[side], self.weights[side + "_bias"], self.hidden
        steps, batch = x.shape[:2]
        own, cell = np.zeros((batch, h), np.float32), np.zeros((batch, h), np.float32)
        inputs = x @ w[:-h] + bias
        out, kept = np.empty((steps, batch, h), np.float32), []
        for t in range(steps) if side == "forward" else range(steps - 1, -1, -1):
            z = inputs[t] + own @ w[-h:]
            gates, new = sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            i, f, o = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            before, last = cell, own
            cell = f * cell + i * new
            squashed = np.tanh(cell)
            own = out[t] = o * squashed
            kept.append((t, i, f, o, new, before, squashed, last))
        return out, kept

    def emissions(self, chars: np.ndarray):
        x = self.weights["embed"][chars.T]
        ahead, back = self.run(x, "forward"), self.run(x, "backward")
        states = np.concatenate([ahead[0], back[0]], 2)
        return states @ self.weights["out"] + self.weights["out_bias"], (x, states, ahead[1], back[1])

    def tags(self, chars: np.ndarray) -> np.ndarray:
        """The best tag path of every window (Viterbi)."""
        scores, _ = self.emissions(chars)
        best, came = scores[0], []
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.weights["moves"]
            came.append(paths.argmax(1))
            best = paths.max(1) + scores[t]
        path = [best.argmax(1)]
        for step in reversed(came):
            path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
        return np.array(path[::-1]).T

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the negative log-likelihood of `tags`, averaged over windows."""
        w, h = self.weights, self.hidden
        scores, (x, states, ahead, back) = self.emissions(chars)
        scores, moves, steps, batch = scores.astype(float), w["moves"].astype(float), len(scores), len(chars)

        def total(a, axis):
            top = a.max(axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis))

        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            alpha.append(total(alpha[-1][:, :, None] + moves, 1) + scores[t])
        for t in range(steps - 1, 0, -1):
            beta.append(total(moves + (scores[t] + beta[-1])[:, None, :], 2))
        beta = beta[::-1]
        norm = total(alpha[-1], 1)
        error = np.exp(np.array(alpha) + np.array(beta) - norm[:, None])
        error[np.arange(steps)[:, None], np.arange(batch), tags.T] -= 1
        grads = {"moves": np.zeros_like(moves)}
        for t in range(1, steps):
            pair = alpha[t - 1][:, :, None] + moves + (scores[t] + beta[t])[:, None, :] - norm[:, None, None]
            grads["moves"] += np.exp(pair).sum(0)
        np.subtract.at(grads["moves"], (tags[:, :-1], tags[:, 1:]), 1)
        error = error.astype(np.float32)
        grads["out"] = np.tensordot(states, error, ((0, 1), (0, 1)))
        grads["out_bias"] = error.sum((0, 1))
        down, dx = error @ w["out"].T, np.zeros_like(x)
        for side, kept, part in (("forward", ahead, down[:, :, :h]), ("backward", back, down[:, :, h:])):
            grads[side], grads[side + "_bias"] = np.zeros_like(w[side]), np.zeros_like(w[side + "_bias"])
            dh, dc = np.zeros((batch, h), np.float32), np.zeros((batch, h), np.float32)
            for t, i, f, o, new, before, squashed, last in reversed(kept):
                dh = dh + part[t]
                dc = dc + dh * o * (1 - squashed ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                     dc * i * (1 - new ** 2)], 1)
                grads[side] += np.concatenate([x[t], last], 1).T @ dz
                grads[side + "_bias"] += dz.sum(0)
                both = dz @ w[side].T
                dx[t] += both[:, :-h]
                dh, dc = both[:, -h:], dc * f
        grads["embed"] = np.zeros_like(w["embed"])
        np.add.at(grads["embed"], chars.T, dx)
        return {k: g / batch for k, g in grads.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 600, rate: float = 0.02, seed: int = 11) -> SpanTagger:
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(len(chars), size=48)
            for k, g in self.gradients(chars[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[k] -= (rate * (1.02 - step / steps) * move).astype(np.float32)
        return self


def labelled_windows(text: str, spans: list[Span]) -> tuple[list[str], np.ndarray]:
    """The windows of a text and the tags that `spans` give their characters."""
    tags = np.zeros(len(text) + WINDOW, np.int64)
    for kind, start, end in spans:
        tags[start:end] = KINDS.index(kind) + 1
    starts = windows(text)
    return [text[s:s + WINDOW] for s in starts], np.array([tags[s:s + WINDOW] for s in starts], np.int64).reshape(-1, WINDOW)


def train_tagger(texts: list[str], spans: list[list[Span]], max_windows: int = 4000) -> SpanTagger:
    """Train on the windows of labelled texts, at most `max_windows` of them."""
    found = [labelled_windows(t, s) for t, s in zip(texts, spans, strict=True)]
    chars = characters([w for own, _ in found for w in own])
    tags = np.concatenate([t for _, t in found]) if found else np.zeros((0, WINDOW), np.int64)
    pick = np.random.default_rng(1).permutation(len(chars))[:max_windows]
    return SpanTagger().fit(chars[pick], tags[pick]) if len(pick) else SpanTagger()


def tagged_spans(tagger: SpanTagger, texts: list[str], most: int = 2048) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Where windows overlap, a character takes its tag from the window in which it
    lies farther from an edge.
    """
    found: list[list[Span]] = [[] for _ in texts]
    places = [(i, s) for i, t in enumerate(texts) for s in windows(t)]
    known = None
    for at in range(0, len(places), most):
        part = places[at:at + most]
        tags = tagger.tags(characters([texts[i][s:s + WINDOW] for i, s in part]))
        for (i, start), own in zip(part, tags, strict=True):
            if known and known[0] == i and start < known[1] + len(known[2]):
                shared = known[1] + len(known[2]) - start
                cut = shared // 2
                known = (i, known[1], np.concatenate([known[2][:len(known[2]) - shared + cut], own[cut:]]))
            else:
                close(known, found, texts)
                known = (i, start, own)
    close(known, found, texts)
    return found


def close(known, found: list[list[Span]], texts: list[str]) -> None:
    """Turn the reconciled tags of one stretch into spans."""
    if known is None:
        return
    i, start, tags = known
    tags = tags[:len(texts[i]) - start]
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for a, b in zip(edges, edges[1:], strict=False):
        if tags[a]:
            found[i].append((KINDS[tags[a] - 1], start + int(a), start + int(b)))


def cards_within(text: str, start: int, end: int) -> Iterator[Span]:
    """Cards in or around tagged digits: whole groups of digits that pass the Luhn check together, 16 digits preferred."""
    low, high = max(0, start - LONGEST_CARD), min(len(text), end + LONGEST_CARD)
    groups = [m.span() for m in DIGITS.finditer(text, low, high) if m.end() < high or high == len(text)]
    free = 0
    for i, (first, _) in enumerate(groups):
        if first < free:
            continue
        digits, last, able = "", first, []
        for a, b in groups[i:i + 19]:
            if len(digits) + b - a > 19 or text[last:a] not in ("", " ", "-"):
                break
            digits, last = digits + text[a:b], b
            if len(digits) >= 14 and luhn(digits):
                able.append((abs(len(digits) - 16), b))
        if able:
            free = min(able)[1]
            if first < end and free > start:
                yield "card", first, free


def exact_spans(kind: str, start: int, end: int, text: str) -> list[Span]:
    """What a tagged stretch holds, cut to the exact form of its kind; nothing if it cannot be that."""
    if kind == "card":
        return list(cards_within(text, start, end))
    if kind == "phone":
        near = LOCAL_PHONE.finditer(text, max(0, start - 5), min(len(text), end + 20))
        return [(kind, *m.span()) for m in near if m.start() < end and m.end() > start]
    return [(k, start + s, start + e) for k, s, e in pattern_spans(text[start:end]) if (k, s, e) == (kind, 0, end - start)]


def merged(base: list[Span], more: list[Span], text: str) -> list[Span]:
    """All of `base`, and the exact spans of `more` that touch none of it."""
    every = list(base)
    for tagged in more:
        for kind, start, end in exact_spans(*tagged, text):
            if all(end <= s or start >= e for _, s, e in every):
                every.append((kind, start, end))
    return ordered(every)


def mask(text: str | None, spans: list[Span]) -> str | None:
    """`text` with every span replaced by its kind; of overlapping spans the first one's kind."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def made_up_texts(count: int, seed: int = 5) -> tuple[list[str], list[list[Span]]]:
    """Made-up texts with data that the fixed patterns lose, and with numbers that are no personal data; and their spans."""
    rng = np.random.default_rng(seed)

    def number(length: int) -> str:
        return "".join(map(str, rng.integers(10, size=length)))

    def words() -> str:
        return " ".join("".join(rng.choice([*"abcdefghilmnoprstuvé"], int(rng.integers(2, 9)))) for _ in range(int(rng.integers(1, 5))))

    def card() -> tuple[str, str]:
        body = number(15)
        digits = next(body + d for d in "0123456789" if luhn(body + d))
        return "card", str(rng.choice(["", " ", "-"])).join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone() -> tuple[str, str]:
        a, b, c = number(3), number(3), number(4)
        return "phone", str(rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}"]))

    shapes = [lambda: [card(), ("", f" {number(2)}/{number(2)}")], lambda: [card(), ("", f" {number(3)}")],
              lambda: [card(), ("", " "), card()], lambda: [phone()], lambda: [phone()],
              lambda: [("", f"20{number(2)}-0{number(1)}-1{number(1)} 1{number(1)}:{number(2)}:{number(2)}")],
              lambda: [("", "".join(rng.choice([*"0123456789abcdef"], 40)))], lambda: [("", number(int(rng.integers(4, 13))))]]
    texts, spans = [], []
    for i in range(count):
        text, own = words() + " ", []
        for kind, part in shapes[i % len(shapes)]():
            if kind:
                own.append((kind, len(text), len(text) + len(part)))
            text += part
        texts.append(f"{text} {words()}")
        spans.append(own)
    return texts, spans


def fit_tagger(docs: DataFrame, text: str = "text", max_texts: int = 2000, made_up: int = 2000) -> SpanTagger:
    """Train a tagger on at most `max_texts` texts, labelled by the fixed patterns and chosen by hash, and on `made_up` texts."""
    able = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("@|[0-9]{4}"))
    chosen = able.select(F.xxhash64("text").alias("h")).distinct().orderBy("h").limit(max_texts)
    texts = able.join(F.broadcast(chosen), F.xxhash64("text") == F.col("h")).select("text").distinct()
    sample = sorted(r["text"] for r in texts.toLocalIterator())
    more, spans = made_up_texts(made_up)
    return train_tagger([*sample, *more], [*map(pattern_spans, sample), *spans])


def find_personal_data(docs: DataFrame, tagger: SpanTagger, text: str = "text") -> DataFrame:
    """Add `base` and `spans` to `docs`, arrays of (kind, start, end) in code points, and the `masked` text.

    `base` holds the fixed patterns' spans, `spans` these and what the tagger
    adds.  `masked` has every span replaced by its kind in square brackets.  Null
    and empty texts have no spans and stay as they are.  Whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    one = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {one}, spans {one}, masked string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            base = [pattern_spans(t) for t in texts]
            every = [merged(b, m, t) for b, m, t in zip(base, tagged_spans(shared.value, texts), texts, strict=True)]
            rows = [[[{"kind": k, "start": s, "end": e} for k, s, e in x] for x in side] for side in (base, every)]
            yield pd.DataFrame({"base": pd.Series(rows[0], dtype=object), "spans": pd.Series(rows[1], dtype=object),
                                "masked": pd.Series([mask(t, own) for t, own in zip(batch, every, strict=True)], dtype=object)})

    kept = [c for c in docs.columns if c not in ("base", "spans", "masked")]
    return docs.select(*kept, found(F.col(text)).alias("found")).select(*kept, "found.*")
