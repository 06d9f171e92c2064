"""Personal data in texts: patterns, and a character model that finds what they miss.

A bidirectional LSTM reads the characters around every digit and at sign, and
a CRF on top knows which labels follow each other. It is trained here, in numpy, on
spans that the patterns label, some of them respelt so that only their shape and
surroundings tell what they are. Texts are read in overlapping windows; each character takes its
label from the window that shows most of its surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.labelled import sample_texts

KINDS = ("email", "ip", "card", "phone")
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: An address after another one, and one that starts a run of its characters. If neither fits, no later start in the run does.
_NEXT_EMAIL, _FIRST_EMAIL = re.compile(_EMAIL), re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL)
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")

WINDOW, OVERLAP, MARGIN = 96, 48, 24
HIDDEN = 12
_N_TAGS = len(KINDS) + 1
_WINDOWS_AT_ONCE = 1024

#: Classes of characters: digits, letters and other characters are alike, marks that structure numbers and addresses are not.
_CLASSES = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", *"@.-+() _%/:,\n"]
_N_CLASSES = len(_CLASSES) + 2
_CLASS_OF = np.full(128, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _chars]] = _i


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str, first: int, last: int) -> Iterator[tuple[int, int]]:
    while found := _NEXT_EMAIL.match(text, first, last) or _FIRST_EMAIL.search(text, first, last):
        yield found.span()
        first = found.end()


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind, then start: what the patterns find, leftmost and without overlaps in a kind."""
    found, after = [], 0
    while (at := text.find("@", after)) >= 0:
        # An address never crosses a space or line feed.
        first = max(after, text.rfind(" ", after, at) + 1, text.rfind("\n", after, at) + 1)
        ends = [e for e in (text.find(" ", at), text.find("\n", at)) if e >= 0]
        after = min(ends, default=len(text))
        found += [(0, *span) for span in _emails(text, first, after)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _windows(text: str) -> list[tuple[int, int]]:
    """Windows that together cover every digit and at sign with some text around them."""
    regions: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        if regions and m.start() - regions[-1][1] <= MARGIN:
            regions[-1][1] = m.end()
        else:
            regions.append([m.start(), m.end()])
    found = []
    for first, last in regions:
        first, last = max(0, first - MARGIN), min(len(text), last + MARGIN)
        found += [(a, min(a + WINDOW, last)) for a in range(first, max(first + 1, last - OVERLAP), WINDOW - OVERLAP)]
    return found


def _classes(texts: list[str]) -> np.ndarray:
    """Character classes, a row per text, padded to the width of a window with a class of its own."""
    out = np.full((len(texts), WINDOW), _N_CLASSES - 1, np.uint8)
    for row, text in zip(out, texts):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        row[:len(codes)] = np.where(codes < 128, _CLASS_OF[np.minimum(codes, 127)], len(_CLASSES))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class SpanTagger:
    """Bidirectional LSTM over character classes with a CRF over the labels: none, or one of `KINDS`."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        self.p = {"out": random.normal(0, 0.2, (2 * HIDDEN, _N_TAGS)), "bias": np.zeros(_N_TAGS), "next": np.zeros((_N_TAGS, _N_TAGS))}
        for way in "fb":
            self.p["in" + way] = random.normal(0, 0.3, (_N_CLASSES, 4 * HIDDEN))
            self.p["in" + way][:, HIDDEN:2 * HIDDEN] += 1  # remember at first
            self.p["re" + way] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, way: str, keep: bool):
        n, steps = x.shape
        h = c = np.zeros((n, HIDDEN), np.float32)
        out, kept = np.zeros((steps, n, HIDDEN), np.float32), []
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            z = self.p["in" + way][x[:, t]] + h @ self.p["re" + way]
            gates, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            if keep:
                kept.append((t, h, before, i, f, o, g, squashed))
            h = out[t] = o * squashed
        return out, kept

    def _unread(self, x: np.ndarray, way: str, kept: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
        d_in, d_re = np.zeros_like(self.p["in" + way]), np.zeros_like(self.p["re" + way])
        d_h = d_c = np.zeros(d_out.shape[1:], np.float32)
        for t, h, before, i, f, o, g, squashed in reversed(kept):
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o),
                                  d_c * i * (1 - g**2)], axis=1)
            d_re += h.T @ d_z
            d_in += np.eye(_N_CLASSES, dtype=np.float32)[x[:, t]].T @ d_z
            d_h, d_c = d_z @ self.p["re" + way].T, d_c * f
        return {"in" + way: d_in, "re" + way: d_re}

    def _scores(self, x: np.ndarray, keep: bool = False):
        forward, backward = self._read(x, "f", keep), self._read(x, "b", keep)
        states = np.concatenate([forward[0], backward[0]], axis=2)
        return states @ self.p["out"] + self.p["bias"], states, forward[1], backward[1]

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the labels a character, and its gradients."""
        scores, states, kept_f, kept_b = self._scores(x, keep=True)
        steps, n, _ = scores.shape
        moves = self.p["next"]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves, axis=1)
        for t in range(steps - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(moves + (scores[t + 1] + behind[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        truth = np.eye(_N_TAGS, dtype=np.float32)[tags.T]
        d_scores = np.exp(ahead + behind - total[:, None]) - truth
        pairs = np.exp(ahead[:-1][..., :, None] + moves + (scores[1:] + behind[1:])[..., None, :] - total[:, None, None])
        d_moves = pairs.sum(axis=(0, 1)) - np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
        gold = (scores * truth).sum() + np.einsum("tni,ij,tnj->", truth[:-1], moves, truth[1:])
        d_states = d_scores @ self.p["out"].T
        found = {"out": np.einsum("tnh,tnk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1)), "next": d_moves}
        found |= self._unread(x, "f", kept_f, d_states[..., :HIDDEN]) | self._unread(x, "b", kept_b, d_states[..., HIDDEN:])
        return float(total.sum() - gold) / (n * steps), {k: v / (n * steps) for k, v in found.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 11) -> SpanTagger:
        random = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = random.integers(0, len(x), batch)
            _, gradients = self.gradients(x[some], tags[some])
            for k, g in gradients.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.p[k] -= (rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
        return self

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest labels of each row of character classes."""
        scores = self._scores(x)[0]
        best, came_from = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            each = best[:, :, None] + self.p["next"]
            came_from[t] = each.argmax(axis=1)
            best = each.max(axis=1) + scores[t]
        tags = np.zeros(x.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came_from[t][np.arange(len(x)), tags[:, t]]
        return tags


def _respelt(text: str, tags: np.ndarray, random: np.random.Generator) -> tuple[str, np.ndarray]:
    """A window in which a phone number may lack its plus sign, or its country code as well."""
    plus = text.find("+")
    if plus < 0 or tags[plus] != 1 + KINDS.index("phone") or random.random() < 0.5:
        return text, tags
    cut = plus + 1
    if random.random() < 0.5:
        while cut < len(text) and text[cut] in "0123456789 ":
            cut += 1
    return text[:plus] + text[cut:], np.delete(tags, slice(plus, cut))


def training_windows(texts: list[str], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and labels of all windows of the texts, labelled by the patterns."""
    random, windows, labels = np.random.default_rng(seed), [], []
    for text in texts:
        tags = np.zeros(len(text), np.int64)
        for kind, first, last in pattern_spans(text):
            tags[first:last] = kind + 1
        for first, last in _windows(text):
            piece, own = _respelt(text[first:last], tags[first:last], random)
            windows.append(piece)
            labels.append(np.pad(own, (0, WINDOW - len(own))))
    return _classes(windows), np.array(labels, np.int64).reshape(-1, WINDOW)


def model_spans(texts: list[str], tagger: SpanTagger) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of the spans that the model finds in each text, by start."""
    windows = [(i, *w) for i, text in enumerate(texts) for w in _windows(text)]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k in range(0, len(windows), _WINDOWS_AT_ONCE):
        some = windows[k:k + _WINDOWS_AT_ONCE]
        for j, tags in enumerate(tagger.tag(_classes([texts[i][a:b] for i, a, b in some])), k):
            i, first, last = windows[j]
            # Where windows overlap, each decides on the half that is further from its edge.
            own_first, own_last, spans = first, last, found[i]
            if j and windows[j - 1][0] == i and windows[j - 1][2] > first:
                own_first = (first + windows[j - 1][2]) // 2
            if j + 1 < len(windows) and windows[j + 1][0] == i and windows[j + 1][1] < last:
                own_last = (last + windows[j + 1][1]) // 2
            for at in (np.flatnonzero(tags[own_first - first:own_last - first]) + own_first).tolist():
                kind = int(tags[at - first]) - 1
                if spans and spans[-1][0] == kind and spans[-1][2] == at:
                    spans[-1] = (kind, spans[-1][1], at + 1)
                else:
                    spans.append((kind, at, at + 1))
    return found


def _added(text: str, base: list[tuple[int, int, int]], spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The model's spans that touch no span of the patterns and are long enough for their kind."""
    taken, added = sorted((a, b) for _, a, b in base), []
    for kind, first, last in spans:
        while first < last and text[first].isspace():
            first += 1
        while first < last and text[last - 1].isspace():
            last -= 1
        piece = text[first:last]
        whole = "@" in piece[1:-1] if kind == 0 else len(_digits(piece)) >= (4, 12, 7)[kind - 1]
        if whole and not any(a < last and first < b for a, b in taken):
            added.append((kind, first, last))
    return added


_SPANS = "array<struct<kind: string, start: long, end: long>>"


def _found(tagger: SpanTagger | None):
    def as_rows(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": first, "end": last} for kind, first, last in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = model_spans(texts, tagger) if tagger else [[] for _ in texts]
            added = [_added(*x) for x in zip(texts, base, more)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(map(as_rows, base)), row_type),
                                              pa.array(list(map(as_rows, added)), row_type)], ["id", "base", "added"])

    return run


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learn_from: int = 600) -> DataFrame:
    """Email addresses, IP addresses, card and phone numbers in every text.

    ``base`` has what the patterns find: by kind, then start. ``added`` has what the
    character model finds besides, such as phone numbers without a country code. Spans have
    ``kind``, ``start`` and ``end`` in code points, the end exclusive. The model is trained on at most
    `learn_from` texts in which the patterns find something likely, none of them very long; without
    any, it adds nothing.

    Returns one row per input row. Null and empty texts hold nothing. Rows that repeat an id are
    read each for itself. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    likely = rows.where(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]{13}|[0-9]\.[0-9]+\.[0-9]"))
    x, tags = training_windows(sample_texts(likely, "id", "text", learn_from))
    tagger = SpanTagger().fit(x, tags) if tags.any() else None
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_found(tagger), f"id {kind}, base {_SPANS}, added {_SPANS}").withColumnRenamed("id", id_col)
