"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns with checks find what stands by itself. They take the longest match, so two
card numbers with a space between them look like one number that is too long, and both
are missed. They also miss what is written in another way, such as a phone number
without a plus sign. A character tagger, trained on what the patterns found and on the
same numbers written otherwise, splits such runs and finds such numbers. Its spans are
added where no pattern match lies, if they pass the check of their kind; those that do
not have the usual form must also be likely by the tagger's own reckoning.

All four kinds hold a digit or an at sign, so only the surroundings of those are
tagged, in overlapping windows. Each character takes its tag from the window in which
it lies furthest from the edges, and spans are read from the joined tags.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.llm.char_tagger import CharTagger, character_kinds
from sprig.llm.shingles import in_parts
from sprig.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STRIDE = 48
AROUND = 24
MAX_TRAINING_TEXTS = 6_000
MAX_TRAINING_WINDOWS = 3_000
TEXTS_AT_ONCE = 500
WINDOWS_AT_ONCE = 256  # the tagger needs about 0.1 MB for each
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": re.compile(_LOCAL + r"+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMERIC = re.compile(r"[0-9+][0-9 .()+-]*")
_MARK = re.compile(r"[0-9@]+")
_SEPARATED = re.compile(r"[0-9(+][0-9 .()/+-]*[0-9]")
_COUNTRY = re.compile(r"\+[0-9]{1,3}[ (-]+")
SURE = 0.9  # least probability of every tag of a span without the usual form

Span = tuple[int, int, int]  # start, position in KINDS, end


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes(kind: str, text: str) -> bool:
    """Whether a match is a plausible value of its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = [p.lstrip("0") for p in text.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def plausible(kind: str, text: str) -> bool:
    """Whether a text may be a card or phone number, whatever stands between its digits.

    A phone number needs something between them, as bare digits may count anything.
    """
    if kind not in ("card", "phone") or not _SEPARATED.fullmatch(text):
        return False
    return passes(kind, text) and (kind == "card" or not text.isdigit())


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Matches that pass their check, and those that do not; leftmost first for each kind."""
    good: list[Span] = []
    failed: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            good.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue  # too short for any kind
        for k, kind in enumerate(KINDS[1:], 1):
            for m in PATTERNS[kind].finditer(text, run.start(), run.end()):
                (good if passes(kind, m[0]) else failed).append((m.start(), k, m.end()))
    return sorted(good), failed


def windows_of(text: str) -> list[tuple[int, int, int]]:
    """Windows over everything near a digit or an at sign: start, and the part whose tags count."""
    regions: list[list[int]] = []
    for m in _MARK.finditer(text):
        low, high = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    found = []
    margin = (WINDOW - STRIDE) // 2
    for low, high in regions:
        start = low
        while True:
            last = start + WINDOW >= high
            found.append((start, low if start == low else start + margin, high if last else start + WINDOW - margin))
            if last:
                break
            start += STRIDE
    return found


def _window_kinds(text: str, start: int = 0) -> np.ndarray:
    part = character_kinds(text[start : start + WINDOW])
    return np.pad(part, (0, WINDOW - len(part)), constant_values=1)  # as if followed by line breaks


def _tags(spans: list[Span], size: int) -> np.ndarray:
    """0 outside, and for each kind one tag for the first character and one for the others."""
    tags = np.zeros(size, np.int64)
    for start, kind, end in spans:
        tags[start] = 2 * kind + 1
        tags[start + 1 : end] = 2 * kind + 2
    return tags


def _rewritten(kind: int, value: str) -> str:
    """A phone number without plus sign and country, or a card number in groups with dots between."""
    if KINDS[kind] == "phone":
        local = _COUNTRY.sub("", value)
        groups = re.findall("[0-9]+", local)
        if len(groups) < 2 or sum(map(len, groups)) < 9:
            return value
        return f"({groups[0]}) {'-'.join(groups[1:])}" if value[-1] in "02468" else "-".join(groups)
    if KINDS[kind] == "card":
        digits = re.sub("[^0-9]", "", value)
        return ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return value


def _written_otherwise(part: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """A window's text with its phone and card numbers rewritten, and where its spans then lie."""
    pieces, moved, end, size = [], [], 0, 0
    for a, k, b in spans:
        value = _rewritten(k, part[a:b])
        size += a - end
        pieces += [part[end:a], value]
        moved.append((size, k, size + len(value)))
        size, end = size + len(value), b
    return "".join([*pieces, part[end:]]), moved


def training_windows(text: str, other: str, other_kind: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Windows of a text with their tags, and whether they are rewritten; in every second one, ``other`` follows the first span.

    A window with phone or card numbers is preceded by one with these written in another way.
    Windows in which a match failed its check are left out: what they hold is not known.
    """
    good, failed = pattern_spans(text)
    flat: list[Span] = []
    for span in sorted(good, key=lambda s: (s[0], s[1] != 3)):  # a phone number may hold what looks like a card
        if not flat or span[0] >= flat[-1][2]:
            flat.append(span)
    for i, (start, _, _) in enumerate(windows_of(text)):
        end = start + WINDOW
        if any(a < end and b > start and not any(g[0] <= a and b <= g[2] for g in flat) for a, _, b in failed):
            continue
        inside = [(a - start, k, b - start) for a, k, b in flat if a >= start and b <= end]
        if any(a < end and b > start and not (a >= start and b <= end) for a, _, b in flat):
            continue
        part = text[start:end]
        if any(KINDS[k] in ("card", "phone") for _, k, _ in inside):
            again, moved = _written_otherwise(part, inside)
            yield _window_kinds(again), _tags(moved, max(len(again), WINDOW))[:WINDOW], True
        if inside and other and i % 2 == 0:
            cut = inside[0][2]
            added = (cut + 1, other_kind, cut + 1 + len(other))
            part = f"{part[:cut]} {other}{part[cut:]}"
            inside = [inside[0], added, *((a + len(other) + 1, k, b + len(other) + 1) for a, k, b in inside[1:])]
        size = max(len(part), WINDOW)
        yield _window_kinds(part), _tags(inside, size)[:WINDOW], False


def train_tagger(texts: list[str], steps: int = 240, seed: int = 5) -> CharTagger:
    """Train the tagger on the pattern matches in ``texts``, up to ``MAX_TRAINING_WINDOWS`` windows.

    A window is used as often as it takes to make about ``steps`` steps of 64 windows;
    the steps for rewritten windows come on top.
    """
    random = np.random.default_rng(seed)
    found = [(text[a:b], k) for text in texts for a, k, b in pattern_spans(text)[0] if b - a < WINDOW // 2]
    windows, tags, rewritten = [], [], 0
    for text in texts:
        other, kind = found[random.integers(len(found))] if found else ("", 0)
        for window, tag, again in training_windows(text, other, kind):
            if tag.any() or len(windows) % 4 == 0:
                windows.append(window)
                tags.append(tag)
                rewritten += again
        if len(windows) >= MAX_TRAINING_WINDOWS:
            break
    tagger = CharTagger.new(2 * len(KINDS) + 1)
    if windows:
        tagger.fit(np.array(windows), np.array(tags), rounds=-(-64 * steps // max(len(windows) - rewritten, 1)), seed=seed)
    return tagger


def _read_spans(tags: np.ndarray, start: int) -> list[Span]:
    """Spans in a stretch of joined tags."""
    kind = (tags + 1) // 2
    begins = (tags % 2 == 1) | (kind != np.concatenate([[0], kind[:-1]]))
    edges = np.append(np.flatnonzero(begins), len(tags))
    return [(start + int(a), int(kind[a]) - 1, start + int(b)) for a, b in zip(edges[:-1], edges[1:]) if kind[a]]


def personal_spans(texts: list[str], tagger: CharTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """Per text the spans that patterns found, and those that the tagger adds."""
    based = [pattern_spans(text)[0] for text in texts]
    places, kinds = [], []
    for i, text in enumerate(texts):
        for window in windows_of(text):
            places.append((i, *window))
            kinds.append(_window_kinds(text, window[0]))
    stretches: list[list[tuple[int, np.ndarray]]] = [[] for _ in texts]
    for low in range(0, len(kinds), WINDOWS_AT_ONCE):
        tags = tagger.decode(np.array(kinds[low : low + WINDOWS_AT_ONCE]))
        for (i, start, first, last), row in zip(places[low : low + WINDOWS_AT_ONCE], tags):
            part = row[first - start : last - start]
            if stretches[i] and stretches[i][-1][0] + len(stretches[i][-1][1]) == first:
                first, part = stretches[i][-1][0], np.concatenate([stretches[i].pop()[1], part])
            stretches[i].append((first, part))
    added: list[list[Span]] = [[] for _ in texts]
    unsure: list[tuple[int, Span]] = []
    for i, (text, base, joined) in enumerate(zip(texts, based, stretches)):
        for first, tags in joined:
            for a, k, b in _read_spans(tags, first):
                value = text[a:b]
                free = all(b <= s[0] or a >= s[2] for s in base)
                whole = not (text[a - 1 : a].isalnum() or text[b : b + 1].isalnum())
                if not (free and whole):
                    continue
                if PATTERNS[KINDS[k]].fullmatch(value) and passes(KINDS[k], value):
                    added[i].append((a, k, b))
                elif b - a <= WINDOW // 2 and plausible(KINDS[k], value):
                    unsure.append((i, (a, k, b)))
    for low in range(0, len(unsure), WINDOWS_AT_ONCE):
        part = unsure[low : low + WINDOWS_AT_ONCE]
        for (i, span), sure in zip(part, _likely([(texts[i], span) for i, span in part], tagger)):
            if sure:
                added[i].append(span)
    yield from zip(based, added)


def _likely(found: list[tuple[str, Span]], tagger: CharTagger) -> list[bool]:
    """Whether the tagger, with each span in the middle of a window, is sure of all its tags."""
    starts = [max(0, (a + b - WINDOW) // 2) for _, (a, _, b) in found]
    chances = tagger.probabilities(np.array([_window_kinds(text, start) for (text, _), start in zip(found, starts)]))
    return [
        bool(chance[np.arange(a - start, b - start), _tags([(0, k, b - a)], b - a)].min() >= SURE)
        for (_, (a, k, b)), start, chance in zip(found, starts, chances)
    ]


_SPAN = "array<struct<kind:string,start:long,end:long,added:boolean>>"


def find_personal_data(docs: DataFrame, tagger: CharTagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All personal data in every whole text: ``doc_id`` and ``spans``.

    A span has its kind, start and end in characters, and whether the tagger added it;
    spans are in order of start, then kind. Null and empty texts have none. Rows that
    repeat are searched each time, an empty table gives an empty result, and other
    columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch, TEXTS_AT_ONCE):
                texts = [t or "" for t in part["text"].to_pylist()]
                rows = [
                    [
                        {"kind": KINDS[k], "start": a, "end": b, "added": new}
                        for a, k, b, new in sorted([(*s, False) for s in base] + [(*s, True) for s in added])
                    ]
                    for base, added in personal_spans(texts, tagger)
                ]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(search, f"doc_id long, spans {_SPAN}")


def mask_personal_data(docs: DataFrame, tagger: CharTagger, text_column: str = "text") -> DataFrame:
    """Replace all personal data by its kind in brackets, such as ``[email]``; null texts stay null.

    A batch's texts are read and handed on some at a time, so no task holds all of them twice.
    """

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                given = batch.slice(low, TEXTS_AT_ONCE).to_pylist()
                texts, results = [t or "" for t in given], []
                for text, (base, added) in zip(texts, personal_spans(texts, tagger)):
                    parts, end = [], 0
                    for a, k, b in sorted([*base, *added]):
                        if a >= end:
                            parts += [text[end:a], f"[{KINDS[k]}]"]
                        end = max(end, b)
                    results.append("".join([*parts, text[end:]]))
                yield pa.array([r if t is not None else None for r, t in zip(results, given)], pa.string())

    return docs.withColumn(text_column, masked(F.col(text_column)))


def fit_personal_data(docs: DataFrame, text_column: str = "text", max_texts: int = MAX_TRAINING_TEXTS, seed: int = 5) -> CharTagger:
    """Train the tagger on a bounded sample: at most about ``max_texts`` passages of 400 characters.

    The passages surround the first digit or at sign of texts chosen by a hash.
    """
    marked = docs.select(F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9@]"))
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    total = docs.count()
    first = F.regexp_instr("text", F.lit("[0-9@]"))
    passage = F.col("text").substr(F.greatest(first - 200, F.lit(1)), F.lit(400))
    sample = marked.where(place < int(1_000_000 * min(1.0, max_texts / max(total, 1)))).select(passage.alias("passage"))
    return train_tagger(sorted(row.passage for row in sample.distinct().collect()))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_personal_data(docs))
    base = F.filter("spans", lambda s: ~s["added"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
