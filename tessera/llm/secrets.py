"""Secrets in texts: known forms by pattern, others by a conditional random field.

Three patterns find assignments, access keys and long hexadecimal strings.  A
linear-chain conditional random field tags every token of every text as the
beginning, the inside or the outside of a secret, from the token's shape, the
words around it and what the whole text is like; Viterbi finds the best tags.

The field learns from a bounded sample of passages of the texts themselves, with
invented secrets and harmless look-alikes planted in them, so that it also learns
forms that the patterns miss.
"""

from __future__ import annotations

import bisect
import random
import re
import string
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T


class Span(NamedTuple):
    start: int
    end: int
    kind: str


# Each kind: what to look for, the group whose length counts, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
ORDER = [*KINDS, "field"]
# A text without a match of this holds none of the three kinds.
MAYBE_KNOWN = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE = "\"'`.,;:!?()[]{}<>"
QUOTES = EDGE[:3]
# The form of a token: letters and digits are all alike, marks stay.
FORM = defaultdict(lambda: "é", {ord(ch): "A" if ch.isupper() else "a" if ch.isalpha() else "0" if ch.isdigit() else ch
                                 for ch in map(chr, range(128))})
LABELS = 3  # outside, begin, inside
FEATURES = 1 << 12
WINDOW = 16  # tokens of a passage to learn from
SLICE_BYTES = 1 << 23  # texts whose words are scored at once
SCORED_WORDS = 1 << 13  # words whose features are held at once
TAGGED_WORDS = 1 << 17  # tokens tagged at once, or those of one text
KNOWN_FORMS = 100_000  # forms of tokens that a task remembers

# What invented secrets follow in prose and in settings.
CUES = ["password is", "passphrase is", "passphrase", "credentials are", "login with", "access code", "secret phrase is",
        "Bearer", "pin is", "unlock it with", "private key"]
KEYS = ["pwd", "pass", "passphrase", "credential", "auth", "auth_key", "access_code", "private_key", "client_key",
        "pin_code", "signing_key", "db_pass"]


def known_secrets(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that are long enough, by start."""
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "hex":  # maximal runs of hex digits, the short ones skipped by the pattern itself
            pattern = re.compile(r"(?<![0-9a-f])[0-9a-f]{%d,}" % least)
        found += [Span(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s.start, ORDER.index(s.kind)))


def numbered(*names: str) -> list[int]:
    """The features of these names; the first three are left to the kinds of texts."""
    return [zlib.crc32(n.encode("utf-8", "surrogatepass")) % (FEATURES - LABELS) + LABELS for n in names]


def value_features(form: str, quotes: str) -> list[int]:
    """Features of a token by the form of its value: ten for itself, and one for the token before it."""
    n, parts = max(1, len(form)), len(re.findall("A+|a+|0+|[^Aa0]+", form))
    marks = "".join(sorted(set(re.findall("[!-/:-@_]", form.replace("0", "")))))
    kinds = "".join(k for k in "Aa0é" if k in form) + "-" * bool(marks)
    size = min(n, 48) // 4
    return numbered("bias", f"size:{size}", f"kinds:{kinds}", f"kinds:{kinds}:{size}", f"parts:{min(parts, 12)}",
                    f"mixed:{8 * parts // n}", f"digits:{5 * form.count('0') // n}", "marks:" + marks, "quotes:" + quotes,
                    f"mostly-marks:{2 * len(re.findall('[!-/:-@_]', form.replace('0', ''))) > n}", "after:" + kinds)


def word_features(word: str, forms: dict[tuple[str, str], array]) -> list[int]:
    """Hashed features of a token: 2 for the token after it, 1 for the second after it, 1 for the one before, the rest its own.

    ``forms`` keeps the features of values that look alike.
    """
    core = word.strip(EDGE)
    name, _, value = core.rpartition("=" if "=" in core else ":")
    form = value.strip(EDGE).translate(FORM), f"{word[:1] in QUOTES}{word.rstrip(',;')[-1:] in QUOTES}"
    if form not in forms:
        forms[form] = array("h", value_features(*form))
    *own, after = forms[form]
    cue = core.lower()
    if not cue.isalpha():
        cue = re.sub("[^a-z]", "", cue)
    return [*numbered("before:" + cue, "mark:" + word[-1:] * (not word[-1:].isalnum()), "second:" + cue), after,
            *own, *numbered("name:" + re.sub("[^a-z]", "", name.lower()))]


def text_kinds(texts: pa.Array) -> np.ndarray:
    """The feature of every text: whether it looks like prose (0), settings (1) or code (2)."""
    marks = sum(pc.count_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in "={;")
    size = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return np.where(200 * marks <= size, 0, np.where(50 * marks <= size, 1, 2))


class Field(NamedTuple):
    """Weights of the random field: per feature and label, and between neighbouring labels."""
    emit: np.ndarray
    move: np.ndarray


def best_tags(scores: np.ndarray, move: np.ndarray) -> list[int]:
    """Viterbi: the best labels of a run, with an outside token before and after it."""
    path, back = move[0] + scores[0], []
    for score in scores[1:]:
        options = path[:, None] + move
        back.append(options.argmax(axis=0))
        path = options.max(axis=0) + score
    tags = [int((path + move[:, 0]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def word_scores(words: list[str], emit: np.ndarray, forms: dict) -> np.ndarray:
    """What each word adds to the scores of the token after it, the second after it, the one before it, and itself."""
    scores = np.empty((len(words), 4, LABELS))
    for at in range(0, len(words), SCORED_WORDS):
        features = np.array([word_features(w, forms) for w in words[at:at + SCORED_WORDS]], np.int32)
        scores[at:at + SCORED_WORDS] = np.stack([emit[features[:, :2]].sum(axis=1), emit[features[:, 2]],
                                                 emit[features[:, 3]], emit[features[:, 4:]].sum(axis=1)], axis=1)
    return scores


def tagged_words(texts: pa.Array, field: Field, forms: dict) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Position of each text with secrets, and the first and last word of each.

    Where a token's score for outside leads by more than any neighbours can make
    up for, the best path is outside there.  So Viterbi runs over the stretches
    between such tokens only, with the same result.
    """
    lists = pc.ascii_split_whitespace(texts)
    words, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(real).dictionary_encode(), text[real.to_numpy(zero_copy_only=False)]
    if not len(text):
        return
    distinct = [*words.dictionary.to_pylist(), ""]
    if len(forms) > KNOWN_FORMS:
        forms.clear()
    table, at = word_scores(distinct, field.emit, forms), words.indices.to_numpy()
    del distinct, lists, words
    kinds = field.emit[text_kinds(texts)]  # the first three features are the kinds of texts
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    parts = starts[np.r_[True, np.diff(starts // TAGGED_WORDS) > 0]]
    for start, end in zip(parts, [*parts[1:], len(text)]):
        yield from tagged_part(at[start:end], text[start:end], table, kinds, field.move)


def tagged_part(at: np.ndarray, text: np.ndarray, table: np.ndarray, kinds: np.ndarray,
                move: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """``tagged_words`` for the tokens of some whole texts: the word of each (``at``) and its text."""
    none = len(table) - 1
    first = np.r_[True, text[1:] != text[:-1]]
    before = np.where(first, none, np.r_[none, at[:-1]])
    second = np.where(first, none, np.r_[none, before[:-1]])
    after = np.where(np.r_[first[1:], True], none, np.r_[at[1:], none])
    scores = table[before, 0] + table[second, 1] + table[after, 2] + table[at, 3] + kinds[text]
    most = max(move[a, x] + move[x, b] - move[a, 0] - move[0, b] for a in range(3) for x in (1, 2) for b in range(3))
    open_words = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(axis=1) <= most)
    if not len(open_words):
        return
    cuts = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(text[open_words]) > 0)) + 1
    found: dict[int, list[tuple[int, int]]] = {}
    for run in np.split(open_words, cuts):
        row, tags, i = int(text[run[0]]), best_tags(scores[run], move), 0
        start = np.searchsorted(text, row)
        while i < len(tags):
            j = i + 1
            if tags[i]:
                while j < len(tags) and tags[j] == 2:
                    j += 1
                found.setdefault(row, []).append((int(run[i] - start), int(run[j - 1] - start)))
            i = j
    yield from found.items()


def trimmed(text: str, start: int, end: int) -> Span:
    """A span of the field without quotes and punctuation at its edges."""
    while start < end and text[start] in EDGE:
        start += 1
    while end > start and text[end - 1] in EDGE:
        end -= 1
    return Span(start, end, "field")


def tagged_secrets(texts: pa.Array, field: Field, forms: dict) -> dict[int, list[Span]]:
    """The spans that the field finds, by position of their text."""
    found: dict[int, list[Span]] = {}
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1):
        if len(part):
            for i, places in tagged_words(texts.slice(part[0], len(part)), field, forms):
                text = texts[int(part[0]) + i].as_py()
                words = [m.span() for m in WORD.finditer(text)]
                spans = [trimmed(text, words[a][0], words[b][1]) for a, b in places]
                found[int(part[0]) + i] = [s for s in spans if s.start < s.end]
    return found


def together(known: list[Span], tagged: list[Span]) -> list[Span]:
    """All known secrets, and the field's spans that touch none of them."""
    cover, last = [], 0  # known spans merged, so that each tagged one meets its neighbours only
    for span in known:
        if cover and span.start < last:
            last = cover[-1][1] = max(last, span.end)
        else:
            cover.append([span.start, span.end])
            last = span.end
    starts = [c[0] for c in cover]
    free = []
    for span in tagged:
        i = bisect.bisect_left(starts, span.end)
        if not i or cover[i - 1][1] <= span.start:
            free.append(span)
    return sorted([*known, *free], key=lambda s: (s.start, ORDER.index(s.kind)))


def find_secrets(text: str, field: Field | None) -> list[Span]:
    """All secrets of one text."""
    tagged = {} if field is None else tagged_secrets(pa.array([text]), field, {})
    return together(known_secrets(text), tagged.get(0, []))


def invented_secret(rng: random.Random, words: list[str]) -> tuple[list[str], list[str]]:
    """The words before a made-up secret, and its own: random characters, or ``words`` joined to a passphrase."""
    value = "".join(rng.choices(rng.choice([
        string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.hexdigits[:16],
        string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "!#$%&*-_@"]), k=rng.randint(10, 44)))
    form = rng.randrange(6)
    if form < 2 and len(words) > 2:
        value = rng.choice("-._").join(re.sub(r"\W", "", w).lower() or "x" for w in rng.sample(words, 3))
    elif form == 2:
        value = f"{rng.choice(['sk', 'pk', 'key', 'ghx', 'live'])}{rng.choice('-_')}{value}"
    if rng.random() < 0.4:
        return rng.choice(CUES).split(), [value + rng.choice(["", "", ".", ","])]
    key = rng.choice(KEYS)
    key, quote = (key.upper() if rng.random() < 0.3 else key), rng.choice(["", '"'])
    return ([], [f"{key}={quote}{value}{quote}"]) if rng.random() < 0.5 else ([f"{quote}{key}{quote}:"], [quote + value + quote])


def look_alike(rng: random.Random, words: list[str]) -> list[str]:
    """Made-up words that resemble a secret but are none."""
    a, b, c = (rng.choice(words) if words else "x" for _ in range(3))
    n = rng.randint(1, 10 ** rng.randint(1, 15))
    return rng.choice([
        f"20{n % 90 + 10}-0{n % 9 + 1}-1{n % 9}T1{n % 9}:2{n % 9}:00Z", f"+{n % 99} (555) 555-{n % 9000 + 1000}", f"{n}",
        f"v{n % 9}.{n % 7}.{n % 5}-beta", f"https://{a}.example/{b}-{c}/{n}?id={n}&page=2", f"{a}.{n}@mail.example.com",
        f"{a}={b}", f"{a}_{b}={n}", f"{a}: {b}", f'"{a}": "{b}"', f"{a}-{b}-{c}", f"{a}_{b}_{c}", f"/{a}/{b}/{c}{n % 99}.txt",
        f"{rng.choice(CUES)} {a} {b}", f"10.{n % 256}.{n % 251}.{n % 241}", f"{a}({b}[{n % 10}]);", f"{a}{b.title()}{c.title()}",
    ]).split()


def passage(text: str) -> tuple[list[int], list[list[int]]]:
    """Labels and features of a few neighbouring tokens of ``text``, made-up ones among them.

    What the patterns know is labelled as secret too.  A hash of the text decides
    where the passage starts and what is planted, so it is always the same.
    """
    rng = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    start = rng.randrange(len(text) + 1)
    if rng.random() < 0.5:  # half of the passages begin near a token that is not plain
        odd = re.compile("[0-9=_{@]").search(text, start)
        start = max(0, odd.start() - 40) if odd else start
    start = next((m.end() for m in WORD.finditer(text, start)), 0) if start else 0
    words = [m for _, m in zip(range(WINDOW // 2), WORD.finditer(text, start))]
    spans = known_secrets(text[start:words[-1].end()]) if words else []
    tokens, last = [], None
    for m in words:
        hit = next((s for s in spans if s.start + start < m.end() and m.start() < s.end + start), None)
        tokens.append((m[0], 0 if hit is None else 2 if hit is last else 1))
        last = hit
    plain, at = [m[0] for m in words if m[0].isalpha()], rng.randint(0, len(tokens))
    if at < len(tokens) and tokens[at][1] == 2:
        at = len(tokens)
    if rng.random() < 0.5:
        before, secret = invented_secret(rng, plain)
        planted = [*((w, 0) for w in before), *((w, 1 + (i > 0)) for i, w in enumerate(secret))]
    else:
        planted = [(w, 0) for w in look_alike(rng, plain)]
    tokens[at:at] = planted
    kind = int(text_kinds(pa.array([text]))[0])
    parts = [word_features(w, {}) for w in ["", "", *(w for w, _ in tokens), ""]]
    return [label for _, label in tokens], [
        [*parts[i - 1][:2], parts[i - 2][2], parts[i + 1][3], *parts[i][4:], kind] for i in range(2, len(parts) - 1)]


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_field(examples: list[tuple[list[int], list[list[int]]]], steps: int = 100, decay: float = 1e-3) -> Field:
    """Weights of greatest conditional likelihood, by forward-backward over all runs at once."""
    emit, move = np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS))
    if not examples:
        return Field(emit - [0.0, 5.0, 5.0], move)
    longest, n = max(len(labels) for labels, _ in examples), len(examples)
    there = np.zeros((n, longest), bool)
    gold = np.zeros((n, longest, LABELS))
    feature = np.zeros((n, longest, len(examples[0][1][0])), np.int64)
    for i, (labels, rows) in enumerate(examples):
        there[i, :len(labels)] = True
        gold[i, np.arange(len(labels)), labels] = 1
        feature[i, :len(labels)] = rows
    flat, size = feature[there], int(there.sum())
    gold_labels = np.where(there, gold.argmax(axis=2), 0)
    edges = np.zeros((LABELS, LABELS))
    padded = np.pad(gold_labels, ((0, 0), (1, 1)))
    np.add.at(edges, (padded[:, :-1], padded[:, 1:]), 1)
    edges[0, 0] -= n * (longest + 1) - size - n  # places beyond a run's end
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (emit, move)]
    for step in range(1, steps + 1):
        scores = np.zeros((n, longest, LABELS))
        scores[there] = emit[flat].sum(axis=1)
        # Beyond its end a run stays outside at no cost.
        outside = np.array([0.0, -1e9, -1e9])
        free = np.full((LABELS, LABELS), -1e9)
        free[0, 0] = 0.0
        moves = [np.where(there[:, t, None, None], move, np.where(there[:, t - 1, None, None] if t else True, move, free))
                 for t in range(longest)]
        scores = np.where(there[..., None], scores, outside)
        forward = [moves[0][:, 0] + scores[:, 0]]
        for t in range(1, longest):
            forward.append(_logsum(forward[-1][:, :, None] + moves[t], 1) + scores[:, t])
        last = np.where(there[:, -1, None], move[:, 0], free[:, 0])
        backward = [last]
        for t in range(longest - 1, 0, -1):
            backward.append(_logsum(moves[t] + (scores[:, t] + backward[-1])[:, None, :], 2))
        backward.reverse()
        total = _logsum(forward[-1] + last, 1)
        expected = np.zeros((LABELS, LABELS))
        chance = np.stack([np.exp(f + b - total[:, None]) for f, b in zip(forward, backward)], axis=1)
        expected[0] += chance[:, 0].sum(axis=0)
        for t in range(1, longest):
            both = forward[t - 1][:, :, None] + moves[t] + (scores[:, t] + backward[t])[:, None, :]
            used = there[:, t - 1]
            expected += np.exp(both - total[:, None, None])[used].sum(axis=0)
        expected[:, 0] += chance[there[:, -1], -1].sum(axis=0)
        error = (gold - chance)[there]
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(error[:, x], flat.shape[1]), FEATURES)
                          for x in range(LABELS)], axis=1)
        for weights, gradient, (m, v) in ((emit, slope, moments[0]), (move, edges - expected, moments[1])):
            gradient = gradient / n - decay * weights
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient ** 2 - v)
            weights += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Field(emit, move)


def train_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_texts: int = 4000) -> Field:
    """A field fitted on one passage of each of the ``max_texts`` texts of ``docs`` that come first by hash of their id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passage(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.list_(pa.int32())))], ["place", "labels", "features"])

    # Only ids are read to find the last hash that counts.
    place = F.xxhash64(id_col)
    last = docs.select(place.alias("place")).orderBy("place").limit(max_texts).agg(F.max("place")).first()[0]
    rows = (docs.where(place <= F.lit(last)).select(place.alias("place"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(read, "place long, labels array<int>, features array<array<int>>")
            .orderBy("place", "labels", "features").limit(max_texts).collect())
    return fit_field([(r.labels, r.features) for r in rows if r.labels])


def spans_of(texts: pa.Array, field: Field | None, forms: dict) -> Iterator[tuple[int, str, list[Span]]]:
    """The position, text and secrets of the texts that have any; ``forms`` keeps features between calls."""
    tagged = {} if field is None else tagged_secrets(texts, field, forms)
    known = set(np.flatnonzero(pc.match_substring_regex(texts, MAYBE_KNOWN).to_numpy(zero_copy_only=False)).tolist())
    for i in sorted(known | tagged.keys()):
        text = texts[i].as_py()
        if spans := together(known_secrets(text) if i in known else [], tagged.get(i, [])):
            yield i, text, spans


def scan_secrets(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, secrets`` per row of ``docs``: an array of start, end and kind in code points.

    A NULL text is empty.  Repeated rows are scanned and returned each.  Without a field only the known kinds are found.
    """
    sent = docs.sparkSession.sparkContext.broadcast(None if field is None else tuple(field))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms: dict = {}
        for batch in batches:
            found: list[list[dict]] = [[]] * batch.num_rows
            for i, _, spans in spans_of(batch.column(1), sent.value and Field(*sent.value), forms):
                found[i] = [s._asdict() for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField(
        "secrets", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                             T.StructField("kind", T.StringType())])))])
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(scan, schema))


def mask(text: str, spans: list[Span], by: str) -> str:
    """``text`` with every span, overlapping ones together, replaced by ``by``."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], by]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, field: Field | None, text_col: str = "text", by: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced; all other columns and texts as they came."""
    sent = docs.sparkSession.sparkContext.broadcast(None if field is None else tuple(field))
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms: dict = {}
        for batch in batches:
            texts = batch.column(place)
            found = {i: mask(text, spans, by) for i, text, spans in spans_of(
                pc.fill_null(texts, ""), sent.value and Field(*sent.value), forms)}
            if found:
                changed = np.zeros(batch.num_rows, bool)
                changed[list(found)] = True
                texts = pc.replace_with_mask(texts, pa.array(changed), pa.array(
                    [found[i] for i in sorted(found)], texts.type))
            yield pa.RecordBatch.from_arrays(
                [texts if i == place else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
