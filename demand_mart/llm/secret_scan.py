"""Find secrets in texts: known forms by pattern, unknown ones by their entropy.

Unknown secrets are looked for in candidate strings, unbroken runs of the letters that keys
are written in. A window slides over each candidate, once for every character class that can
write it. The counts of the window's characters are updated by the one that enters and the
one that leaves, and so is the sum that its Shannon entropy follows from. Windows at or above
the threshold of their class are joined to spans. Known forms and strings on the allow-list are
cut out of a candidate first, and what is left of it is searched.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import fresh, map_rows, table

#: Kind, pattern, the group whose length counts, and the length it needs.
KNOWN_FORMS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 24
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
#: Character class, and the least entropy in bits of a window that only has its characters.
CLASSES = (
    (re.compile(r"[0-9A-F]{24,}"), 3.0),
    (re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 3.9),
)
#: Letters alone are only irregular if a window has this many capitals and as many small ones, unlike words and names.
EACH_CASE = 8
#: What looks random but is public: identifiers of the UUID form, digests named as such (in full), samples, alphabets.
ALLOWED = re.compile(
    r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    r"|sha1-[a-z0-9+/_-]{27}=?|sha256-[a-z0-9+/_-]{43}=?|sha384-[a-z0-9+/_-]{64}|sha512-[a-z0-9+/_-]{86}(?:==)?"
    r"|wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|example|abcdefghijklm(?:nopqrstuvwxyz)?|0123456789"
)


def entropy_windows(text: str, width: int = WINDOW) -> Iterator[float]:
    """The Shannon entropy in bits of each window of `width` characters."""
    log = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    counts: Counter = Counter(text[:width])
    total = sum(log[n] for n in counts.values())
    yield math.log2(width) - total / width
    for gone, new in zip(text, text[width:], strict=False):
        if gone != new:
            total -= log[counts[gone]] + log[counts[new]]
            counts[gone] -= 1
            counts[new] += 1
            total += log[counts[gone]] + log[counts[new]]
        yield math.log2(width) - total / width


def mixed(part: str) -> bool:
    """Whether letters are mixed with digits, or capitals with small letters."""
    digits = sum(c.isdigit() for c in part)
    capitals, small = sum(c.isupper() for c in part), sum(c.islower() for c in part)
    return capitals + small > 0 if digits else min(capitals, small) >= EACH_CASE


def entropy_spans(text: str) -> Iterator[tuple[int, int]]:
    """Spans of `text` that are as irregular as keys, in order and apart from each other."""
    for candidate in CANDIDATE.finditer(text):
        word = ALLOWED.sub(lambda m: " " * len(m[0]), candidate.group())
        marked = bytearray(len(word))
        for letters, least in CLASSES:
            for run in letters.finditer(word):
                for at, bits in enumerate(entropy_windows(run.group()), run.start()):
                    if bits >= least and mixed(word[at : at + WINDOW]):
                        marked[at : at + WINDOW] = b"\1" * WINDOW
        for span in re.finditer(b"\1+", bytes(marked)):
            yield candidate.start() + span.start(), candidate.start() + span.end()


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, index of its kind) of all secrets, in this order.

    Known forms keep their spans. Irregular strings are looked for in the text between them.
    """
    found = []
    for kind, (_, pattern, group, least) in enumerate(KNOWN_FORMS):
        if kind == 0 and ":" not in text and "=" not in text:
            continue
        found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    parts, done = [], 0
    for start, end, _ in sorted(found):
        if end > done:
            parts += [text[done:start], " " * (end - max(start, done))]
            done = end
    found += [(a, b, 3) for a, b in entropy_spans("".join(parts) + text[done:])]
    return sorted(found, key=lambda s: (s[0], s[2]))


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, the number of secrets of each form, and all their spans.

    Spans read kind:start:end, in code points, end exclusive. A null text has none. Every row
    gives a row, also one with a null or repeated id. Other columns aren't read.
    """

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        for row in texts:
            spans = find_secrets(row["text"] or "")
            base = [s for s in spans if s[2] < 3]
            counts = Counter(k for *_, k in spans)
            digest = hashlib.sha256(written(base).encode()).hexdigest()
            yield row["doc_id"], counts[0], counts[1], counts[2], digest, written(spans), counts[3]

    return map_rows(
        docs.select("doc_id", "text"),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
        "base_sha256 string, spans string, n_entropy long",
        rows,
    )


def redacted(text: str) -> str:
    """The text with each secret replaced by its kind in brackets."""
    out, done = [], 0
    for start, end, kind in find_secrets(text):
        if end > done:
            out += [text[done:start], f"[{KINDS[kind]}]" if start >= done else ""]
            done = end
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with its columns, secrets in the text replaced; n_chars follows the new text.

    Null texts stay null, and no row is dropped.
    """

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(redacted, na_action="ignore")

    (clean,) = fresh(docs, "clean")
    out = docs.withColumn(clean, redact("text")).withColumn("text", F.col(clean)).drop(clean)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents."""
    return scan_secrets(table(spark, root, "documents"))
