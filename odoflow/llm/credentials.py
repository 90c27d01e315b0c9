"""Finds credentials in texts, and links the parts of credentials that come in several.

Passwords, access keys and long hexadecimal strings are reported wherever they
stand. Three weaker kinds say little alone: random-looking strings, account
names and endpoints. They are reported only where parts that complete each
other lie in the same scope, the text up to ``SCOPE`` characters away.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SCOPE = 300

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# Each match of ASSIGN begins with one of these, in either case.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
                    r"[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
ACCOUNT = re.compile(r"""(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,}""",
                     re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"""(?:[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,})""",
                      re.ASCII)
KINDS = ("assign", "access", "hex", "random", "account", "endpoint")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def _near(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``spans`` with one of ``others`` within SCOPE characters; both are sorted and free of overlaps."""
    ends = [end for _, end in others]
    found = []
    for start, end in spans:
        i = bisect_left(ends, start - SCOPE)
        if i < len(others) and others[i][0] <= end + SCOPE:
            found.append((start, end))
    return found


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every credential part to report, sorted."""
    folded = text.lower()
    assigns = ASSIGN.finditer(text) if any(word in folded for word in ASSIGN_WORDS) else ()
    base = [[m.span() for m in assigns if len(m[2]) >= 6],
            [m.span() for m in ACCESS.finditer(text)], [m.span() for m in HEX.finditer(text)]]
    taken = sorted(span for spans in base for span in spans)
    ends = [end for _, end in taken]

    def free(pattern: re.Pattern) -> list[tuple[int, int]]:
        spans = [m.span() for m in pattern.finditer(text)]
        at = [bisect_left(ends, start + 1) for start, _ in spans]
        return [span for span, i in zip(spans, at) if i == len(taken) or taken[i][0] >= span[1]]

    randoms = free(RANDOM)
    # Without any secret there is nothing that accounts and endpoints could complete.
    accounts, endpoints = (free(ACCOUNT), free(ENDPOINT)) if base[0] or base[2] or randoms else ([], [])
    randoms = sorted({*_near(randoms, sorted(set(base[1] + accounts))), *_near(randoms, endpoints)})
    secrets = sorted(set(base[0] + base[2] + randoms))
    linked = [randoms, _near(accounts, secrets), _near(_near(endpoints, secrets), sorted(set(base[1] + accounts)))]
    return sorted((start, kind, end) for kind, spans in enumerate(base + linked) for start, end in spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each stretch of touching spans replaced by the first one's kind in brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _scan(batches):
    for batch in batches:
        redacted, spans, lengths = [], [], [0]
        for text in batch.column(batch.schema.get_field_index("text")).to_pylist():
            found = find_spans(text) if text else []
            redacted.append(redact(text, found) if found else text)
            spans += found
            lengths.append(len(spans))
        structs = pa.StructArray.from_arrays([
            pa.array([KINDS[kind] for _, kind, _ in spans], pa.string()), pa.array([s for s, _, _ in spans], pa.int32()),
            pa.array([e for _, _, e in spans], pa.int32())], ["kind", "start", "end"])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), structs), pa.array(redacted, pa.string())],
            [*batch.schema.names, "secrets", "redacted_text"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets`` (kind, start, end in characters, end exclusive) and ``redacted_text``.

    Spans are sorted by start, then by the order of ``KINDS``. Every row of
    ``docs(text, ...)`` is kept; a null text has no secrets and stays null.
    Columns that already have one of the two names are replaced.
    """
    docs = docs.drop("secrets", "redacted_text").withColumn("text", F.col("text").cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scan, f"{fields}, secrets {SPANS}, redacted_text string")
