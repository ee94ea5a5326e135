"""Find credentials in texts, and confirm encoded ones by their structure.

Assignments, access key ids and long hexadecimal strings are reported as they match.
Other base64 or hexadecimal strings are reported only if their content proves what they
are: a signed token whose header names an algorithm, or key material whose nested
lengths add up.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import other_fields
from ridelake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "token", "key")
BASE_KINDS = KINDS[:3]
SPANS = "array<struct<kind:string,start:long,end:long>>"

ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
# Base64 of a sequence (30 8x ...), of an OpenSSH key and of the type name in a public key line.
ENCODED_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:MI|MC|MF|MH|MD|MG|ME|b3BlbnNzaC1rZXktdjE|AAAA)[A-Za-z0-9+/]{20,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements of which ``data`` consists, or None where their lengths do not add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            wide = size - 0x80
            if wide > 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def key_size(data: bytes) -> int:
    """How many of the first bytes of ``data`` encode a cryptographic key, or 0 where they hold none.

    A key is an ASN.1 key structure or length-prefixed SSH fields; what follows it is not looked at.
    """
    start = 15 if data.startswith(b"openssh-key-v1\0") else 0
    if data[start : start + 3] == b"\0\0\0":
        fields, at = [], start
        while at + 4 <= len(data):
            size = int.from_bytes(data[at : at + 4], "big")
            if at + 4 + size > len(data):
                break
            fields.append(data[at + 4 : at + 4 + size])
            at += 4 + size
        return at if len(fields) >= 2 and re.fullmatch(rb"[a-z][a-z0-9@.-]{2,40}", fields[0]) else 0
    if len(data) < 2 or data[0] != 0x30 or data[1] == 0x80:
        return 0
    wide = max(data[1] - 0x80, 0)
    head = 2 + wide
    size = head + (int.from_bytes(data[2:head], "big") if wide else data[1])
    if wide > 4 or size > len(data):
        return 0
    inner = _elements(data[head:size])
    if not inner or len(inner) < 2:
        return 0
    tags = [tag for tag, _ in inner]
    if all(tag == 0x02 for tag in tags):  # numbers only: an RSA or DSA key
        return size if max(len(value) for _, value in inner) >= 16 else 0
    algorithm = next((value for tag, value in inner if tag == 0x30), b"")
    named = bool(algorithm) and (_elements(algorithm) or [(0, b"")])[0][0] == 0x06
    return size if named and tags[-1] in (0x03, 0x04, 0xA0, 0xA1) or tags[:2] == [0x02, 0x04] else 0


def _key_span(found: re.Match) -> tuple[int, int] | None:
    """Where the key in a run of base64 lines lies; lines of text after it are not part of it."""
    letters = -(-4 * key_size(_decoded(found[0])) // 3)
    if not letters:
        return None
    for line in re.finditer(r"[A-Za-z0-9+/]+=*", found[0]):
        width = len(line[0].rstrip("="))
        if letters <= width:
            end = line.end() if letters == width else line.start() + letters
            return found.start(), found.start() + end
        letters -= width
    return found.span()


def is_signed_token(header: str) -> bool:
    """Whether the first part of a dotted token decodes to a header that names its algorithm."""
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _decoded(text: str) -> bytes:
    text = re.sub(r"[\r\n=]", "", text)
    try:
        return base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` in characters, by start and then in the order of ``KINDS``."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    for m in LONG_HEX.finditer(text):
        found.append(("hex", *m.span()))
        if m[0].startswith("30") and key_size(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            found.append(("key", *m.span()))
    if "ey" in text:
        found += [("token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[1])]
    found += [("key", *span) for m in ENCODED_KEY.finditer(text) if (span := _key_span(m))]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py() or "")] for text in batch.column("text")
        ]
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(spans, kind)], names=[*rest.schema.names, "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Replace ``text`` of ``docs`` by ``secrets``, the spans found in the whole text.

    Positions count characters, the end is exclusive.  A null or empty text has no spans;
    other columns are returned unchanged, one row per row.
    """
    docs = docs.drop("secrets")
    fields = other_fields(docs, "text")
    return docs.mapInArrow(_scan, ", ".join([*fields, f"secrets {SPANS}"]))


def span_list(spans: F.Column) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a checksum of those spans, and all spans as text."""
    spans = F.col("secrets")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of the ``documents`` table."""
    return secret_digest(read_table(spark, tables_dir, "documents"))
