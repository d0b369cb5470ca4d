"""Credential detection and redaction.

Matches of the three plaintext patterns are always reported. Encoded content is reported only after
decoding and structural validation, since most base64 in a corpus is images, digests and certificates.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, length

from feverline.llm.documents import document_id, map_texts
from feverline.llm.key_formats import is_encrypted_key, is_private_key, is_signed_token

PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "private_key", "signed_token", "encoded_secret")
PLACEHOLDER = "[REDACTED]"

_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""(?:{_NAMES})["']? *+[:=] *+["']?([\w+/.=-]+)""", re.A | re.I
)
_MIN_ASSIGNED = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_LOWER_HEX = re.compile(r"[0-9a-f]{24,}")

# Line breaks may be escaped, as in JSON and source code.
_ARMOURED_BLOCK = re.compile(
    r"-----BEGIN (?P<label>[A-Z0-9 ]++)-----"
    r"(?P<headers>(?:(?:\s|\\[nr])++[\w-]++: [^\r\n\\]{0,200}+){0,8}+)"
    r"(?P<body>[\w+/=\s\\]++)-----END \1-----",
    re.A,
)
_CIPHER_HEADER = re.compile(r"DEK-Info: ([\w-]+),((?:[0-9A-Fa-f]{2})+)", re.A)
_WRAPPED_BASE64 = re.compile(
    r"(?<![\w+/-])((?:[\w+/-]{60,}+(?:\r?\n|(?:\\r)?\\n)[ \t]*+)++)([\w+/-]*+={0,2})",
    re.A,
)
_LINE_BREAKS = re.compile(r"\s|\\[nr]?")
_TRAILING_LINE_BREAK = re.compile(r"(?<=[\w+/-])(?:\s|\\[nr])++\Z", re.A)
_BASE64 = re.compile(r"[\w+/-]{24,}+={0,2}", re.A)
_HEX = re.compile(r"[0-9A-Fa-f]{40,}")
_TOKEN = re.compile(r"(?<![\w-])(?=(([\w-]{10,}+)\.[\w-]*+\.([\w-]{43,}+)))", re.A)
_MAX_DECODE_DEPTH = 3

# Every finding contains a match of this pattern, so RE2 can use it to prefilter a whole batch.
_PREFILTER_PATTERN = rf"(?i:{_NAMES})|AKIA|-----BEGIN |[\w+/-]{{24}}"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_secrets` for every row, without a shuffle.

    Rows with duplicate or null ids are included. Null or empty text has no spans, and empty input
    gives empty output.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans = map_texts(
        lambda texts: _map_candidate_texts(texts, find_secrets, _SPANS_TYPE),
        return_type,
        "text",
    )
    return documents.select(document_id(), coalesce(spans, array()).alias("spans"))


def redact_secrets(documents: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace secrets in `text` with a placeholder, merging overlapping or adjacent spans.

    For assignments, only the value is redacted. `n_chars`, if present, is recomputed for redacted
    texts. All rows and other values are preserved, including null texts.
    """

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for start, end in _find_redaction_spans(text):
            if start > position or not parts:
                parts.append(text[position:start])
            position = max(position, end)
        return placeholder.join([*parts, text[position:]]) if parts else None

    redacted = map_texts(
        lambda texts: _map_candidate_texts(texts, redact, pa.string()), "string", "text"
    )
    updated_cols = {"text": coalesce(redacted, "text")}
    if "n_chars" in documents.columns:
        updated_cols["n_chars"] = coalesce(length(redacted), "n_chars")
    return documents.withColumns(updated_cols)


def find_secrets(text: str, layers: int = _MAX_DECODE_DEPTH) -> list[Span]:
    """Return findings as (kind, start, end) in code points, sorted by start and then `KINDS` order.

    - `assign`: a key such as `password` together with its assigned value of at least six characters.
    - `access`: an AWS access key id.
    - `hex`: 24 or more lowercase hexadecimal digits.
    - `private_key`: an ASCII-armoured block, single- or multi-line base64, or hex that decodes to a
      well-formed private key, or to a passphrase-encrypted key consistent with its cipher header.
    - `signed_token`: a JSON Web Token whose signature is consistent with its header.
    - `encoded_secret`: base64 or hex, nested up to `layers` deep, that encodes a non-`hex` finding.
    """
    assignments = _ASSIGNMENT.finditer(text)
    spans = {
        ("assign", *match.span())
        for match in assignments
        if len(match[1]) >= _MIN_ASSIGNED
    }
    spans.update(("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    spans.update(("hex", *match.span()) for match in _LOWER_HEX.finditer(text))
    for match in _TOKEN.finditer(text):
        if is_signed_token(_decode_base64(match[2]), _decode_base64(match[3])):
            spans.add(("signed_token", *match.span(1)))
    spans.update(
        ("private_key", *m.span())
        for m in _ARMOURED_BLOCK.finditer(text)
        if _is_encrypted_block(m)
    )
    confirmed_end = 0
    for (start, end), decoded in sorted(
        _decoded_candidates(text), key=_outermost_first
    ):
        if end > confirmed_end and (kind := _classify_decoded_secret(decoded, layers)):
            spans.add((kind, start, end))
            confirmed_end = end
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _find_redaction_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted spans to redact: the value for assignments, otherwise the whole finding."""
    return sorted(
        _ASSIGNMENT.match(text, start).span(1) if kind == "assign" else (start, end)
        for kind, start, end in find_secrets(text)
    )


def _map_candidate_texts(
    texts: pa.Array, func: Callable, return_type: pa.DataType
) -> pa.Array:
    """Apply `func` to texts that match the prefilter and return null for the rest."""
    results = [None] * len(texts)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        results[row_idx] = func(texts[row_idx].as_py())
    return pa.array(results, return_type)


def _decoded_candidates(text: str) -> Iterator[tuple[tuple[int, int], bytes]]:
    for match in _ARMOURED_BLOCK.finditer(text):
        # Strip the checksum that OpenPGP appends after an equals sign.
        yield match.span(), _decode_wrapped_base64(match["body"].partition("=")[0])
    for match in _WRAPPED_BASE64.finditer(text):
        # The trailing fragment may be the last base64 line or unrelated text, so try with and without it.
        for lines in {_TRAILING_LINE_BREAK.sub("", match[group]) for group in (0, 1)}:
            yield (match.start(), match.start() + len(lines)), _decode_wrapped_base64(
                lines
            )
    for match in _BASE64.finditer(text):
        yield match.span(), _decode_base64(match[0])
    for match in _HEX.finditer(text):
        if len(match[0]) % 2 == 0:
            yield match.span(), bytes.fromhex(match[0])


def _outermost_first(candidate: tuple[tuple[int, int], bytes]) -> tuple[int, int]:
    (start, end), _ = candidate
    return start, -end


def _is_encrypted_block(block: re.Match) -> bool:
    header = _CIPHER_HEADER.search(block["headers"])
    if not header or not block["label"].endswith("PRIVATE KEY"):
        return False
    return is_encrypted_key(
        header[1], bytes.fromhex(header[2]), _decode_wrapped_base64(block["body"])
    )


def _decode_wrapped_base64(lines: str) -> bytes:
    return _decode_base64(_LINE_BREAKS.sub("", lines))


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if malformed."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.urlsafe_b64decode(unpadded + "=" * (-len(unpadded) % 4))
    except ValueError:
        return b""


def _classify_decoded_secret(decoded: bytes, layers: int) -> str | None:
    if is_private_key(decoded):
        return "private_key"
    nested_findings = (
        find_secrets(decoded.decode("latin-1"), layers - 1) if layers else []
    )
    return (
        "encoded_secret"
        if any(kind != "hex" for kind, _, _ in nested_findings)
        else None
    )
