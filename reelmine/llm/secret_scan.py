"""Detect credentials in text using regex patterns and a compression-based novelty score.

Identifiers and placeholders share substrings with the surrounding text or with common identifiers,
so they compress well. Randomly generated keys do not. Each string in a sensitive context is
therefore compressed with Zstandard, using a dictionary built from identifiers and the surrounding
text, and is reported if its compressed size is close to its original size.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc

from reelmine.llm.batches import Words, split_batches, from_bytes, to_bytes
from reelmine.llm.frames import select_texts

DICTIONARY_SIZE = 2000
REDACTION = "[SECRET]"
NOVEL = "novel"

# Maps each kind to (regex, capture group to check, minimum length of that group).
BASE_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = (*BASE_PATTERNS, NOVEL)

# Words commonly used in identifiers and placeholders in code and documentation.
COMMON_IDENTIFIERS = """
    access account address admin application authentication authorization bearer cache callback
    certificate change client config configuration connection context credentials current database
    default development dummy encryption environment example expires factory file generate handler
    header here identifier insert manager management material name options parameter password path
    placeholder private process production property provider public redacted refresh replace
    repository request required resolver response sample secret security server service session
    settings signature storage store string test token update user username validation value
    variable your abcdefghijklmnopqrstuvwxyz 01234567890
""".split()

_KEYWORD = r"(?i:pass(?:w|phrase)|pwd|secret|token|key|credential|auth|bearer|signature|session)"
_VALUE = r"[A-Za-z0-9+/_.~!@#$%^&*=-]"
# Patterns for sensitive contexts. Group 1 captures the candidate secret.
_CONTEXT_PATTERNS = (
    rf"""{_KEYWORD}[\w.-]{{0,24}}["']?[ \t]{{0,8}}(?:=>|:=|[:=])[ \t]{{0,8}}["']?({_VALUE}+)""",
    rf"(?i:bearer|authorization: *basic) +({_VALUE}+)",
    rf"{_KEYWORD}[^\n]{{0,32}}?(?<![\w+/-])(?=[A-Za-z+/_-]{{0,64}}[0-9])([\w+/-]{{20,}}=*)",
    r"://[^\s:/@]{0,64}:([^\s/@]+)@",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*)",
)
_PREFILTER_PATTERN = "|".join(
    [
        _KEYWORD,
        r"://[^\s/@]*:[^\s/@]+@",
        BASE_PATTERNS["access"][0],
        BASE_PATTERNS["hex"][0],
    ]
)
_IDENTIFIER_LENGTHS = range(5, 41)
_SEPARATORS_TO_SPACES = np.array(
    [
        b if b > 127 or chr(b).isalnum() or b == ord("_") else ord(" ")
        for b in range(256)
    ],
    np.uint8,
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a detected secret, in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects full matches of `BASE_PATTERNS`, plus novel strings those matches don't cover.

    A string of at least `min_length` characters in a sensitive context is novel if it needs at
    least `min_novelty` compressed bytes per input byte. The compression dictionary includes
    `identifiers` and the `context_chars` characters on either side of the string.
    """

    identifiers: Sequence[str] = ()
    min_length: int = 12
    min_novelty: float = 0.9
    context_chars: int = 1024

    @classmethod
    def primed_on(
        cls, docs: DataFrame, size: int = DICTIONARY_SIZE, **settings
    ) -> "SecretScanner":
        """Create a scanner using the `size` most frequent identifiers in `docs`.

        Only identifiers made of letters and underscores with conventional casing are counted, so
        that a frequently leaked key doesn't end up in the dictionary.
        """
        counts = select_texts(docs).mapInArrow(
            _count_identifiers, "identifier string, n bigint"
        )
        totals = counts.groupBy("identifier").agg(F.sum("n").alias("n"))
        most_frequent = totals.orderBy(desc("n"), "identifier").limit(size).collect()
        return cls([row.identifier for row in most_frequent], **settings)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `spans` (see `Span`), sorted by start, then `KINDS` order.

        Texts are scanned in full regardless of length, and null text has no spans. Rows are scanned
        independently, including duplicates and rows with a null id. Other columns are ignored, and
        empty input returns no rows.
        """

        @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
        def find_secrets(texts: pa.Array) -> pa.Array:
            spans_by_row = [[]] * len(texts)
            for row, _, spans in self._findings(texts):
                spans_by_row[row] = spans
            return pa.array(spans_by_row, _SPANS_TYPE)

        return docs.select(
            "doc_id", find_secrets(col("text").cast("string")).alias("spans")
        )

    def redact(self, text: Column) -> Column:
        """Replace detected secrets with `REDACTION`, merging overlapping or adjacent spans.

        Nulls and texts without secrets are returned unchanged.
        """

        @arrow_udf("string")
        def redact_secrets(texts: pa.Array) -> pa.Array:
            redacted = [None] * len(texts)
            for row, original, spans in self._findings(texts):
                redacted[row] = _remove_spans(original, spans)
            return pa.array(redacted, pa.string())

        return coalesce(redact_secrets(text.cast("string")), text)

    def _findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield (row index, text, spans) for each text with at least one finding.

        A linear-time regex prefilter skips most texts that have none.
        """
        meter = NoveltyMeter(self.identifiers)
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        )
        for row in candidate_rows.to_pylist():
            text = texts[row].as_py()
            spans = _find_base_spans(text)
            spans += self._novel_spans(text, spans, meter)
            if spans:
                yield row, text, sorted(
                    spans, key=lambda s: (s.start, KINDS.index(s.kind))
                )

    def _novel_spans(
        self, text: str, base_spans: list[Span], meter: "NoveltyMeter"
    ) -> list[Span]:
        candidates = {
            Span(NOVEL, *match.span(1))
            for pattern in _CONTEXT_PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= self.min_length
        }
        novel_spans, covered_end = [], 0
        for span in sorted([*base_spans, *candidates], key=lambda s: (s.start, -s.end)):
            if span.kind == NOVEL:
                if (
                    span.end <= covered_end
                    or self._novelty(text, span, meter) < self.min_novelty
                ):
                    continue
                novel_spans.append(span)
            covered_end = max(covered_end, span.end)
        return novel_spans

    def _novelty(self, text: str, span: Span, meter: "NoveltyMeter") -> float:
        candidate = text[span.start : span.end]
        context = text[
            max(span.start - self.context_chars, 0) : span.end + self.context_chars
        ]
        # Remove every copy from the context, or a repeated key would compress against itself.
        return meter.novelty(candidate, context.replace(candidate, " "))


class NoveltyMeter:
    """Scores strings against `identifiers` and the usual case variants of `COMMON_IDENTIFIERS`."""

    # Zstandard skips entropy coding for this few literals. Only repeated substrings then save
    # bytes, so keys drawn from a small alphabet still score as novel.
    _SLICE_BYTES = 48

    def __init__(self, identifiers: Sequence[str] = ()):
        cases = (str.lower, str.upper, str.capitalize)
        words = [
            *identifiers,
            *(case(word) for case in cases for word in COMMON_IDENTIFIERS),
        ]
        self._words = " ".join(words).encode()
        self._parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT,
            window_log=17,
            hash_log=15,
            chain_log=15,
            min_match=3,
        )

    def novelty(self, candidate: str, context: str) -> float:
        """Return the compressed bytes added per byte of `candidate` (1 if incompressible)."""
        dict_bytes = self._words + context.encode()
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=self._parameters
        ).compress
        prefix = dict_bytes[-self._SLICE_BYTES :]
        data = candidate.encode()
        chunks = [
            data[i : i + self._SLICE_BYTES]
            for i in range(0, len(data), self._SLICE_BYTES)
        ]
        baseline_size = len(compress(prefix))
        return sum(
            len(compress(prefix + chunk)) - baseline_size for chunk in chunks
        ) / len(data)


def _find_base_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def _remove_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], REDACTION]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _count_identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        data, offsets = to_bytes(batch["text"])
        words = Words.split(
            from_bytes(_SEPARATORS_TO_SPACES.take(data), offsets, pa.string())
        )
        counts = pa.record_batch(
            {"identifier": words.distinct, "n": np.bincount(words.codes)}
        )
        format_ok = pc.match_substring_regex(
            words.distinct, "^(?:[A-Z_]+|(?:_|[A-Z]?[a-z]{2,})+)$"
        )
        length_ok = pc.is_in(
            pc.binary_length(words.distinct), pa.array(_IDENTIFIER_LENGTHS, pa.int32())
        )
        yield counts.filter(pc.and_(format_ok, length_ok))
