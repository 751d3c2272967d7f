"""License notice detection using conditional compression.

The words around a cue (a keyword such as "license") form a candidate window. The window is compressed without a
dictionary, and then with each template as a raw Zstandard dictionary. Templates are ranked by bytes saved, which
measures their overlap with the window. Confirmation requires an exact word match, because a single word can change
the license while barely affecting the compressed size. Only texts containing a cue leave the JVM, and no shuffle
is needed.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import any_of
from wardline.llm.expressions import let
from wardline.llm.license_templates import (
    LICENSE_KEYWORDS,
    EXPRESSION,
    Template,
    standard_templates,
)

NOTICES_TYPE = (
    "array<struct<license: string, is_confirmed: boolean, start: bigint, end: bigint, bytes_saved: bigint, "
    "missing_words: string, added_words: string>>"
)

# Words ignored during matching because they do not change the meaning of a notice.
STOP_WORDS = frozenset("a an the terms of version v".split())
NEGATIONS = frozenset(
    "not no never neither nor cannot can't isn't aren't wasn't weren't won't don't doesn't".split()
)
# Number of words before a notice to check for a negation, within the same sentence.
NEGATION_WINDOW = 12
MAX_HOLDER_WORDS = 12
# Minimum word count for a template to be a license grant, and how many characters past it to search for a disclaimer.
GRANT_WORDS = 25
MAX_DISCLAIMER_DISTANCE = 1000
# Minimum savings relative to compressing the template's own text, and minimum fraction of its words in a fuzzy match.
MIN_SAVINGS_RATIO = 0.3
MIN_MATCH_RATIO = 0.7

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+(?:['’]t)?")
_PLACEHOLDERS = {
    "<holder>": rf"(?:\S+ ){{1,{MAX_HOLDER_WORDS}}}?",
    "<number>": r"(?:(?:\d+|[b-d]) )?",
    EXPRESSION: "",
}
_PLACEHOLDER_OR_WORD = re.compile("|".join([*_PLACEHOLDERS, _WORD.pattern]))
_SENTENCE_BREAK = re.compile(r"[.!?;:]|\n\W*\n|(?<!not)\n\W*(?=[A-Z][a-z])|,\W*\w+\Z")
_IDENTIFIER = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*"
_SPDX_EXPRESSION = re.compile(
    rf"\s*:[ \t]*({_IDENTIFIER}(?:[ \t]+(?i:AND|OR|WITH)[ \t]+{_IDENTIFIER})*)"
)
_LICENSE_SUFFIX = re.compile(rf"(-{_IDENTIFIER}|[ \t]+(?:AND|WITH)[ \t]+{_IDENTIFIER})")
_ADDITIONAL_CLAUSE = re.compile(
    rf"(?is)(.{{0,{MAX_DISCLAIMER_DISTANCE}}}?)\b(?:this|the)\W+software\W+is\W+provided|\W{{1,20}}(\d[.)]\s[^.]{{1,200}})"
)


class Notice(NamedTuple):
    """A detected notice, with its code point range ``[start, end)`` and any differences from its template."""

    license: str
    is_confirmed: bool
    start: int
    end: int
    bytes_saved: int
    missing_words: str
    added_words: str


def license_notices(
    text: Column,
    templates: Sequence[Template] | None = None,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> Column:
    """Return the ``Notice`` structs in the full, untruncated text, in order. Null or empty text gives an empty array.

    Matching ignores case, punctuation and line breaks. A notice is confirmed if it matches its template apart from
    stop words and placeholders, is not negated, and has no additional clause. Other close matches are returned
    unconfirmed for manual review. The longest confirmed match is preferred, with ties broken by template order.
    """
    templates = list(standard_templates() if templates is None else templates)
    if ids_without_cue := [
        license_id
        for license_id, body in templates
        if not any(cue in body.lower() for cue in cues)
    ]:
        raise ValueError(
            f"templates without a cue would never be found: {ids_without_cue}"
        )

    @F.arrow_udf(NOTICES_TYPE)
    def detect_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(templates, cues)
        arrow_types = {str: pa.string(), bool: pa.bool_(), int: pa.int64()}
        result_type = pa.list_(
            pa.struct(
                {
                    name: arrow_types[hint]
                    for name, hint in Notice.__annotations__.items()
                }
            )
        )
        for texts in batches:
            yield pa.array(
                [
                    scanner.scan(value.as_py()) if value.is_valid else []
                    for value in texts
                ],
                result_type,
            )

    has_cue = let(
        F.lower(text),
        lambda lower_text: any_of(_contains_keyword(lower_text, cue) for cue in cues),
    )
    return detect_notices(F.when(has_cue, text))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Return ``doc_id``, the confirmed ``licenses`` and all ``notices`` for each row of ``docs``.

    SPDX expressions are kept intact in ``notices`` and split into individual ``licenses``. Duplicate rows and rows
    with a null ID are preserved, other columns are ignored, and empty input produces an empty DataFrame.
    """
    notices_df = docs.select(
        "doc_id", license_notices(F.col("text"), templates).alias("notices")
    )
    confirmed = F.filter("notices", lambda notice: notice.is_confirmed)["license"]
    license_ids = F.flatten(
        F.transform(
            confirmed,
            lambda expr: F.split(F.translate(expr, "()", ""), " (?i:AND|OR) "),
        )
    )
    return notices_df.select(
        "doc_id",
        F.sort_array(F.array_distinct(license_ids)).alias("licenses"),
        "notices",
    )


def _keyword_pattern(cue: str) -> str:
    """Build a regex that matches a cue even when line breaks or comment markers separate its words."""
    return r"\W+".join(map(re.escape, cue.split()))


def _contains_keyword(lower_text: Column, cue: str) -> Column:
    return lower_text.contains(max(cue.split(), key=len)) & lower_text.rlike(
        _keyword_pattern(cue)
    )


def _normalize_word(word: str) -> str:
    return (
        word.lower()
        .replace("licenc", "licens")
        .replace("dgement", "dgment")
        .replace("’", "'")
    )


def _tokenize(
    text: str, pattern: re.Pattern = _WORD
) -> tuple[list[re.Match], list[str]]:
    """Tokenize the text and drop stop words, returning the regex matches and their normalized forms."""
    tokens = [
        token for token in pattern.finditer(text) if token[0].lower() not in STOP_WORDS
    ]
    return tokens, [_normalize_word(token[0]) for token in tokens]


class _Template:
    """A compiled template, with an exact-match regex and a compressor that uses its words as the dictionary."""

    def __init__(self, license_id: str, body: str):
        parts = _tokenize(body, _PLACEHOLDER_OR_WORD)[1]
        self.license = license_id
        self.words = [part for part in parts if part not in _PLACEHOLDERS]
        self.exact = re.compile(
            "(?<= )"
            + "".join(_PLACEHOLDERS.get(part, f"{re.escape(part)} ") for part in parts)
        )
        self.is_grant = len(self.words) >= GRANT_WORDS
        self.is_field = ":" in body and not self.is_grant
        # Window radius around a cue, in words. Rounded up to a power of two so similar-length templates share windows.
        self.reach = (
            1
            << (
                len(parts) + MAX_HOLDER_WORDS * parts.count("<holder>") + 4
            ).bit_length()
        )
        encoded = _join_padded(self.words).encode()
        self.compressor = _build_compressor(
            zstandard.ZstdCompressionDict(encoded, zstandard.DICT_TYPE_RAWCONTENT)
        )
        self.best_saving = len(_build_compressor().compress(encoded)) - len(
            self.compressor.compress(encoded)
        )


class _Scanner:
    """Per-task notice scanner that reuses compiled templates and compressors across texts."""

    def __init__(self, templates: Sequence[Template], cues: Sequence[str]):
        self.templates = [_Template(*template) for template in templates]
        self.cues = re.compile("|".join(map(_keyword_pattern, cues)), re.IGNORECASE)
        self.plain = _build_compressor()

    def scan(self, text: str) -> list[Notice]:
        (tokens, words), notices = _tokenize(text), []
        for cue in self.cues.finditer(text):
            overlapping = (
                notices[-1] if notices and cue.start() < notices[-1].end else None
            )
            if overlapping and overlapping.is_confirmed:
                continue
            cue_idx = bisect_right(tokens, cue.start(), key=re.Match.start) - 1
            candidates = self._winners(words, cue_idx)
            exact = filter(
                None,
                (
                    _match_exact_notice(*candidate, tokens, words, cue_idx)
                    for candidate in candidates
                ),
            )
            fuzzy = filter(
                None,
                (
                    _match_fuzzy_notice(*candidate, tokens, words, cue_idx)
                    for candidate in candidates
                ),
            )
            best = max(
                exact, key=lambda n: (n.is_confirmed, n.end - n.start), default=None
            ) or next(fuzzy, None)
            if best and not overlapping:
                notices.append(best)
            elif best and best.is_confirmed:
                notices[-1] = best
        return notices

    def _winners(self, words: list[str], cue_idx: int) -> list[tuple[_Template, int]]:
        """Return the templates that meet the savings threshold around a cue, sorted by bytes saved, descending."""
        windows = {}
        for radius in {template.reach for template in self.templates}:
            window = _join_padded(
                words[max(cue_idx - radius, 0) : cue_idx + radius]
            ).encode()
            windows[radius] = window, len(self.plain.compress(window))
        candidates = []
        for template in self.templates:
            window, baseline_size = windows[template.reach]
            bytes_saved = baseline_size - len(template.compressor.compress(window))
            if bytes_saved >= MIN_SAVINGS_RATIO * template.best_saving:
                candidates.append((template, bytes_saved))
        return sorted(candidates, key=lambda candidate: -candidate[1])


def _match_exact_notice(
    template: _Template,
    bytes_saved: int,
    tokens: list[re.Match],
    words: list[str],
    cue_idx: int,
) -> Notice | None:
    """Find an exact template match around a cue. A negation, suffix or additional clause leaves it unconfirmed."""
    offset = max(cue_idx - template.reach, 0)
    window = _join_padded(words[offset : cue_idx + template.reach])
    spans = (
        [offset + window.count(" ", 1, pos) for pos in match.span()]
        for match in template.exact.finditer(window)
    )
    start_idx, end_idx = next(
        (span for span in spans if span[0] <= cue_idx < span[1]), (None, None)
    )
    if start_idx is None:
        return None
    text = tokens[cue_idx].string
    start = tokens[start_idx].start()
    end = tokens[end_idx - 1].end()
    license_id = template.license
    if license_id == EXPRESSION and (spdx_match := _SPDX_EXPRESSION.match(text, end)):
        license_id = " ".join(spdx_match[1].split())
        end = spdx_match.end()
    if template.is_field and ":" not in text[start:end]:
        return None

    prefix = _SENTENCE_BREAK.split(
        text[
            tokens[max(start_idx - NEGATION_WINDOW, 0)]
            .start() : tokens[start_idx]
            .end()
        ]
    )[-1]
    added = [word for word in _tokenize(prefix)[1][:-1] if word in NEGATIONS]
    if suffix_match := (
        _ADDITIONAL_CLAUSE if template.is_grant else _LICENSE_SUFFIX
    ).match(text, end):
        added += _tokenize(suffix_match[suffix_match.lastindex])[1]
    return Notice(license_id, not added, start, end, bytes_saved, "", " ".join(added))


def _match_fuzzy_notice(
    template: _Template,
    bytes_saved: int,
    tokens: list[re.Match],
    words: list[str],
    cue_idx: int,
) -> Notice | None:
    """Fuzzy-match a template by aligning outward from the cue, and report the missing and added words."""
    before = words[max(cue_idx - template.reach, 0) : cue_idx][::-1]
    after = words[cue_idx : cue_idx + template.reach]
    alignments = [
        (
            _align(template.words[:anchor][::-1], before),
            _align(template.words[anchor:], after),
        )
        for anchor, word in enumerate(template.words)
        if word == after[0]
    ]
    if not alignments:
        return None
    left, right = min(
        alignments,
        key=lambda sides: sum(len(side.missing + side.added) for side in sides),
    )
    missing = left.missing[::-1] + right.missing
    added = left.added[::-1] + right.added
    start = tokens[cue_idx - left.used].start()
    end = tokens[cue_idx + right.used - 1].end()
    lacks_colon = template.is_field and ":" not in tokens[cue_idx].string[start:end]
    if lacks_colon or len(missing) > (1 - MIN_MATCH_RATIO) * len(template.words):
        return None
    return Notice(
        template.license,
        False,
        start,
        end,
        bytes_saved,
        " ".join(missing),
        " ".join(added),
    )


class _Alignment(NamedTuple):
    used: int
    missing: list[str]
    added: list[str]


def _align(expected: list[str], actual: list[str]) -> _Alignment:
    """Align ``expected`` with a prefix of ``actual``. Returns the consumed word count and missing and added words."""
    actual = actual[: len(expected) + len(expected) // 5 + 4]
    consumed, missing, added = 0, [], []
    opcodes = SequenceMatcher(None, expected, actual, autojunk=False).get_opcodes()
    for position, (
        tag,
        expected_start,
        expected_end,
        actual_start,
        actual_end,
    ) in enumerate(opcodes, 1):
        if tag == "equal":
            consumed = actual_end
        else:
            missing += expected[expected_start:expected_end]
            added += actual[actual_start:actual_end] if position < len(opcodes) else []
    return _Alignment(consumed, missing, added)


def _join_padded(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _build_compressor(
    dictionary: zstandard.ZstdCompressionDict | None = None,
) -> zstandard.ZstdCompressor:
    """Build a compressor that stores literals raw. Entropy coding would obscure the savings of short templates."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=14,
        window_log=17,
    )
    return zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)
