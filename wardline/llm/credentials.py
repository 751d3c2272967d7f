"""Detect secrets in documents and link the parts of multipart credentials.

A credential usually has several parts: an *identifier* (the account), a *secret* (which authenticates it) and an
*endpoint* (the service). Strong rules match parts that are suspicious on their own. Weak rules match candidates such as
a user name, a short password or a host, which are reported only if a complementary part is nearby in the same scope:
the same paragraph, configuration section or object in a list.

Python only locates the parts. They are linked by a Spark interval join on offsets alone, so no text is shuffled and
no secret is written anywhere. The join uses fixed-width bins, each holding a bounded number of parts, so the cost
stays linear even for a text made up entirely of credentials.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.documents import KEY, attach, document_key, stored
from wardline.llm.expressions import slice_words, let, null_to_empty
from wardline.llm.spans import merged
from wardline.operators.joins import join_lookup

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum gap between two parts of a credential, in code points.
MAX_LINK_DISTANCE = 256
MASK = "<SECRET>"

PART_COLUMNS = ("start", "kind_no", "end")


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential part. Two parts link if each has the other's ``role`` in ``goes_with``.

    Parts are the leftmost non-overlapping matches of ``pattern``, or its ``part`` capture group if it has one. A match
    is dropped if its ``value`` group is shorter than ``min_length`` or fully matches ``unless``. The pattern must be
    compatible with both Python and RE2. If ``is_weak`` is set, parts are reported only when linked.
    """

    name: str
    role: str
    goes_with: tuple[str, ...]
    pattern: str
    min_length: int = 1
    unless: str | None = None
    is_weak: bool = True

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each part that matches this rule, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match.groupdict().get("value", match[0])
            if len(value) >= self.min_length and not (
                self.unless and re.fullmatch(self.unless, value)
            ):
                yield match.span(match.re.groupindex.get("part", 0))


# Patterns for key-value assignments and placeholder values.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""(?P<value>[^\s"',;&]+)"""
_PLACEHOLDER_PATTERN = (
    r"(?i)[<$%{\[].*|[*.x]+|none|null|true|false|changeme|redacted|your[_-].*"
)

# Always reported: a long value assigned to a sensitive key, an access key id, and a hex key.
STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        (IDENTIFIER, ENDPOINT),
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=12,
        is_weak=False,
    ),
    CredentialRule(
        "access", IDENTIFIER, (SECRET, ENDPOINT), "AKIA[A-Z0-9]{14,}", is_weak=False
    ),
    CredentialRule("hex", SECRET, (IDENTIFIER,), "[0-9a-f]{16,}", is_weak=False),
)
# Checksums often appear next to URLs, so a random-looking string is reported only when linked to an identifier.
WEAK_RULES = (
    CredentialRule(
        "user",
        IDENTIFIER,
        (SECRET,),
        r"(?i)(?:user_?(?:name|\x20?id)?|login|\buid|(?:client|key|app)_?id|account_?(?:name|s?id))"
        f"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        unless=_PLACEHOLDER_PATTERN,
    ),
    CredentialRule(
        "url_user",
        IDENTIFIER,
        (SECRET,),
        r"://(?P<part>(?P<value>[^\s:/@]+)):[^\s/@]+@",
        unless=_PLACEHOLDER_PATTERN,
    ),
    CredentialRule(
        "password",
        SECRET,
        (IDENTIFIER, ENDPOINT),
        r"(?i)(?:pass(?:word|wd|phrase)|(?:\b|_)pass|pwd|secret|token|(?:api|access|account)_?key)"
        f"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        min_length=4,
        unless=_PLACEHOLDER_PATTERN,
    ),
    CredentialRule(
        "url_password",
        SECRET,
        (IDENTIFIER, ENDPOINT),
        r"://[^\s:/@]*:(?P<part>(?P<value>[^\s/@]+))@",
        unless=_PLACEHOLDER_PATTERN,
    ),
    CredentialRule(
        "opaque",
        SECRET,
        (IDENTIFIER,),
        "[A-Za-z0-9+/]{32,}={0,2}",
        unless="[^a-z]*|[^A-Z]*|[^0-9]*",
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        (SECRET, IDENTIFIER),
        r"://(?:[^\s/@]*@)?(?P<part>[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        (SECRET, IDENTIFIER),
        rf"(?i)(?:host_?(?:name)?|server|endpoint|data\x20source){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        unless=_PLACEHOLDER_PATTERN,
    ),
)
CREDENTIAL_RULES = (*STRONG_RULES, *WEAK_RULES)

# A scope ends at a blank line, a [section] header, a horizontal rule, a code fence, or between two objects in a list.
_SCOPE_BOUNDARY_PATTERN = re.compile(
    r"\n[ \t\r]*+(?=\n|\[[^\[\]\n]++\][ \t\r]*+\n|---|```)|\}\s*+,?\s*+\{"
)


@dataclass(frozen=True)
class SecretScanResult:
    """The result of ``scan_secrets``. A span is ``(start, end, kind, role)``, zero-based with an exclusive ``end``.

    - ``findings``: the ``doc_id`` and ``spans`` of each input row, with spans sorted by start and then by rule order.
    - ``links``: each linked ``span`` of a ``doc_id`` with its nearest ``partner`` in each complementary role.
    - ``by_document``: the ``spans`` of each document that has any, keyed by ``KEY``.
    """

    findings: DataFrame
    links: DataFrame
    by_document: DataFrame

    def redacted(self, docs: DataFrame, mask: str = MASK) -> DataFrame:
        """Return the scanned ``docs`` with every span replaced by ``mask``. Overlapping or adjacent spans are merged.

        All rows and columns are preserved. Texts without spans, including null texts, are unchanged. ``n_chars``, if
        present, is updated for redacted texts.
        """
        text = F.col("doc.text")
        is_clean = F.col("spans").isNull()

        def get_unmasked_segments(characters: Column) -> Column:
            starts = F.array_prepend("spans.end", 0)
            ends = F.array_append("spans.start", F.size(characters))
            return F.zip_with(
                starts, ends, lambda start, end: slice_words(characters, start, end)
            )

        # Slice a character array: substring scans from the start of the text, which is quadratic with many spans.
        masked = F.when(is_clean, text).otherwise(
            F.array_join(let(F.split(text, ""), get_unmasked_segments), mask)
        )
        rows = attach(
            docs, self.by_document.withColumn("spans", merged(F.col("spans")))
        ).withColumn("masked", masked)
        doc = F.col("doc").withField("text", F.col("masked"))
        if "n_chars" in docs.columns:
            length = F.length("masked").cast(docs.schema["n_chars"].dataType)
            doc = doc.withField(
                "n_chars", F.when(is_clean, F.col("doc.n_chars")).otherwise(length)
            )
        return rows.select(doc.alias("doc")).select("doc.*")


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = CREDENTIAL_RULES,
    reach: int = MAX_LINK_DISTANCE,
) -> SecretScanResult:
    """Scan each text for credential parts, reporting all strong matches and any weak matches that have a partner.

    Partners share a scope, do not overlap, and are at most ``reach`` code points apart. Distance ties go to the earlier
    partner. A weak match is ignored if it overlaps a match with the same role from an earlier rule.

    Null and empty texts have no spans, and long texts are not truncated. Findings are returned for every row, including
    duplicates and rows with a null id; links are deduplicated by id and text. Other columns are ignored, and empty
    input returns no rows.
    """
    scanned = stored(
        docs.select(
            "doc_id",
            *document_key(),
            _extract_candidate_parts(null_to_empty(F.col("text")), rules).alias(
                "parts"
            ),
        )
    )
    parts = scanned.select("doc_id", *KEY, F.inline("parts")).distinct()
    parts = parts.select("doc_id", *KEY, "scope", F.struct(*PART_COLUMNS).alias("part"))
    links = _join_nearest_partners(parts, rules, reach)

    is_strong = F.col("part.kind_no").isin(
        [rule_idx for rule_idx, rule in enumerate(rules) if not rule.is_weak]
    )
    reported = (
        parts.filter(is_strong).select(*KEY, "part").union(links.select(*KEY, "part"))
    )
    by_document = reported.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("part")).alias("reported")
    )

    def to_span(part: Column) -> Column:
        kind, role = (
            F.lit([getattr(rule, attr) for rule in rules])[part["kind_no"]]
            for attr in ("name", "role")
        )
        return F.struct(
            part["start"].alias("start"),
            part["end"].alias("end"),
            kind.alias("kind"),
            role.alias("role"),
        )

    spans = F.coalesce(F.transform("reported", to_span), F.array())
    return SecretScanResult(
        join_lookup(scanned.drop("parts"), by_document, KEY).select(
            "doc_id", spans.alias("spans")
        ),
        links.select(
            "doc_id",
            to_span(F.col("part")).alias("span"),
            to_span(F.col("partner")).alias("partner"),
        ),
        by_document.select(*KEY, spans.alias("spans")),
    )


def _join_nearest_partners(
    parts: DataFrame, rules: Sequence[CredentialRule], reach: int
) -> DataFrame:
    """Pair compatible parts within ``reach`` using a binned interval join, keeping each part's nearest partner per role."""
    first = F.col("first")
    second = F.col("second")
    bin_width = reach + 1
    search_bins = F.sequence(
        F.floor(F.col("part.end") / bin_width),
        F.floor((F.col("part.end") + reach) / bin_width),
    )
    binned_ranges = parts.select(
        "doc_id",
        *KEY,
        "scope",
        F.col("part").alias("first"),
        F.explode(search_bins).alias("bin"),
    )
    binned_starts = parts.select(
        *KEY,
        "scope",
        F.col("part").alias("second"),
        F.floor(second["start"] / bin_width).alias("bin"),
    )

    compatibility_matrix = [
        [
            rule.role in other.goes_with and other.role in rule.goes_with
            for other in rules
        ]
        for rule in rules
    ]
    gap = second["start"] - first["end"]
    pairs = binned_ranges.join(binned_starts, [*KEY, "scope", "bin"]).filter(
        gap.between(0, reach)
        & F.lit(compatibility_matrix)[first["kind_no"]][second["kind_no"]]
    )
    both_directions = (
        F.struct(part.alias("part"), partner.alias("partner"))
        for part, partner in permutations([first, second])
    )
    directed_pairs = pairs.select(
        "doc_id", *KEY, gap.alias("gap"), F.inline(F.array(*both_directions))
    )
    role = F.lit([rule.role for rule in rules])[F.col("partner.kind_no")].alias("role")
    nearest = F.min_by("partner", F.struct("gap", "partner")).alias("partner")
    return directed_pairs.groupBy("doc_id", *KEY, "part", role).agg(nearest)


def _extract_candidate_parts(text: Column, rules: Sequence[CredentialRule]) -> Column:
    """Extract the candidate parts of a text. A vectorized RE2 prefilter selects the rules to run on each text."""

    @F.arrow_udf("array<struct<start: int, kind_no: int, end: int, scope: int>>")
    def credential_parts(texts: pa.Array) -> pa.Array:
        rules_by_row = defaultdict(dict)
        parts_by_row = [[]] * len(texts)
        for rule_idx, rule in enumerate(rules):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            ).to_pylist():
                rules_by_row[row][rule_idx] = rule
        for row, matched_rules in rules_by_row.items():
            parts_by_row[row] = list(
                _find_secret_spans(texts[row].as_py(), matched_rules)
            )
        return pa.array(
            parts_by_row,
            pa.list_(pa.struct(dict.fromkeys((*PART_COLUMNS, "scope"), pa.int32()))),
        )

    return credential_parts(text)


def _find_secret_spans(
    text: str, rules: dict[int, CredentialRule]
) -> Iterator[tuple[int, int, int, int]]:
    scope_boundaries = [
        match.start() for match in _SCOPE_BOUNDARY_PATTERN.finditer(text)
    ]
    coverage_by_role = defaultdict(lambda: bytearray(len(text)))
    for rule_idx, rule in rules.items():
        for start, end in rule.spans(text):
            if not (rule.is_weak and 1 in coverage_by_role[rule.role][start:end]):
                coverage_by_role[rule.role][start:end] = b"\x01" * (end - start)
                yield start, rule_idx, end, bisect_left(scope_boundaries, start)
