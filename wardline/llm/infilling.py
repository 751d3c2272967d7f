"""Build fill-in-the-middle (FIM) examples (Bavarian et al., 2022) using regular expressions with counted quantifiers.

A text is a sequence of units, such as words. After counting them, two seeded split points ``a <= b`` define a per-row
pattern ``(unit{a})(unit{b-a})(.*)``. Its single match captures prefix, middle and suffix, and the replacement moves the
middle to the end. The quantifiers are possessive, so matching takes linear time and constant stack space for any text
length. Only built-in expressions are used, and no shuffle is required.
"""

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import any_of
from wardline.functions.text import map_lookup
from wardline.llm.expressions import null_to_empty

# Matched left to right, each pattern tokenizes any text without gaps. A word includes its leading whitespace.
UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++",
    "line": r"[^\n]*+\n|[^\n]++",
    "character": r"(?s:.)",
}
PARTS = ("prefix", "middle", "suffix")
# Order of the parts in each FIM format.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for generating FIM examples.

    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use the SPM format. Texts are split
    on ``unit`` boundaries (see ``UNIT_PATTERNS``). The ``sentinels`` mark the start of the prefix, middle and suffix.
    """

    unit: str = "word"
    percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(f"unit must be one of {', '.join(UNIT_PATTERNS)}")
        nested = (left in right for left, right in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        overlapping = (
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        )
        if len(self.sentinels) != len(PARTS) or any(nested) or any(overlapping):
            raise ValueError(
                "it takes three sentinels that cannot overlap, or an example could not be read back"
            )

    def sentinel(self, part: str) -> str:
        """Return the sentinel token that marks the start of one of the ``PARTS``."""
        return self.sentinels[PARTS.index(part)]

    def part(self, name: str, example: Column, form: Column) -> Column:
        """Extract one of the ``PARTS`` from an example in the given format. Returns null for plain examples."""

        def extract_part(layout: tuple[str, ...]) -> Column:
            tail = F.substring_index(example, self.sentinel(name), -1)
            next_parts = layout[layout.index(name) + 1 :]
            return (
                F.substring_index(tail, self.sentinel(next_parts[0]), 1)
                if next_parts
                else tail
            )

        return F.coalesce(
            *(
                F.when(form == form_name, extract_part(layout))
                for form_name, layout in LAYOUTS.items()
            )
        )

    def restore(self, example: Column, form: Column) -> Column:
        """Reconstruct the exact original text from an example in the given format."""
        return F.when(form == PLAIN, example).otherwise(
            F.concat(*(self.part(name, example, form) for name in PARTS))
        )


def build_infilling_examples(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Build one example per row, with ``doc_id``, the number of ``units``, the sampled ``form`` and the new ``text``.

    The format and split points derive from the SHA-256 of ``<seed>:<doc_id>``, so runs are deterministic and duplicate
    rows yield the same example. If the ID is null, the text is hashed in its place. Split points may coincide or fall
    at either end, leaving a part empty. Null text is treated as empty. Texts that are empty or contain a sentinel stay
    ``plain``. Texts are never truncated, other columns are ignored, and an empty table yields no rows.
    """
    text = F.col("text")
    unit_count = F.col("units")
    unit_pattern = UNIT_PATTERNS[config.unit]
    with_counts = docs.select("doc_id", null_to_empty(text).alias("text")).withColumns(
        {
            "units": F.regexp_count(text, F.lit(unit_pattern)).cast("bigint"),
            "digest": F.sha2(
                F.concat(
                    F.lit(f"{config.seed}:"),
                    F.nvl(F.col("doc_id").cast("string"), text),
                ),
                256,
            ),
        }
    )
    split_hash_a, split_hash_b, sample_hash, layout_hash = (
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    )

    is_plain = (
        (text == "")
        | (sample_hash % 100 >= config.percent)
        | any_of(map(text.contains, config.sentinels))
    )
    form = (
        F.when(is_plain, PLAIN)
        .when(layout_hash % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    splits = split_hash_a % (unit_count + 1), split_hash_b % (unit_count + 1)
    with_patterns = with_counts.withColumns(
        {
            "form": form,
            "pattern": _build_split_pattern(
                unit_pattern, F.least(*splits), F.greatest(*splits)
            ),
        }
    )

    replacement = map_lookup(
        F.col("form"),
        {name: _build_replacement(layout, config) for name, layout in LAYOUTS.items()},
    )
    example = F.when(F.col("form") == PLAIN, text).otherwise(
        F.regexp_replace(text, F.col("pattern"), replacement)
    )
    return with_patterns.select("doc_id", "units", "form", example.alias("text"))


def _build_split_pattern(
    unit_pattern: str, first_split: Column, second_split: Column
) -> Column:
    """Build a regex whose groups capture the ``PARTS`` of a text split at the given unit offsets."""
    group_template = f"((?:{unit_pattern}){{%s}}+)"
    return F.format_string(
        rf"\A{group_template}{group_template}((?s:.*+))",
        first_split,
        second_split - first_split,
    )


def _build_replacement(layout: tuple[str, ...], config: InfillingConfig) -> str:
    escaped_sentinels = {
        part: re.sub(r"[\\$]", r"\\\g<0>", config.sentinel(part)) for part in layout
    }
    return "".join(
        f"{escaped_sentinels[part]}${PARTS.index(part) + 1}" for part in layout
    )
