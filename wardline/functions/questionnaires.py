"""Scoring for questionnaires whose items are grouped into symptom clusters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.names import named
from wardline.functions.numbers import all_of, flag, row_sum

# The 20-item PTSD checklist (PCL-5): the item column pattern, the inclusive item range of each symptom cluster,
# and the minimum endorsed items per cluster for a positive screen. The study uses the lenient minimums, which
# flag more participants than the published ones.
PTSD_ITEM_PATTERN = "ptsd_q{}_6mo"
PTSD_CLUSTERS = {"b": (1, 5), "c": (6, 7), "d": (8, 14), "e": (15, 20)}
LENIENT_MINIMUMS = (1, 1, 1, 1)
PUBLISHED_MINIMUMS = (1, 1, 2, 2)
ENDORSED_FROM = 2


@dataclass(frozen=True)
class Questionnaire:
    """A questionnaire defined by a column pattern (``{}`` is the item number) and an inclusive item range per cluster.

    Null items are treated as unanswered: they are never endorsed and do not contribute to the total.
    """

    item_pattern: str
    clusters: Mapping[str, Sequence[int]]
    endorsed_from: int = ENDORSED_FROM

    def item_names(self, *clusters: str) -> list[str]:
        """Return the item column names for the given clusters, or for all clusters by default."""
        ranges = (self.clusters[cluster] for cluster in clusters or self.clusters)
        return [
            self.item_pattern.format(number)
            for first, last in ranges
            for number in range(first, last + 1)
        ]

    def items(self, cluster: str) -> list[Column]:
        """Return the item columns for a cluster."""
        return list(map(named, self.item_names(cluster)))

    def endorsed(self, cluster: str) -> Column:
        """Count the endorsed items in a cluster."""
        return row_sum(
            (flag(item >= self.endorsed_from) for item in self.items(cluster)),
            skip_nulls=False,
        )

    def screen(self, minimums: Sequence[int]) -> Column:
        """Return 1 if every cluster meets its minimum number of endorsed items, otherwise 0."""
        rules = zip(self.clusters, minimums, strict=True)
        return flag(
            all_of(self.endorsed(cluster) >= minimum for cluster, minimum in rules)
        )

    def scores(self) -> dict[str, Column]:
        """Return score expressions keyed by name. ``complete_score`` is null unless every item was answered."""
        items = [item for cluster in self.clusters for item in self.items(cluster)]
        bigint_items = [item.cast("bigint") for item in items]
        return {
            "answered": row_sum(
                (item.isNotNull().cast("int") for item in items), skip_nulls=False
            ),
            "total_score": row_sum(bigint_items),
            "complete_score": row_sum(bigint_items, skip_nulls=False),
            "highest_item": F.greatest(*items) if len(items) > 1 else items[0],
            **{
                f"endorsed_{cluster}": self.endorsed(cluster)
                for cluster in self.clusters
            },
        }


PTSD_CHECKLIST = Questionnaire(PTSD_ITEM_PATTERN, PTSD_CLUSTERS)
