"""Handover matching on aggregated counts of equivalent offers and recipient weeks.

No individual people or bookings are processed, so the cost scales with the number of distinct
sizes rather than with headcount. This module is pickled by value for executors, and must not
import the rest of the package.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from math import gcd, inf

# An offer's grade is the number of offers, itself included, that together clear its owner's excess,
# or one of these sentinels. SPARE offers can all be reassigned without leaving their owner
# underbooked. An ALTERNATIVE offer can be reassigned instead of them.
SPARE, ALTERNATIVE = 1 << 40, 1 << 41


def solve_subset_sum(target: int, available: Mapping[int, int]) -> Counter:
    """Return size counts that sum to ``target``, preferring fewer items; empty if infeasible."""
    sizes = sorted(
        (size for size in available if available[size] and size <= target), reverse=True
    )
    if not sizes or target % gcd(*sizes):
        return Counter()
    for size in sizes:
        if size == target or available.get(target - size, 0) > (2 * size == target):
            return Counter(filter(None, (size, target - size)))
    last_added = {0: 0}
    for size in sizes:
        totals, remaining = list(last_added), available[size]
        while totals and remaining and target not in last_added:
            totals = [
                t + size
                for t in totals
                if t + size <= target and t + size not in last_added
            ]
            last_added.update(dict.fromkeys(totals, size))
            remaining -= 1
    selected = Counter()
    while size := last_added.get(target):
        selected[size] += 1
        target -= size
    return selected


def _select_sizes_to_offload(excess: int, available: Counter) -> Counter:
    """Select sizes that sum to ``excess``, solving for the complement when that is smaller."""
    retained_total = sum(size * count for size, count in available.items()) - excess
    if retained_total >= excess or excess in available:
        return solve_subset_sum(excess, available)
    retained = solve_subset_sum(retained_total, available)
    return available - retained if retained or not retained_total else Counter()


def grade_offers(
    excess: int, sizes: Sequence[int], counts: Sequence[int]
) -> Iterator[dict]:
    """Split one owner's offer counts by ``grade``; ``place`` is the index into ``counts``."""
    available = Counter()
    for size, count in zip(sizes, counts, strict=True):
        available[size] += count
    selected = _select_sizes_to_offload(excess, available)
    remaining = excess
    grade = selected.total() or SPARE
    for size in sorted(available, reverse=True) if grade == SPARE else ():
        selected[size] = min(available[size], remaining // size)
        remaining -= size * selected[size]
    for index, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        n_selected = min(count, selected[size])
        selected[size] -= n_selected
        grade_counts = (
            (grade, n_selected),
            (ALTERNATIVE, min(count, excess // size) - n_selected),
        )
        yield from (
            {"place": index, "grade": g, "count": n} for g, n in grade_counts if n
        )


@dataclass(eq=False)
class OfferGroup:
    """Equivalent unassigned offers of one ``kind``, indexed from ``first``."""

    kind: int
    count: int
    days: slice
    ticks: int
    grade: int
    first: int = 0

    def size(self, weights: Sequence[int]) -> float:
        """Return one offer's day-weighted size, or infinity if it covers a non-working day."""
        return self.ticks * sum(weights[self.days]) if all(weights[self.days]) else inf


@dataclass
class RecipientGroup:
    """Underbooked weeks of one ``kind`` with equal free capacity, indexed from ``first``."""

    kind: int
    count: int
    weights: tuple[int, ...]
    room: int
    first: int = 0


class HandoverMatcher:
    """Matches offer groups to recipient groups for one period and job title.

    Matches that bring the most weeks to full allocation take priority.
    """

    def __init__(
        self, offers: Sequence[OfferGroup], recipients: Sequence[RecipientGroup]
    ):
        self._offers = sorted(
            offers, key=lambda group: (group.grade, -group.ticks, group.kind)
        )
        self._takers = sorted(recipients, key=lambda group: (group.room, group.kind))

    def quotas(self) -> Iterator[dict]:
        """Yield quotas pairing ``count`` recipients from ``first`` with offers from ``start``."""
        yield from self._fill(SPARE - 1, several=False)
        yield from self._fill(1, several=True)
        yield from self._fill(2, several=True)
        yield from self._place(1)
        for several in (False, True):
            yield from self._fill(SPARE, several)
            yield from self._fill(ALTERNATIVE, several)
        yield from self._place(SPARE - 1)

    def _fill(self, max_grade: int, several: bool) -> Iterator[dict]:
        """Fill recipients' free capacity exactly, with one offer each or more if ``several``."""
        cache = {}
        for recipients in self._takers:
            if recipients.weights not in cache:
                cache[recipients.weights] = self._by_size(recipients.weights, max_grade)
            by_size = cache[recipients.weights]
            while recipients.count:
                sizes = by_size if several else by_size.keys() & {recipients.room}
                available = {
                    size: sum(offers.count for offers in by_size[size])
                    for size in sizes
                }
                bundle = Counter()
                for size, count in solve_subset_sum(recipients.room, available).items():
                    bundle.update(
                        islice(
                            (o for o in by_size[size] for _ in range(o.count)), count
                        )
                    )
                if not bundle:
                    break
                yield from self._deal(recipients, bundle)

    def _by_size(
        self, weights: Sequence[int], max_grade: int
    ) -> dict[float, list[OfferGroup]]:
        by_size = defaultdict(list)
        for offers in self._offers:
            if offers.count and offers.grade <= max_grade:
                by_size[offers.size(weights)].append(offers)
        return by_size

    def _place(self, max_grade: int) -> Iterator[dict]:
        """Assign offers that help clear their owner's excess by best fit (least free capacity)."""
        for offers in self._offers:
            while offers.count and offers.grade <= max_grade:
                eligible = [
                    r
                    for r in self._takers
                    if r.count and offers.size(r.weights) <= r.room
                ]
                if not eligible:
                    break
                yield from self._deal(
                    min(eligible, key=lambda r: r.room), Counter([offers])
                )

    def _deal(self, recipients: RecipientGroup, bundle: Counter) -> Iterator[dict]:
        count = min(
            recipients.count, *(offers.count // n for offers, n in bundle.items())
        )
        matched = replace(recipients, count=count)
        for offers in bundle.elements():
            offer_size = offers.size(recipients.weights)
            assignment = {
                "source": offers.kind,
                "start": offers.first,
                "taken": offer_size,
            }
            yield {
                "kind": recipients.kind,
                "first": recipients.first,
                "count": count,
            } | assignment
            offers.first, offers.count = offers.first + count, offers.count - count
            matched.room -= offer_size
        recipients.first, recipients.count = (
            recipients.first + count,
            recipients.count - count,
        )
        if matched.room:
            self._takers.append(matched)
