"""Build trigram indexes of texts and convert regular expressions to Boolean trigram queries.

The query is a necessary condition: every text that matches the regex satisfies it (Cox, "Regular
Expression Matching with a Trigram Index", 2012). The index and queries are case-insensitive.
"""

import operator
from collections.abc import Collection, Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.llm.documents import KEY_COLUMNS, select_keyed_text
from crewload.llm.expressions import let, positions

# A subexpression that matches more strings than this is no longer tracked as an exact set.
_MAX_EXACT_STRINGS = 8


class Query(NamedTuple):
    """A Boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Return a predicate that is true when the ``doc_trigrams`` array satisfies the query."""
        predicates = (
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds_for(doc_trigrams)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, F.lit(self.needs_all))


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, tuple(term for term in terms if term != MATCH_ALL))


def _any_of(terms: Collection[Query]) -> Query:
    return MATCH_ALL if MATCH_ALL in terms else Query(False, tuple(terms))


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        [_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(known)]
    )


def _merge_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of([_as_query(alternative) for alternative in alternatives])


def _analyze_element(opcode: int, value) -> set[str] | Query:
    """Return the exact strings a regex element matches if there are few, otherwise a query."""
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.IN:
            return _merge_alternatives([_analyze_element(*member) for member in value])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(body)])
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | Query:
    required_terms, exact_strings = [], {""}
    for element in elements:
        term = _analyze_element(*element)
        if isinstance(term, Query):
            required_terms += [exact_strings, term]
            exact_strings = {""}
        elif len(exact_strings) * len(term) > _MAX_EXACT_STRINGS:
            required_terms.append(exact_strings)
            exact_strings = term
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in term
            }
    return (
        _all_of(map(_as_query, [*required_terms, exact_strings]))
        if required_terms
        else exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern)))


def build_trigram_index(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Return ``(trigram, doc_id, text_hash)`` postings for ``allowlist``, or all ASCII trigrams.

    A persisted full index can serve any future rule. A one-off scan needs only the trigrams in its
    queries, which leaves a few postings per document.
    """

    def extract_distinct_trigrams(data: Column) -> Column:
        def get_trigram(i: Column) -> Column:
            return F.substring(data, i, 3).cast("string")

        def should_index(i: Column) -> Column:
            return (
                get_trigram(i).rlike(r"\p{ASCII}{3}")
                if allowlist is None
                else get_trigram(i).isin(sorted(allowlist))
            )

        starts = F.filter(positions(F.length(data) - 2), should_index)
        return F.array_distinct(F.transform(starts, get_trigram))

    trigrams = let(F.lower("text").cast("binary"), extract_distinct_trigrams)
    return select_keyed_text(docs).select(
        F.explode(trigrams).alias("trigram"), *KEY_COLUMNS
    )
