"""Detect license text in documents, even if it has been reflowed, edited or had names filled in.

A single suffix automaton indexes the words of all templates. One pass over a document finds, at each word, the longest
template match ending there. Sufficiently long matches that appear in the same order in the document and a template are
chained into a span, which is scored by the fraction of the template it covers.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from setwright.errors import InputError
from setwright.llm.batches import with_computed_columns
from setwright.llm.columns import sanitize_text
from setwright.llm.license_notices import NOTICES
from setwright.llm.suffix_automaton import SuffixAutomaton
from setwright.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words

# Templates up to this length (e.g. a name and version) must match in full, since one word can change the license.
_MAX_NAME_WORDS = 12

_FINDINGS_SCHEMA = """
    n_words bigint,
    phrase_hits array<struct<label: string, start: bigint>>,
    spans array<struct<label: string, start: bigint, end: bigint, coverage: double>>,
    coverage double
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    phrases: Sequence[tuple[str, str]] = (),
    text: str = "text",
    min_run: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan the full text of each document for ``templates`` and ``phrases``, both given as (label, text) pairs.

    Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters, indexed from 0. Adds the
    following columns:

    - ``n_words``: the word count.
    - ``phrase_hits``: every exact phrase match, including overlapping ones.
    - ``spans``: end-exclusive word ranges that cover at least ``min_coverage`` of a template, using matches of at least
      ``min_run`` words that are at most ``max_gap`` words apart. Templates of up to 12 words require full coverage.
      Overlapping spans are resolved by most matched words, then highest coverage, then template order.
    - ``coverage``: the highest template coverage of any single chain, even if below ``min_coverage``, or 1 if a phrase
      matches.

    All rows are preserved, including duplicates, and existing columns with these names are overwritten. Null text is
    treated as empty: no words, no findings and coverage 0. No shuffle is required.
    """
    scanner = _LicenseScanner(templates, phrases, min_run, max_gap, min_coverage)
    return with_computed_columns(
        docs, sanitize_text(text), scanner.columns, _FINDINGS_SCHEMA
    )


class _MaximalMatch(NamedTuple):
    """A word sequence shared by a document and a template that cannot be extended in either direction."""

    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    n_covered: int
    coverage: float
    template: int
    start: int
    end: int


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Sequence[tuple[str, str]],
        min_run: int,
        max_gap: int,
        min_coverage: float,
    ):
        patterns = [*phrases, *templates]
        words = _words(pa.array([text for _, text in patterns], pa.string()))
        if not patterns or not words.counts.all() or min_run < 1:
            raise InputError(
                "a license scan needs templates or phrases, each with words, and a positive run length"
            )
        self._labels = [label for label, _ in patterns]
        self._n_phrases = len(phrases)
        self._vocabulary = words.distinct
        self._sequences = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._min_runs = [
            len(sequence) if i < len(phrases) else min(min_run, len(sequence))
            for i, sequence in enumerate(self._sequences)
        ]
        self._automaton = SuffixAutomaton(self._sequences, min(self._min_runs))
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def columns(self, texts: pa.Array) -> list:
        words = _words(texts)
        tokens = words.places_in(self._vocabulary)[words.codes]
        findings = [
            self._scan(tokens[start:end]) for start, end in pairwise(words.bounds)
        ]
        return [words.counts, *map(list, zip(*findings))]

    def _scan(self, tokens: np.ndarray) -> tuple[list, list, float]:
        phrase_hits, chains = [], []
        for template_idx, matches in self._runs(tokens).items():
            if template_idx < self._n_phrases:
                phrase_hits += [
                    (self._labels[template_idx], match.end - match.length)
                    for match in matches
                ]
            else:
                chains += self._chains(template_idx, matches)
        spans = [
            (self._labels[chain.template], chain.start, chain.end, chain.coverage)
            for chain in sorted(
                self._best_disjoint(chains, len(tokens)), key=lambda chain: chain.start
            )
        ]
        coverage = (
            1.0
            if phrase_hits
            else max((chain.coverage for chain in chains), default=0.0)
        )
        return sorted(phrase_hits, key=lambda hit: hit[::-1]), spans, coverage

    def _runs(self, tokens: np.ndarray) -> dict[int, list[_MaximalMatch]]:
        """Return each template's maximal matches that meet its minimum length, ordered by document end position."""
        in_vocab_positions = np.flatnonzero(tokens >= 0)
        stream = zip(in_vocab_positions.tolist(), tokens[in_vocab_positions].tolist())
        matches = defaultdict(list)
        for position, state, max_length in self._automaton.matching_statistics(stream):
            end = position + 1
            for (template_idx, template_end), length in self._automaton.occurrences(
                state, max_length
            ).items():
                sequence = self._sequences[template_idx]
                can_extend = (
                    end < len(tokens)
                    and template_end < len(sequence)
                    and tokens[end] == sequence[template_end]
                )
                if length >= self._min_runs[template_idx] and not can_extend:
                    matches[template_idx].append(
                        _MaximalMatch(end, template_end, length)
                    )
        return matches

    def _chains(
        self, template_idx: int, matches: list[_MaximalMatch]
    ) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match."""
        chains: list[_MatchChain] = []
        for match in matches:
            n_covered = match.length
            start = match.end - match.length
            for i in reversed(range(len(chains))):
                previous = matches[i]
                if match.end - match.length - previous.end > self._max_gap:
                    break
                gain = min(
                    match.length,
                    match.end - previous.end,
                    match.template_end - previous.template_end,
                )
                if gain > 0 and chains[i].n_covered + gain > n_covered:
                    n_covered = chains[i].n_covered + gain
                    start = chains[i].start
            chains.append(
                _MatchChain(
                    n_covered,
                    n_covered / len(self._sequences[template_idx]),
                    template_idx,
                    start,
                    match.end,
                )
            )
        return chains

    def _best_disjoint(
        self, chains: list[_MatchChain], n_words: int
    ) -> Iterator[_MatchChain]:
        is_covered = np.zeros(n_words, bool)
        for chain in sorted(
            chains,
            key=lambda chain: (
                -chain.n_covered,
                -chain.coverage,
                chain.template,
                chain.start,
            ),
        ):
            required_coverage = (
                1.0
                if len(self._sequences[chain.template]) <= _MAX_NAME_WORDS
                else self._min_coverage
            )
            if (
                chain.coverage >= required_coverage
                and not is_covered[chain.start : chain.end].any()
            ):
                is_covered[chain.start : chain.end] = True
                yield chain
