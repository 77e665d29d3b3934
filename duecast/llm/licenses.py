"""Detect licence name mentions and licence notices in text.

The words of all name and notice templates are indexed in one generalised suffix automaton. A single
pass over a text yields its matching statistics: the longest template match ending at each word.
Long matches that occur in the same order in the text and the template are chained, so a notice is
recognised despite edits, filled-in names and comment markers. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from duecast.llm.batches import chunk_slices
from duecast.llm.columns import pack_row, unpack_row, sanitize_text
from duecast.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from duecast.llm.suffix_automaton import SuffixAutomaton
from duecast.llm.words import PUNCTUATION_SPLIT_RULE, split_words

Templates = Sequence[tuple[str, str]]

_LONG_MATCH_WORDS = 3
# Notices up to this many words must match in full, since one changed word alters their meaning.
_SHORT_NOTICE_WORDS = 12

_MENTION_TYPE = pa.struct({"label": pa.string(), "word": pa.int64()})
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class _Match(NamedTuple):
    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    start: int
    end: int
    covered: int
    template: int


class LicenseScanner:
    """Finds licence ``names`` and ``notices`` in texts. See ``scan_licenses`` for the parameters."""

    def __init__(
        self, names: Templates, notices: Templates, min_coverage: float, max_gap: int
    ):
        self.labels, template_texts = zip(*names, *notices)
        words = split_words(pa.array(template_texts), PUNCTUATION_SPLIT_RULE)
        self.sizes = np.diff(words.bounds).tolist()
        if not all(self.sizes):
            raise ValueError("a licence template has no words")
        self.alphabet = words.distinct
        self.automaton = SuffixAutomaton(
            [words.codes[start:end].tolist() for start, end in pairwise(words.bounds)]
        )
        self.names = len(names)
        self.shortest = min(_LONG_MATCH_WORDS, *self.sizes)
        self.min_coverage = min_coverage
        self.max_gap = max_gap

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list, list]]:
        """Yield the word count, mentions and spans of each text."""
        words = split_words(texts, PUNCTUATION_SPLIT_RULE)
        symbols = (
            pc.index_in(words.distinct, self.alphabet)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        for start, end in pairwise(words.bounds.tolist()):
            known_positions = np.flatnonzero(symbols[start:end] >= 0)
            yield end - start, *self._findings(
                zip(known_positions.tolist(), symbols[start + known_positions].tolist())
            )

    def _findings(self, stream: Iterable[tuple[int, int]]) -> tuple[list, list]:
        mentions = []
        matches_by_template = defaultdict(dict)
        for position, state, length in self.automaton.matching_statistics(stream):
            if length < self.shortest:
                continue
            end = position + 1
            occurrences = self.automaton.occurrences(state, length, self.shortest)
            for (template, template_end), match_length in occurrences.items():
                is_full_match = match_length == self.sizes[template]
                if template < self.names:
                    if is_full_match:
                        mentions.append((self.labels[template], end - match_length))
                elif is_full_match or match_length >= _LONG_MATCH_WORDS:
                    # Key by start position so that an extended match overwrites its shorter prefix.
                    start = (end - match_length, template_end - match_length)
                    matches_by_template[template][start] = _Match(
                        end, template_end, match_length
                    )

        chains = (
            self._chains(template, matches.values())
            for template, matches in matches_by_template.items()
        )
        mentions.sort(key=lambda mention: mention[::-1])
        return mentions, self._spans(chain.from_iterable(chains))

    def _chains(self, template: int, matches: Iterable[_Match]) -> list[_Chain]:
        """Return the highest-coverage chain ending at each match, if it meets the required coverage."""
        sorted_matches, best_chains = sorted(matches), []
        for match in sorted_matches:
            match_start = start = match.end - match.length
            covered = match.length
            for i in reversed(range(len(best_chains))):
                previous = sorted_matches[i]
                if previous.end < match_start - self.max_gap:
                    break
                advance = min(
                    match.end - previous.end, match.template_end - previous.template_end
                )
                if (
                    advance > 0
                    and best_chains[i].covered + min(advance, match.length) > covered
                ):
                    start = best_chains[i].start
                    covered = best_chains[i].covered + min(advance, match.length)
            best_chains.append(_Chain(start, match.end, covered, template))
        size = self.sizes[template]
        min_covered = size if size <= _SHORT_NOTICE_WORDS else self.min_coverage * size
        return [
            candidate for candidate in best_chains if candidate.covered >= min_covered
        ]

    def _spans(self, chains: Iterable[_Chain]) -> list[tuple[str, int, int, float]]:
        """Convert chains to spans, resolving overlaps by highest score (covered minus missing words)."""

        def score_chain(candidate: _Chain) -> int:
            return 2 * candidate.covered - self.sizes[candidate.template]

        selected: list[_Chain] = []
        for candidate in sorted(chains):
            if not selected or selected[-1].end <= candidate.start:
                selected.append(candidate)
            elif score_chain(candidate) > score_chain(selected[-1]):
                selected[-1] = candidate
        return [
            (self.labels[template], start, end, covered / self.sizes[template])
            for start, end, covered, template in selected
        ]


def scan_licenses(
    docs: DataFrame,
    names: Templates = LICENSE_NAMES,
    notices: Templates = LICENSE_NOTICES,
    min_coverage: float = 0.6,
    max_gap: int = 30,
) -> DataFrame:
    """Add columns with the licence findings in ``text``, replacing any of the same name.

    Words are split on non-alphanumeric ASCII characters, matched ignoring ASCII case, and indexed
    from 0. ``n_words`` is the word count. ``mentions`` lists the label and first ``word`` index of
    every occurrence of one of the ``names``, in order. ``spans`` lists the label, ``start``,
    exclusive ``end`` and ``coverage`` of each span that covers at least ``min_coverage`` of a notice
    with at most ``max_gap`` words between matches. Spans do not overlap: the best-matching notice
    is reported, with ties going to the earlier one.

    All rows are preserved, including duplicates. A null or empty text has no words and no findings.
    Long texts are scanned in full, in linear time.
    """
    scanner = LicenseScanner(names, notices, min_coverage, max_gap)

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def license_findings(texts: pa.Array) -> pa.Array:
        results = [
            findings
            for chunk_slice in chunk_slices(texts)
            for findings in scanner.scan(texts[chunk_slice])
        ]
        return pa.array(results, _FINDINGS_TYPE)

    scanned_df = pack_row(docs, found=license_findings(sanitize_text()))
    return unpack_row(scanned_df, "found.n_words", "found.mentions", "found.spans")
