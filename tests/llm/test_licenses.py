from hypothesis import given, settings
from hypothesis import strategies as st

from setwright.llm.license_notices import NOTICES
from setwright.llm.licenses import scan_licenses
from setwright.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12)
MIT = NOTICES[0][1]


def common_suffix_length(left, right):
    return next(
        (n for n, (a, b) in enumerate(zip(left[::-1], right[::-1])) if a != b),
        min(len(left), len(right)),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), TOKENS, st.integers(1, 3))
def test_automaton_finds_all_matches_of_at_least_min_length(
    sequences, text, min_length
):
    automaton = SuffixAutomaton(sequences, min_length)
    actual = {
        (position, *location): match_length
        for position, state, length in automaton.matching_statistics(enumerate(text))
        for location, match_length in automaton.occurrences(state, length).items()
    }
    assert actual == {
        (position, sequence_id, end): match_length
        for position in range(len(text))
        for sequence_id, sequence in enumerate(sequences)
        for end in range(1, len(sequence) + 1)
        if (match_length := common_suffix_length(text[: position + 1], sequence[:end]))
        >= min_length
    }


def test_each_notice_matches_only_its_own_label(spark):
    results = collect_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    f"{generate_text(1, 10)} {text} {generate_text(2, 10)}"
                    for _, text in NOTICES
                ],
            )
        )
    )
    for doc_id, (label, _) in enumerate(NOTICES):
        assert [tuple(span) for span in results[doc_id].spans] == [
            (label, 10, results[doc_id].n_words - 10, 1.0)
        ]


def test_matches_are_chained_across_edits_but_not_long_gaps_or_reordering(spark):
    words = MIT.split()
    prefix = " ".join(words[:40])
    suffix = " ".join(words[40:])
    edited = (
        MIT.replace("any person", "anyone at all")
        .replace("sublicense, ", "")
        .upper()
        .replace(" ", "\n # ")
    )
    texts = [
        edited,
        f"{prefix} {generate_text(1, 30)} {suffix}",
        f"{suffix} {prefix}",
        f"{MIT} {MIT}",
    ]
    results = collect_by_id(
        scan_licenses(
            documents(spark, [*texts, "GNU General Public License, version 1"])
        )
    )
    assert [[span.label for span in results[i].spans] for i in range(5)] == [
        ["mit"],
        [],
        [],
        ["mit", "mit"],
        [],
    ]
    assert 0.9 < results[0].coverage < 1
    assert 0.4 < results[1].coverage < 0.6


def test_finds_all_phrase_matches_within_document_boundaries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "la la la",
        "la",
        "LA_la",
        "la éla",
        f"{generate_long_text()} la-la",
        "la la la",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "spans", "n_words"
    ).coalesce(1)
    results = collect_by_id(scan_licenses(docs, phrases=[("song", "La la")]))
    starts = [
        [hit.start for hit in results[doc_id].phrase_hits]
        for doc_id in range(len(texts))
    ]
    assert starts == [[]] * len(EDGE_CASE_TEXTS) + [
        [0, 1],
        [],
        [0],
        [],
        [400_000],
        [0, 1],
    ]
    assert (results[0].n_words, results[0].spans, results[0].coverage) == (0, [], 0)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
