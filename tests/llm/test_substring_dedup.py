import pytest

from platewatch.llm import substring_dedup
from platewatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_words,
    split_words,
)


def assert_matches_brute_force(spark, rows, window, **options):
    deduped_df = substring_dedup.remove_repeated_spans(
        make_documents_df(spark, rows), window, **options
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_df.collect()
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(remaining),
            remaining,
        )
        for (doc_id, text), remaining in zip(
            rows, corpora.remove_duplicate_windows(rows, window)
        )
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_matching_statistics_count_only_earlier_documents(dice):
    passages = [
        (dice.randrange(5), dice.choices("ab", k=dice.randrange(25))) for _ in range(9)
    ]
    automaton = SuffixAutomaton(passages)
    for doc_id in range(6):
        earlier_text = "|".join(
            "".join(words) for source_id, words in passages if source_id < doc_id
        )
        text = "".join(dice.choices("aabbc", k=200))
        expected = [
            max(
                length
                for length in range(end + 1)
                if text[end - length : end] in earlier_text
            )
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matching_statistics(text, doc_id) == expected


def test_handles_shared_passages_duplicates_and_min_length_boundary(spark, dice):
    passage = generate_words(dice, 70)
    long_text = generate_words(dice, 4000)
    texts = [
        generate_words(dice, dice.randrange(30))
        + passage[:length]
        + generate_words(dice, 3)
        for length in [49, 50, 51, 70] * 10
    ]
    texts += [
        long_text,
        long_text,
        replace_random_words(dice, long_text, 60),
        generate_words(dice, 60) * 3,
    ]
    texts += [
        ["la"] * 49,
        ["la"] * 50,
        ["la"] * 900,
        [word.upper() for word in passage],
    ]
    rows = [
        (dice.randrange(-99, 10**12), dice.choice(" \n\t").join(words))
        for words in texts
    ]
    assert_matches_brute_force(
        spark, [*rows, rows[3], (None, rows[3][1]), *EDGE_CASE_ROWS], 50
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("window", [1, 9])
def test_heavily_sharded_dedup_matches_brute_force_on_repetitive_text(
    spark, dice, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "_SHARD_BLOCKS", 6)
    monkeypatch.setattr(substring_dedup, "_LANE_BLOCKS", 20)
    texts = [
        " ".join(dice.choices("abc", k=dice.choice([5, 40, 700]))) for _ in range(60)
    ]
    rows = [(dice.randrange(50), text) for text in texts]
    assert_matches_brute_force(spark, rows, window, broadcast_shards=1)


def test_span_removal_preserves_whitespace_and_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ny a  b c\tz\n"),
        (3, "a b c"),
        (4, None),
        (5, "q\ta b c "),
    ]
    docs_df = make_documents_df(spark, [*rows, (6, "")])
    deduped_df = substring_dedup.strip_repeated_spans(docs_df, min_words=3)
    assert deduped_df.columns == docs_df.columns
    expected = {1: "a b c", 2: " x\n\ny z\n", 4: None, 5: "q", 6: ""}
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_repeated_spans(make_documents_df(spark, [])).collect()
        == []
    )
