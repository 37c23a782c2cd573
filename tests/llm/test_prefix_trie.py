"""All chat turns here are made up for the tests."""

import random
from itertools import product
from os.path import commonprefix

from pyspark.sql import functions as F

from starcast.llm import prefix_trie
from starcast.llm.prefix_trie import PrefixTrie, two_fattest
from starcast.llm.queries import prefix_report
from starcast.llm.turn_paths import word_count
from starcast.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.llm.plain_trie import TURN_SCHEMA, group_conversations, prefix_rows
from tests.support import collect_tuples


def words_to_turns(words: dict[int, str]) -> list[tuple]:
    """Convert each word to a conversation with one turn per character."""
    return [
        (conv_id, turn, "user", f"{char} " * (ord(char) % 4 + 1))
        for conv_id in words
        for turn, char in enumerate(words[conv_id])
    ]


def generate_shared_prefix_words(count: int, max_length: int) -> list[str]:
    """Generate words by appending an optional random suffix to a prefix of an earlier word."""
    rng, words = random.Random(3), ["a"]
    while len(words) < count:
        suffix = "".join(rng.choices("abc", k=rng.choice([0, 0, 1, 3, max_length])))
        words.append(
            (rng.choice(words)[: rng.randrange(max_length + 4)] + suffix)[:max_length]
            or "b"
        )
    return words


def test_two_fattest_returns_number_with_most_trailing_zeros(spark):
    intervals_df = create_local_dataframe(
        spark,
        [(low, high) for high in range(70) for low in range(high)],
        "low int, high int",
    )
    for low, high, actual in intervals_df.withColumn(
        "found", two_fattest(F.col("low"), F.col("high"))
    ).collect():
        assert actual == max(
            range(low + 1, high + 1), key=lambda number: number & -number
        )


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a \t\n\x0b\x0c\r\x1c\xa0🙂", repeat=length)
    ]
    counts_df = create_local_dataframe(spark, zip(texts), "text string").withColumn(
        "words", word_count(F.col("text"))
    )
    assert dict(counts_df.collect()) == {
        text: len(text.encode().split()) for text in texts
    }


def test_prefix_report_matches_reference_on_edge_cases_and_skewed_data(spark):
    long_text = generate_prose(1, 200_000)
    rows = [
        (n, turn, "user", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for turn in (None, 5)
    ]
    rows += [
        (20, 1, "b", "tie"),
        (20, 1, "a", "tie z"),
        (20, 1, "a", "tie z"),
        (20, 1, "a", "tie"),
    ]
    rows += [(21, 7, "a", "tie")]
    rows += [
        (30, 0, None, "ab"),
        (31, 0, "", "ab"),
        (32, 0, "a", "b"),
        (32, None, "a:", "b"),
        (33, 0, "a", ":b"),
    ]
    rows += [
        (40, 0, "user", long_text),
        (41, 0, "user", long_text),
        (42, 0, "user", f"{long_text}."),
    ]
    shared_prefix_texts = [f"{long_text[:500]}{letter}" for letter in "abcdef"]
    rows += [(60, 3, "user", text) for text in shared_prefix_texts[::-1]] + [
        (61, n, "user", shared_prefix_texts[n]) for n in range(6)
    ]
    rows += [(n * 97, 0, "user", "the same") for n in range(-3000, 3000) if n]
    turns_df = with_clashing_columns(
        create_local_dataframe(
            spark, [*rows, (None, 0, "user", "nobody's")], TURN_SCHEMA
        )
    )
    conv_ids_df = create_local_dataframe(
        spark, [(-(2**62),), (50,), (50,), (20,), (None,)], "conv_id bigint"
    )
    assert collect_tuples(prefix_report(turns_df, conv_ids_df)) == prefix_rows(
        group_conversations(rows) | {-(2**62): (), 50: ()}
    )


def test_prefix_report_is_empty_for_empty_input(spark):
    assert prefix_report(create_local_dataframe(spark, [], TURN_SCHEMA)).isEmpty()


def test_segmented_insert_into_saved_trie_matches_reference(
    spark, no_broadcast, output
):
    rows = words_to_turns(dict(enumerate(generate_shared_prefix_words(60, 10))))
    turns_df = create_local_dataframe(spark, rows, TURN_SCHEMA)
    PrefixTrie.empty(spark, 3).insert(turns_df.filter("conv_id >= 40")).save(output)
    trie = PrefixTrie.load(spark, output).insert(turns_df.filter("conv_id < 40"))
    assert collect_tuples(trie.expand().drop("prefix")) == [
        row[:-1] for row in prefix_rows(group_conversations(rows))
    ]


def test_deep_trie_is_compact_builds_in_few_batches_and_finds_longest_prefixes(
    spark, monkeypatch
):
    batch_calls = []
    original_with_batch = prefix_trie._with_batch
    monkeypatch.setattr(
        prefix_trie,
        "_with_batch",
        lambda *args: batch_calls.append(1) or original_with_batch(*args),
    )
    words = generate_shared_prefix_words(400, 45)
    inserted_words = [*words[:40], *["d" * length + "e" for length in range(60)]]
    rows = words_to_turns(dict(enumerate(inserted_words)))
    trie = PrefixTrie.empty(spark).insert(
        create_local_dataframe(spark, rows, TURN_SCHEMA)
    )
    assert collect_tuples(trie.expand().drop("prefix")) == [
        row[:-1] for row in prefix_rows(group_conversations(rows))
    ]
    assert trie.nodes.count() == len(
        {
            commonprefix([first, second])
            for first in inserted_words
            for second in inserted_words
        }
    )
    assert len(batch_calls) <= 10
    shared_turns_df = trie.shared_turns(
        create_local_dataframe(
            spark, words_to_turns(dict(enumerate(words))), TURN_SCHEMA
        )
    )
    assert collect_tuples(shared_turns_df) == list(
        enumerate(
            max(len(commonprefix([word, inserted])) for inserted in inserted_words)
            for word in words
        )
    )
