"""The trie's nodes equal those of a plain version that builds every prefix."""

import hashlib
import random
from collections import defaultdict

from billshift.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string, total long"


def table(spark, conversations):
    """Turns in shuffled order, and further columns whose names the operator uses itself; the chats are made up."""
    rows = [(c, i, role, text, 7, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_trie(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    subtree = lambda node: [node, *(n for child in below[node] for n in subtree(child))]
    out = set()
    for node, convs in members.items():
        under = subtree(node)
        ends = ",".join(str(c) for c, length in sorted(convs) if length == len(node))
        out.add(
            (
                min(convs)[0],
                len(node),
                min(members[node[:-1]])[0] if node else None,
                len(convs),
                len(below[node]),
                sum(not below[n] for n in under),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


def made_up(count=120):
    rng = random.Random(7)
    texts = ["hello", "héllo", "", None, "why?", "because of the weather " * 20]
    chats = {}
    for conv in rng.sample(range(1000), count):
        copied = list(rng.choice(list(chats.values()))) if chats and rng.random() < 0.6 else []
        cut = rng.randint(0, len(copied))
        own = [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randint(0, 4))]
        chats[conv] = copied[:cut] + own
    return chats


def check(spark, chats, ids=None):
    found = list(map(tuple, trie.conversation_trie(table(spark, chats), ids).collect()))
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(chats)


def test_nodes_equal_plain_version(spark):
    chats = made_up()
    check(spark, chats, spark.createDataFrame([(c,) for c in [*chats, *chats]], "conv_id long"))


def test_without_ids_only_conversations_with_turns_count(spark):
    check(spark, {c: turns for c, turns in made_up(40).items() if turns})


def test_long_end_lists_are_joined_in_order(spark, monkeypatch):
    monkeypatch.setattr(trie, "LISTED_BITS", 2)
    check(spark, {c: [("user", "same")] for c in random.Random(2).sample(range(10_000), 300)})


def test_equal_turn_numbers_and_missing_ids(spark):
    rows = [(5, None, "user", "b"), (5, None, "user", "a"), (5, 0, "user", "c"), (6, None, "user", "a"), (6, None, "user", "b"), (6, 0, "user", "c"), (None, 0, "user", "c")]
    nodes = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((n["depth"], n["n_convs"]) for n in nodes) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_empty_table(spark):
    assert trie.conversation_trie(table(spark, made_up(5)).limit(0)).count() == 0
