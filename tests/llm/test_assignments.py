"""Shards of records and perspectives of conversations."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplens.llm.chat_perspectives import rotate_perspectives
from shoplens.llm.rendezvous_shards import assign_shards, number_slots


def test_shards_follow_weights_and_move_little(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "key")
    four = {s: 1.0 for s in range(4)}
    both = assign_shards(assign_shards(keys, ["key"], four), ["key"], four | {4: 2.0}, "grown")
    counts = Counter((r["shard"], r["grown"]) for r in both.collect())
    assert all(old == new or new == 4 for old, new in counts)
    assert abs(sum(n for (_, new), n in counts.items() if new == 4) / 20_000 - 2 / 6) < 0.02


def test_slots_are_gapless_with_repeated_and_null_rows(spark):
    rows = spark.createDataFrame([(None, 0)] * 50 + [(7, 0)] * 30 + [(i, i % 3) for i in range(200)], "key int, shard int")
    slots = number_slots(rows.withColumn("slot", F.lit("replaced")), buckets=8).collect()
    by_shard = {s: sorted(r["slot"] for r in slots if r["shard"] == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in by_shard.values())
    assert Counter((r["key"], r["shard"]) for r in slots) == Counter((r["key"], r["shard"]) for r in rows.collect())
    assert number_slots(rows.limit(0)).count() == 0


# the turns below are made up for the test
def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, messages string")


def dialogues(rows):
    """The messages of every dialogue in order."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["turn"] is not None, r["turn"] or 0, r["tie"])):
        found[r["conv_id"], r["assistant"]].append(r)
    return found


def test_every_participant_is_the_assistant_once(spark):
    talk = turns(spark, [(1, 0, "system", "Be brief.", "x"), (1, 1, "ann", "Hi", "x"), (1, 2, "bob", "Hello", "x"),
                         (1, 3, "eve", None, "x"), (1, 3, "eve", None, "x"), (2, 0, "system", "Alone", "x"),
                         (None, 0, "ann", "lost", "x"), (None, 0, None, "lost too", "x"), (3, None, "ann", "", "x")])
    got = dialogues(rotate_perspectives(talk).collect())
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "eve"), (None, "ann"), (None, "unknown"), (3, "ann")}
    bob = got[1, "bob"]
    assert "".join(r["text"] for r in bob) == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=eve\n<|im_end|>\n")
    assert [r["text"][r["target_start"]:] for r in bob if r["target"]] == ["Hello<|im_end|>\n"]
    assert [r["target"] for r in bob] == [False, False, True, False]
    assert rotate_perspectives(talk.limit(0)).count() == 0


def test_perspectives_match_a_plain_version_at_any_length(spark):
    """Short, long, crowded and far numbered conversations, all with their context."""
    said = [(1, i, "system" if i % 500 == 0 else f"p{i % 3}", f"m{i}") for i in range(3000)]
    said += [(2, 7, f"p{i % 2}", f"at once {i}") for i in range(400)]
    said += [(3, 10 ** 12 + 977 * i, "ann" if i else "system", f"m{i}") for i in range(5)]
    want = Counter()
    for conv, turn, speaker, text in said:
        for assistant in {s for c, _, s, _ in said if c == conv} - {"system"}:
            role = "assistant" if speaker == assistant else "system" if speaker == "system" else f"user name={speaker}"
            want[conv, assistant, turn, f"<|im_start|>{role}\n{text}<|im_end|>\n", speaker == assistant] += 1
    rows = rotate_perspectives(turns(spark, [(*s, "") for s in said])).collect()
    assert Counter((r["conv_id"], r["assistant"], r["turn"], r["text"], r["target"]) for r in rows) == want
    crowd = dialogues(rows)
    assert [r["tie"] for r in crowd[2, "p0"]] == [r["tie"] for r in crowd[2, "p1"]]
