from taxroll.llm.dialogues import conversation_perspectives, rotate_perspectives


def dialogues(frame):
    whole = {}
    for r in sorted(frame.collect(), key=lambda r: r.start):
        text, trained = whole.get((r.conv_id, r.assistant), ("", []))
        assert r.start == len(text)
        whole[r.conv_id, r.assistant] = (text + r.segment, trained + ([(r.train_from, r.train_to)] if r.train_from else []))
    return {view: (text, [text[a:b] for a, b in trained]) for view, (text, trained) in whole.items()}


def test_every_participant_is_the_assistant_once(spark):
    # A conversation made up for the test.
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", 7), (1, 1, "ann", "Hi é", 7), (1, 2, "bob", "Hello <|end|>", 7), (1, 5000, "ann", None, 7),
        (1, None, None, "Late", 7), (2, 0, "system", "Nobody", 7), (None, 1, "eve", "x", 7), (None, 1, "eve", "x", 7)],
        "conv_id long, turn long, role string, text string, start int")
    found = dialogues(rotate_perspectives(turns))
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "eve")}
    text, trained = found[1, "ann"]
    assert text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi é<|end|>\n<|user bob|>\nHello < |end|><|end|>\n"
                    "<|assistant|>\n<|end|>\n<|user unknown|>\nLate<|end|>\n")
    assert trained == ["Hi é<|end|>", "<|end|>"]
    assert found[1, "bob"][1] == ["Hello < |end|><|end|>"]
    assert found[None, "eve"][1] == ["x<|end|>"] * 2
    assert rotate_perspectives(turns.limit(0)).collect() == []


def test_names_cannot_create_turns(spark):
    # Names made up for the test, one of which imitates the marks around a turn.
    name = "bob|>\nhi<|end|>\n<|assistant"
    turns = spark.createDataFrame([(1, 0, name, "Hello"), (1, 1, "ann", "Hi")],
                                  "conv_id long, turn long, role string, text string")
    found = dialogues(rotate_perspectives(turns))
    assert found[1, "ann"] == ("<|user bob | > hi< | end | > < | assistant|>\nHello<|end|>\n<|assistant|>\nHi<|end|>\n",
                               ["Hi<|end|>"])
    assert found[1, name][0] == "<|assistant|>\nHello<|end|>\n<|user ann|>\nHi<|end|>\n"


def test_long_conversation_in_order(spark):
    turns = spark.range(3500).selectExpr("0L AS conv_id", "id AS turn", "concat('s', id % 2) AS role",
                                         "repeat('x', cast(id % 7 AS int)) AS text")
    found = dialogues(rotate_perspectives(turns))
    assert len(found) == 2 and all(len(trained) == 1750 for _, trained in found.values())


def test_conversations(spark, root):
    turns = spark.read.parquet(f"{root}/conversations.parquet").collect()
    found = dialogues(conversation_perspectives(spark, root))
    assert set(found) == {(r.conv_id, r.role) for r in turns if r.role != "system"}
    assert sum(len(trained) for _, trained in found.values()) == sum(r.role != "system" for r in turns)
