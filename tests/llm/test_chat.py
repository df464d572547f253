import random

from periodica.llm.chat import format_chats, read_chats

TURNS = "conv_id long, turn long, role string, text string, formatted string"
# Made-up turns that hold the grammar's own control strings, whole, escaped and cut.
HARD = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s>", "ends with <", "/s>", " [/INST] ", "[\\INST]\\", "", None, "$1 \\2", "line\nbreak é😀"]


def test_every_text_comes_back(spark):
    rows = [(conv, turn, "assistant" if turn % 2 else "user", text, "x") for conv in (1, 2)
            for turn, text in enumerate(HARD if conv == 1 else HARD[::-1])]
    chats = format_chats(spark.createDataFrame(rows, TURNS).repartition(3))
    for row in read_chats(chats).collect():
        want = [(role, text or "") for conv, _, role, text, _ in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == want
        assert row.loss_text == "".join(text for role, text in want if role == "assistant")


def test_ordinary_text_is_written_as_it_is(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "Hi <b>!", None), (1, 0, "user", "Hello", None)], TURNS)
    row = format_chats(turns).first()
    assert row.formatted == "<s>[INST] user [/INST] Hello</s><s>[INST] assistant [/INST] Hi <b>!</s>"
    assert [row.formatted[start - 1:start - 1 + length] for start, length in row.loss_spans] == ["Hi <b>!"]


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, None, None, None, None), (1, 0, "a [/INST] b", "x", None), (1, 0, "a [/INST] b", "x", None)], TURNS)
    assert [tuple(turn) for turn in read_chats(format_chats(turns)).first().turns] == [("", "")] + [("a [/INST] b", "x")] * 2
    assert format_chats(turns.limit(0)).count() == 0


def test_random_pieces_of_the_grammar_come_back(spark):
    """Made-up turns put together from pieces of control strings."""
    rng = random.Random(3)
    pieces = ["<", "[", "/", "\\", "s>", "INST]", "</s>", "[INST]", " [/INST] ", " ", "a", "$1", "\n"]

    def text(most):
        return "".join(rng.choice(pieces) for _ in range(rng.randint(0, most)))

    rows = [(conv, turn, rng.choice(["assistant", "user", text(5)]), text(12), None) for conv in range(150) for turn in range(6)]
    for row in read_chats(format_chats(spark.createDataFrame(rows, TURNS))).collect():
        want = [(role, said) for conv, _, role, said, _ in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == want
        assert row.loss_text == "".join(said for role, said in want if role == "assistant")
