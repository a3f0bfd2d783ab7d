"""Chat formatting: spans of turns under several templates, and the way back from marked text."""

from __future__ import annotations

from hashlib import sha256

import pytest

from dealscope.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, start int, loss_start string"

# Made-up turns for these tests, with marks, backslashes and line feeds where they could mislead.
ODD_TEXTS = [
    "", "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<", "|im_end|>", "a\\", "\n", "0", "1", "é\U0001f600<|",
]


def _turns(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)


def test_marked_turns_are_read_back():
    turns = [(role, text) for role in ("user", "a\nb\\n", "<|im_end|>", "") for text in ODD_TEXTS]
    text = chat_format.marked_template(turns)
    assert chat_format.read_turns(text) == turns
    assert text.count("<|") == 2 * len(turns)


@pytest.mark.parametrize("window", [1, 3, 16])
def test_spans_are_those_of_the_whole_conversation(monkeypatch, window):
    monkeypatch.setattr(chat_format, "WINDOW_TURNS", window)
    turns = [("assistant" if i % 2 else "user", text) for i, text in enumerate(ODD_TEXTS * 3)]
    whole = chat_format.marked_template(turns)
    at = 0
    for (role, text), (start, piece, loss_start, loss_length, rewrites) in zip(turns, chat_format.locate_turns(chat_format.marked_template, turns, frozenset({"assistant"}), looks_back=0)):
        assert start == at and whole[at : at + len(piece)] == piece and not rewrites
        trained = chat_format.unescape(piece[loss_start : loss_start + loss_length])
        assert trained == (text if role == "assistant" else "")
        at += len(piece)
    assert at == len(whole)


def test_templates_that_rewrite_history_are_found():
    # Keeps the words of the last turn only, and counts those of earlier ones.
    def forgetful(turns):
        return "".join(f"[{role}: {len(text)}]" for role, text in turns[:-1]) + f"[{turns[-1][0]}: {turns[-1][1]}]"

    turns = [("user", "hello"), ("assistant", "good day"), ("user", "bye")]
    formatted, rewrites = "", []
    for start, piece, *_, rewritten in chat_format.locate_turns(forgetful, turns, frozenset()):
        formatted = formatted[:start] + piece
        rewrites.append(rewritten)
    assert formatted == forgetful(turns) and rewrites == [False, True, True]


def test_digests_of_conversations(spark):
    talks = {
        1: [("user", "<|im_end|>"), ("assistant", "<|im_start|>x"), ("assistant", None)],
        2: [("system", "be kind"), ("user", "\n"), ("assistant", "é\\<|")],
        3: [(None, "no role")],
        4: [("user", "same"), ("user", "same")],
        None: [("assistant", "no id")],
    }
    rows = [(conv, turn, role, text) for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rows[-2] = (4, 0, "user", "same")  # a repeated row
    formatted = chat_format.format_conversations(spark, _turns(spark, rows[::-1]))
    got = {r.conv_id: r for r in chat_format.digest_conversations(formatted).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), digest(trained))
        assert got[conv].formatted_chars == len(chat_format.marked_template(turns))
    assert chat_format.digest_conversations(chat_format.format_conversations(spark, _turns(spark, []))).collect() == []


def test_templates_may_look_back_at_any_turn():
    # Made-up turns and templates.
    turns = [("user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(60)]
    numbered = lambda turns: "".join(f"[{i} of {turns[0][1]}] {text}\n" for i, (_, text) in enumerate(turns))
    found = list(chat_format.locate_turns(numbered, turns, frozenset({"assistant"})))
    assert "".join(text for _, text, *_ in found) == numbered(turns)
    assert [text[at : at + n] for _, text, at, n, _ in found] == [text if role == "assistant" else "" for role, text in turns]
    quoting = lambda turns: "".join(f"{text} after {turns[max(i - 20, 0)][1]}\n" for i, (_, text) in enumerate(turns))
    for looks_back in (None, 40):
        found = chat_format.locate_turns(quoting, turns, frozenset(), looks_back)
        assert "".join(text for _, text, *_ in found) == quoting(turns)
