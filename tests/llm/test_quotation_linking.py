import random
import re

import pytest

from devicetrends.llm import quotation_linking
from devicetrends.llm.quotation_linking import reply_ordered

SCHEMA = "conv_id long, turn long, role string, text string, thread string, lines string"
#: Made-up mail exchanges.
MESSAGES = [
    (1, 0, "ann", "Shall we meet?\nOn Monday?"),
    (1, 1, "bob", "The roof leaks."),
    (1, 2, "cid", "> shall  we MEET?\n> On Monday?\nYes."),
    (1, 3, "dan", "> > Shall we meet?\n> Yes.\nFine by me."),
    (1, 4, "eve", ">The roof leaks.\n\nCall someone."),
    (1, 5, "ann", "> Nobody wrote this\nWhat?"),
    (1, 6, "bob", ">> Shall we meet?\nOnly the oldest part is known."),
    (2, 0, "ann", "> Yes.\nAnother conversation."),
    (2, 1, "bob", None),
    (2, None, "bob", "> Another conversation.\nWhen?"),
    (None, 1, None, "Lost"),
]


def test_threads_follow_the_quotes(spark):
    found = reply_ordered(spark.createDataFrame([(*m, None, None) for m in MESSAGES], SCHEMA)).collect()
    rows = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in found}
    assert rows == {
        (1, 0): ("Shall we meet?\nOn Monday?", None, 0, 0),
        (1, 1): ("The roof leaks.", None, 1, 0),
        (1, 2): ("Yes.", 0, 0, 1),
        (1, 3): ("Fine by me.", 2, 0, 2),
        (1, 4): ("Call someone.", 1, 1, 1),
        (1, 5): ("What?", None, 5, 0),
        (1, 6): ("Only the oldest part is known.", 0, 0, 1),
        (2, 0): ("Another conversation.", None, 0, 0),
        (2, 1): ("", None, 1, 0),
        (2, None): ("When?", None, None, 0),
        (None, 1): ("Lost", None, 1, 0),
    }
    assert [r.turn for r in found if r.conv_id == 1] == [0, 2, 3, 6, 1, 4, 5]


def test_long_chain_repeats_and_no_rows(spark):
    chain = [(1, n, "a", f"> line {n - 1}\nline {n}", None, None) for n in range(40)]
    found = reply_ordered(spark.createDataFrame(chain + chain[-1:], SCHEMA)).collect()
    assert [(r.thread, r.depth) for r in found] == [(0, n) for n in [*range(40), 39]]
    assert reply_ordered(spark.createDataFrame([], SCHEMA)).collect() == []


def plain_runs(text):
    """The passages of a text as (level, normalised lines)."""
    runs = []
    for line in re.split("\r?\n", text or ""):
        marks = re.match(r"(?:[ \t]*>)*", line)[0]
        if not runs or runs[-1][0] != marks.count(">"):
            runs.append((marks.count(">"), []))
        runs[-1][1].append(" ".join(line[len(marks) :].split()).lower())
    return [(level, [line for line in lines if line]) for level, lines in runs if any(lines)]


def plain_reply(texts, turn):
    """The turn that a message answers, by looking through all earlier ones."""
    sources = {}
    for level, lines in plain_runs(texts[turn]):
        for whole, parts in ((True, [(" ".join(lines), len(lines))]), (False, [(line, 1) for line in lines])):
            for part, size in parts if level else ():
                wrote = [t for t in range(turn) for n, own in plain_runs(texts[t]) if n == 0 and part in (" ".join(own), *own)]
                if wrote:
                    key = (-level, whole, max(wrote))
                    sources[key] = sources.get(key, 0) + size
    return max(((level, whole, size, t) for (level, whole, t), size in sources.items()), default=(None,))[-1]


@pytest.mark.parametrize("block", [4, quotation_linking.BLOCK])
def test_repeated_lines_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(quotation_linking, "BLOCK", block)
    rng = random.Random(5)
    talks = []  # made-up mail exchanges in which few lines recur often
    for _ in range(12):
        texts = []
        for turn in range(25):
            quoted = rng.choice(texts).split("\n") if turn and rng.random() < 0.8 else []
            quoted = [f"> {line}" for line in quoted if rng.random() < 0.9]
            texts.append("\n".join(quoted + rng.choices(["ok", "Thanks", "see you", "a  b", ""], k=rng.randrange(1, 4))))
        talks.append(texts)
    rows = [(c, t, "a", text, None, None) for c, texts in enumerate(talks) for t, text in enumerate(texts)]
    found = {(r.conv_id, r.turn): r.reply_to for r in reply_ordered(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(c, t): plain_reply(texts, t) for c, texts in enumerate(talks) for t in range(len(texts))}
    assert len({v for v in found.values() if v is not None}) > 10


def test_very_long_text(spark):
    long = "\n".join(f"line {i}" for i in range(50_000))  # made up
    rows = [(1, 0, "a", long, None, None), (1, 1, "b", "> " + long.replace("\n", "\n> ") + "\nyes", None, None)]
    found = reply_ordered(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.reply_to, r.quoted_lines) for r in found] == [(None, 0), (0, 50_000)]
