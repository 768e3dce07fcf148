import hashlib
import random
import re
from collections import Counter

import pytest

from devicetrends.llm import conversation_repair
from devicetrends.llm.conversation_repair import repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        key = (role or "", text or "")
        found.append("b" if not stripped else "d" if key in seen else "t" if stripped[-1] not in ".!?" else "-")
        seen.add(key)
    return found


def cheapest(turns):
    """The least cost, edits and repaired turns, by a search over all edits in the order of their cost."""
    import heapq

    found = faults(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, lines
        # Only the last role and whether there is one matter for what may follow.
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        fits = lambda r: re.fullmatch(r"s?(ua)*u?", roles + r)
        for name in ("user", "assistant"):
            if fits(name[0]):
                heapq.heappush(queue, (cost + 2, audit + "I", at, roles + name[0], (*lines, f"{name}:")))
        if at == len(turns):
            continue
        (role, text), fault = turns[at], found[at]
        role, text = role or "", text or ""
        heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, lines))
        if fault in "t-":
            extra = fault == "t"
            if role[:1] in ("s", "u", "a") and fits(role[0]):
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
            for name in ("user", "assistant"):
                if fits(name[0]):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + name[0], (*lines, f"{name}:{text}")))


@pytest.mark.parametrize("piece", [2, 8192])
def test_reports_equal_a_search_over_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rng = random.Random(7)
    convs = {}
    for conv in range(150):
        roles = rng.choices(["user", "assistant", "system", "tool", None], [8, 8, 2, 1, 1], k=rng.randrange(1, 14))
        convs[conv] = [(r, rng.choice([f"Made up {n}.", f"Made up {n}", "Again!", "", " \n", None])) for n, r in enumerate(roles)]
    convs[150] = [(("user", "assistant")[n % 2], f"Line {n}.") for n in range(300)]
    convs[151] = [("user", f"Line {n}?") for n in range(120)]
    rows = [(c, 2 * n if n else None, role, text, "more") for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = repair_report(repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, conv string"))).collect()
    assert len(found) == len(convs)
    for r in found:
        turns = convs[r.conv]
        cost, audit, lines = cheapest(turns)
        count = Counter(faults(turns))
        initials = [(role or "x")[0] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated, r.illegal) == (count["b"], count["d"], count["t"], illegal)
        assert r.gaps == max(0, len(turns) - 2)


def test_repeated_turns_and_no_rows(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [("a", 1, "user", "Hi."), ("a", 1, "user", "Hi."), ("a", 1, "user", "Hi."), (None, None, None, None)]
    found = {r.conv: r for r in repair_report(repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert (found["a"].audit, found["a"].cost, found["a"].gaps, found["a"].duplicate) == ("KDDI", 8, 0, 2)
    assert (found[None].audit, found[None].blank) == ("D", 1)
    assert repair_report(repair_conversations(spark.createDataFrame([], schema))).collect() == []
