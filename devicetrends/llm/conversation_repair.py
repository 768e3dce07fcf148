"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation may begin with a system message, and then user and
assistant take turns, the assistant last. The cheapest edits that make one of a
faulty conversation are a shortest path, found with the Viterbi algorithm: going
back from the end, every turn has a vector with the least cost to finish from
each of four states.

A conversation may be too long for one task, so it is cut into pieces that are
worked on in parallel. A piece starts from a guess at the vector behind it.
Vectors that differ only by a constant lead to the same choices, so they are
kept without it, and after some turns they hardly depend on the guess. Pieces
whose neighbour came to something else than they had guessed run again, until
none is left. The edits are then traced forward in the same way, with a guess at
the state in which a piece begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicetrends.llm.tables import WORD, in_small_batches
from devicetrends.session import settled

#: Turns in a piece, at most; a power of two.
PIECE = 8192
#: What follows a role in each state: at the start, after system, after user, after assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that may be inserted or given to a turn in each state, and where it leads.
WANTED = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: The cost to finish from each state when no turn is left.
END = (0, 4, 2, 0)
#: Steps of a turn: D deleted, K kept, u or a renamed to user or assistant; U or A stand for one inserted before it.
ROLES = {"u": "user", "a": "assistant", "U": "user", "A": "assistant"}
#: A turn's symbol is the letter of its role and its fault; this one stands for any other role.
OTHER_ROLE = "x"


def _options(turn: str, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, str, int, int]]:
    """What can be done with a turn: the edit's initial, the step, the state behind it and the cost to finish."""
    role, fault = turn
    yield "D", "D", state, DELETE + after[state]
    if fault in "bd":
        return
    extra = CUT_OFF if fault == "t" else 0
    if role in FOLLOWS[state]:
        to = FOLLOWS[state][role]
        yield "K", "K", to, extra + after[to]
    name, to = WANTED[state]
    yield "R", name, to, RENAME + extra + after[to]


@lru_cache(maxsize=None)
def _before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before a turn, from the one behind it."""
    costs = [min(o[3] for o in _options(turn, state, after)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[WANTED[state][1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _without_constant(vector: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(cost - min(vector) for cost in vector)


@lru_cache(maxsize=None)
def _steps(turn: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest steps for a turn, of equal ones those whose initials come first, and the state behind it."""
    costs, steps = _before(turn, after), ""
    while True:
        name, to = WANTED[state]
        options = [*_options(turn, state, after), ("I", name.upper(), to, INSERT + costs[to])]
        initial, step, to, _ = min(o for o in options if o[3] == costs[state])
        steps, state = steps + step, to
        if initial != "I":
            return steps, state


def _vectors(turns: str, end: str) -> list[tuple[int, ...]]:
    """The vectors behind each turn of a piece and, last, the one before its first turn; back to front."""
    vectors = [tuple(map(int, end.split(",")))]
    for at in range(len(turns) - 2, -2, -2):
        vectors.append(_without_constant(_before(turns[at : at + 2], vectors[-1])))
    return vectors


def _trace(turns: str, end: str, start: str) -> tuple[list[str], int]:
    """The steps for each turn of a piece, and the state behind it."""
    state, steps = int(start), []
    for at, after in zip(range(0, len(turns), 2), _vectors(turns, end)[-2::-1]):
        step, state = _steps(turns[at : at + 2], state, after)
        steps.append(step)
    return steps, state


@F.pandas_udf(T.StringType())
def _first_vector(turns: pd.Series, given: pd.Series) -> pd.Series:
    return pd.Series([",".join(map(str, _vectors(t, g)[-1])) for t, g in zip(turns, given)], dtype=object)


@F.pandas_udf(T.StringType())
def _last_state(turns: pd.Series, end: pd.Series, given: pd.Series) -> pd.Series:
    return pd.Series([str(_trace(*piece)[1]) for piece in zip(turns, end, given)], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _all_steps(turns: pd.Series, end: pd.Series, start: pd.Series) -> pd.Series:
    return pd.Series([_trace(*piece)[0] for piece in zip(turns, end, start)], dtype=object)


def _until_agreed(pieces: DataFrame, run: Column, neighbour: Callable, edge: str, guess: str) -> DataFrame:
    """``pieces`` with what each was ``given`` by its neighbour and what it ``found``, run again until both agree."""
    in_order = Window.partitionBy("conv").orderBy("piece")
    given = F.when(neighbour("piece").over(in_order).isNull(), F.lit(edge)).otherwise(F.lit(guess))
    done = settled(pieces.withColumn("given", given).withColumn("found", run))
    while True:
        boundaries = done.select("conv", "piece", "given", F.coalesce(neighbour("found").over(in_order), F.lit(edge)).alias("due"))
        wrong = settled(boundaries.where("given <> due").select("conv", "piece", "due"))
        if wrong.isEmpty():
            return done
        again = done.join(wrong, ["conv", "piece"]).withColumn("given", F.col("due")).drop("due").withColumn("found", run)
        done = settled(done.join(wrong, ["conv", "piece"], "left_anti").unionByName(again))


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every turn with its fault and the steps that repair its conversation at the least cost.

    A turn's first fault counts: 'blank', 'duplicate' of an earlier turn with
    the same role and text, or 'truncated' if it doesn't end in ``.``, ``!`` or
    ``?``. Renaming a turn or inserting an empty one costs 2, deleting one 3,
    and keeping a truncated one 1 more; blank and duplicate turns must go.

    Returns ``(conv, place, turn, role, text, fault, illegal, steps)``, one row
    for each input row, in order by ``place``: turns by number, where null comes
    first, then by role and a hash of their text. ``illegal`` marks a role that
    can't follow the one before it. ``steps`` holds a letter for each step: D
    deletes the turn, K keeps it, u or a rename it to user or assistant, and U
    or A insert one of these before it, or behind it at the conversation's end.
    Null roles and texts count as empty. Other columns are ignored.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = in_small_batches(turns).select(
        # Inside of a struct, a null id equals itself.
        F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"), F.monotonically_increasing_id().alias("row"),
    )
    order = ["conv", "turn", "role", "digest", "row"]
    # Tasks get stretches of the sorted turns, so a long conversation is spread over several.
    rows = settled(rows)
    rows = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))

    same = ["conv", "role", "digest"]
    repeated = rows.groupBy(*same).agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1").drop("n")
    initial = F.left("role", F.lit(1))
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]++\z", ""), -1, 1)
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    marked = rows.join(repeated, same, "left").select("conv", "place", "turn", "role", "text", fault.alias("fault"))
    marked = settled(marked.withColumn("piece", F.floor(F.col("place") / PIECE)))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit(OTHER_ROLE))
    symbol = F.concat(letter, F.coalesce(F.left("fault", F.lit(1)), F.lit("-")))
    listed = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    pieces = settled(
        marked.groupBy("conv", "piece").agg(listed.alias("listed"))
        .select("conv", "piece", F.col("listed.place").alias("places"), F.array_join("listed.symbol", "").alias("turns"))
    )

    end = ",".join(map(str, END))
    vectors = _until_agreed(pieces.drop("places"), _first_vector("turns", "given"), F.lead, end, end)
    vectors = vectors.select("conv", "piece", "turns", F.col("given").alias("end"))
    states = _until_agreed(vectors, _last_state("turns", "end", "given"), F.lag, "0", "3")
    in_order = Window.partitionBy("conv").orderBy("piece")
    states = states.select(
        "conv", "piece", "end", F.col("given").alias("start"), F.lead("piece").over(in_order).isNull().alias("is_last"), "found",
        F.lag(F.substring("turns", -2, 1)).over(in_order).alias("role_before"),
    )
    traced = pieces.join(states, ["conv", "piece"]).select(
        "places", "turns", _all_steps("turns", "end", "start").alias("steps"), "role_before",
        # What is still missing at the end of a conversation, by the state it ends in.
        F.when(F.col("is_last"), F.get(F.array(*map(F.lit, ("", "UA", "A", ""))), F.col("found").cast("int"))).otherwise("").alias("missing"),
    )
    before = F.when(F.col("at") > 0, F.substr("turns", 2 * F.col("at") - 1, F.lit(1))).otherwise(F.col("role_before"))
    pair = F.concat(before, F.substr("turns", 2 * F.col("at") + 1, F.lit(1)))
    steps = traced.select("*", F.posexplode("places").alias("at", "place")).select(
        "place", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.concat(F.get("steps", F.col("at")), F.when(F.col("at") == F.size("places") - 1, F.col("missing")).otherwise("")).alias("steps"),
    )
    return marked.drop("piece").join(steps, "place").select(
        F.col("conv.id").alias("conv"), "place", "turn", "role", "text", "fault", "illegal", "steps"
    )


def repaired_lines(role: str = "role", text: str = "text", steps: str = "steps") -> Column:
    """The repaired turns that each row of ``repair_conversations`` gives, as ``role:text``."""
    empty = F.create_map(*(F.lit(x) for step, name in ROLES.items() for x in (step, f"{name}:")))
    kept = F.filter(F.split(steps, ""), lambda s: (s != "D") & (s != ""))
    line = lambda s: F.when(s == "K", F.concat(role, F.lit(":"), text)).when(s.isin("u", "a"), F.concat(empty[s], text)).otherwise(empty[s])
    return F.transform(kept, line)


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs and a digest of the result.

    ``repaired`` comes from ``repair_conversations``. ``audit`` lists the edits'
    initials in order: Delete, Insert, Keep, Rerole. ``repaired_sha256`` is that
    of the repaired turns as ``role:text``, joined by line feeds. It takes a
    conversation's turns in order, so one task reads them all, one by one.
    """
    repaired = repaired.withColumn("conv", F.struct("conv"))
    count = lambda condition: F.count_if(condition).cast("long")
    step_cost = sum(
        F.regexp_count("steps", F.lit(steps)) * cost for steps, cost in (("[uaUA]", RENAME), ("D", DELETE))
    ) + F.when((F.col("fault") == "truncated") & F.col("steps").rlike("[Kua]"), CUT_OFF).otherwise(0)
    initials = F.translate("steps", "uaUA", "RRII")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = repaired.groupBy("conv").agg(
        F.coalesce(gaps.cast("long"), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"), F.sum(step_cost).cast("long").alias("cost"),
    )
    lines = repaired.select("conv", "place", initials.alias("initials"), repaired_lines().alias("lines"))
    kind = lines.schema["conv"].dataType.simpleString()
    digests = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "initials", "lines").mapInArrow(
        _digests, f"conv {kind}, audit string, repaired_sha256 string"
    )
    return counts.join(digests, "conv").select(F.col("conv.conv").alias("conv"), *counts.columns[1:], "audit", "repaired_sha256")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits and the digest of each conversation, whose turns come one after the other."""
    current, open_ = None, False
    for batch in batches:
        done = []
        for conv, initials, lines in zip(*(c.to_pylist() for c in batch.columns)):
            if not open_ or conv != current:
                if open_:
                    done.append((current, "".join(audit), digest.hexdigest()))
                current, open_, audit, digest, mark = conv, True, [], hashlib.sha256(), b""
            audit.append(initials)
            for line in lines:
                digest.update(mark + line.encode("utf-8", "surrogatepass"))
                mark = b"\n"
        yield _finished(done, batch.schema.field(0).type)
    if open_:
        yield _finished([(current, "".join(audit), digest.hexdigest())], batch.schema.field(0).type)


def _finished(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((kind, pa.string(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["conv", "audit", "repaired_sha256"])
