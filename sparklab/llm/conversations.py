"""Repairing the structure of conversations at the least cost.

A conversation should read ``(s?(ua)+)?`` by the first letters of its roles: at most one opening
system turn, then user and assistant in turns. Turns are kept, given another role or deleted, and
empty ones inserted. The cheapest edits are an optimal path through the states that a prefix can
be in. Among equally cheap ones the audit, the string of edit letters, that sorts first is taken:
the arcs of all optimal paths are ranked by the audits that start with them, of one letter, then
two, four and so on; pointers to the arc that lies as many letters ahead double along, and
following them from the arc of the least rank gives the whole path in a few steps.

A conversation may be far too long for one task. Its turns are put in order by a range partitioning
and cut into pieces of at most ``PIECE`` turns. Each piece is solved by itself for every state
before and after it, and a conversation then only chooses among its pieces' solutions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklab.sources.storage import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
PIECE_BITS = 12
PIECE = 1 << PIECE_BITS

#: States of a prefix: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: What is still to be inserted after the last turn, by state.
ENDINGS = {START: "", SYSTEM: "iI", USER: "I", ASSISTANT: ""}
LEGAL_PAIRS = ("su", "ua", "au")

#: Edits are written K, D, R and I; small r and i stand for user turns until the audit is returned.
EDIT_OF_ONE_TURN = "[iI]*[KDrR](?:[iI]+$)?"


def _turn_edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, next state, cost)`` for a turn by its role's first letter: a capital if it is truncated, - if it has to go."""
    yield "D", state, DELETE
    if turn == "-":
        return
    extra = TRUNCATED if turn.isupper() else 0
    if (state, turn.lower()) in FOLLOWS:
        yield "K", FOLLOWS[state, turn.lower()], KEEP + extra
    yield ("R", ASSISTANT, REROLE + extra) if state == USER else ("r", USER, REROLE + extra)


TURN_EDITS = {t: [list(_turn_edits(t, q)) for q in range(4)] for t in "suaxSUAX-"}
INSERTED = [("I", ASSISTANT) if q == USER else ("i", USER) for q in range(4)]


def _optimal_arcs(turns: str, last: int) -> tuple[list[float], list[tuple[int, int, str]]]:
    """The cheapest costs from each first state to state ``last`` after all ``turns``, and the arcs ``(from, to, edit)`` on such paths.

    Node ``4 * i + q`` is state q before turn i.
    """
    ahead = [0.0 if q == last else np.inf for q in range(4)]
    arcs = []
    for i in range(len(turns) - 1, -1, -1):
        edits = TURN_EDITS[turns[i]]
        here = [min(cost + ahead[to] for _, to, cost in edits[q]) for q in range(4)]
        for _ in range(3):
            here = [min(here[q], INSERT + here[INSERTED[q][1]]) for q in range(4)]
        for q in range(4):
            if here[q] < np.inf:
                arcs += [(4 * i + q, 4 * i + 4 + to, e) for e, to, cost in edits[q] if cost + ahead[to] == here[q]]
                e, to = INSERTED[q]
                if INSERT + here[to] == here[q]:
                    arcs.append((4 * i + q, 4 * i + to, e))
        ahead = here
    return ahead, arcs


def _least_audits(arcs: list[tuple[int, int, str]], starts: list[int]) -> list[str]:
    """From each of the nodes ``starts`` the path along ``arcs`` whose edits sort first."""
    tail, head = np.array([a[:2] for a in arcs]).T
    edits = np.array([a[2] for a in arcs] + [""])
    rank = np.unique(np.char.upper(edits), return_inverse=True)[1]
    end = len(arcs)

    def least_from(nodes: np.ndarray) -> np.ndarray:
        """The arc of the least rank out of each node; ``end`` where there is none."""
        order = np.lexsort((rank[:end], tail))
        at = np.searchsorted(tail[order], nodes)
        found = order[np.minimum(at, end - 1)]
        return np.where(tail[found] == nodes, found, end)

    ahead = np.append(least_from(head), end)
    jumps = [ahead]
    while (ahead != end).any():
        rank = np.unique(rank * (end + 2) + rank[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
        jumps.append(ahead)
    paths = least_from(np.array(starts))[:, None]
    for jump in reversed(jumps):
        paths = np.stack([paths, jump[paths]], axis=2).reshape(len(starts), -1)
    return ["".join(edits[path]) for path in paths]


def _solved(turns: str) -> list[dict]:
    out = []
    for last in range(4):
        costs, arcs = _optimal_arcs(turns, last)
        starts = [q for q in range(4) if costs[q] < np.inf]
        if starts:
            out += [{"before": q, "after": last, "cost": int(costs[q]), "edits": edits}
                    for q, edits in zip(starts, _least_audits(arcs, starts))]
    return out


#: Most conversations are short, and their patterns recur.
SHORT = 50


@lru_cache(maxsize=20_000)
def _solved_short(turns: str) -> list[dict]:
    return _solved(turns)


def solutions(turns: Column) -> Column:
    """For every state before and after a piece the cheapest edits, of equally cheap ones those that sort first."""

    @F.pandas_udf("array<struct<before:int,after:int,cost:bigint,edits:string>>")
    def solved(pieces: pd.Series) -> pd.Series:
        return pieces.map(lambda t: _solved_short(t) if len(t) <= SHORT else _solved(t))

    return solved(turns)


def _choose(pieces: list[dict]) -> dict:
    """The cheapest solutions of a conversation's pieces that fit together.

    Of equally cheap ones the edits of the earliest piece that differs decide: two solutions of a
    piece edit the same turns, so neither is a beginning of the other.
    """
    onward = {q: (INSERT * len(e), e) for q, e in ENDINGS.items()}
    chosen = []
    for piece in reversed(pieces):
        best: dict[int, tuple] = {}
        for s in piece["solutions"]:
            cost, ending = onward[s["after"]]
            edits = s["edits"] + ending
            option = (s["cost"] + cost, edits.upper(), edits, s["after"])
            best[s["before"]] = min(option, best.get(s["before"], option))
        chosen.append(best)
        onward = {q: (b[0], "") for q, b in best.items()}
    state, edits = START, []
    for best in reversed(chosen):
        edits.append(best[state][2])
        state = best[state][3]
    borders = sum(a["roles"][-1:] + b["roles"][:1] not in LEGAL_PAIRS for a, b in pairwise(pieces))
    return {"cost": onward[START][0], "illegal": borders, "edits": edits}


def chosen(pieces: Column) -> Column:
    """The edits of all pieces of a conversation, their cost, and the illegal neighbours where pieces meet."""

    @F.pandas_udf("cost bigint, illegal bigint, edits array<string>")
    def fitting(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_choose(list(c)) for c in conversations], columns=["cost", "illegal", "edits"])

    return fitting(pieces)


def _row_key(text: str = "text") -> Column:
    return F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")),
                             F.coalesce(F.col("turn").cast("string"), F.lit("")), F.length("role"), "role", F.md5(text)))


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Each different turn once, with its ``copies``, its place ``at`` in the order of all turns and its fault; no texts."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    ending = F.when(end == "", "blank").when(end.isin(".", "!", "?"), "whole").otherwise("truncated")
    rows = (turns.select("conv_id", "turn", "role", F.md5("text").alias("said"), ending.alias("ending"), _row_key().alias("row_key"))
            .groupBy("conv_id", "turn", "role", "said", "ending", "row_key").agg(F.count("*").alias("copies")))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("said")]
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    first = rows.groupBy("conv_id", "role", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("ending") == "blank", "blank").when(F.col("first").isNull(), "duplicate").when(
        F.col("ending") == "truncated", "truncated")
    return rows.join(first, "at", "left").select("conv_id", "turn", "role", "row_key", "copies", "at", fault.alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(conversations, edits)`` for the turns ``(conv_id, turn, role, text)`` of many conversations.

    ``conversations`` has a row per ``conv_id``: ``gaps`` in the turn numbers; ``blank``, ``duplicate`` (same role and
    text as an earlier turn) and ``truncated`` (no closing mark) turns, each counted by its first fault; ``illegal``
    neighbouring roles; the ``cost`` of the repair and its ``audit``. ``edits`` has a row per different turn with its edits.

    Turns are taken by number, those without one first, and turns of the same number by role and a hash of their text.
    NULL roles and texts count as empty, NULL is a conversation like others, and an empty table gives empty results.
    """
    rows = materialize(_in_order(_filled(turns)))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    turn = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    sorted_turns = F.array_sort(F.collect_list(F.struct("at", turn.alias("turn"), F.when(initial == "", " ").otherwise(initial).alias("role"), "copies")))
    pieces = rows.groupBy("conv_id", F.shiftright("at", PIECE_BITS).alias("piece")).agg(sorted_turns.alias("turns"))
    role_pairs = F.zip_with(F.slice("turns.role", 1, F.size("turns") - 1), F.slice("turns.role", 2, F.size("turns")), lambda a, b: F.concat(a, b))
    pieces = materialize(pieces.select(
        "conv_id", "piece", F.col("turns.at").alias("at"), F.col("turns.copies").alias("copies"),
        F.array_join("turns.role", "").alias("roles"), F.array_join("turns.turn", "").alias("turns"),
        F.size(F.filter(role_pairs, lambda p: ~p.isin(*LEGAL_PAIRS))).alias("illegal"))
        .withColumn("solutions", solutions(F.col("turns"))))
    ends = F.concat(F.left("roles", F.lit(1)), F.right("roles", F.lit(1))).alias("roles")
    plans = materialize(pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", ends, "solutions"))).alias("pieces"))
                        .select("conv_id", F.col("pieces.piece").alias("piece"), chosen(F.col("pieces")).alias("plan"))
                        .select("conv_id", "piece", "plan.*"))
    in_pieces = plans.select(F.inline(F.arrays_zip("piece", "edits")), F.col("conv_id").alias("of"))
    edited = materialize(
        pieces.drop("solutions").join(in_pieces.withColumnRenamed("piece", "part"),
                                      (F.col("piece") == F.col("part")) & F.col("conv_id").eqNullSafe(F.col("of")))
        .withColumn("edits", F.regexp_extract_all("edits", F.lit(EDIT_OF_ONE_TURN), F.lit(0))))
    with_copies = F.zip_with("edits", "copies", lambda e, n: F.concat(
        F.regexp_extract(e, "^[iI]*[KDrR]", 0), F.repeat(F.lit("D"), (n - 1).cast("int")), F.regexp_extract(e, "[iI]*$", 0)))
    audits = (edited.select("conv_id", F.struct("piece", F.upper(F.array_join(with_copies, "")).alias("audit")).alias("part"), "illegal")
              .groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list("part"))["audit"], "").alias("audit"),
                                      F.sum("illegal").alias("inside")))

    def number(fault: str) -> Column:
        return F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0))

    again = F.sum(F.when(F.coalesce("fault", F.lit("")).isin("", "truncated"), F.col("copies") - 1).otherwise(0))
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        number("blank").alias("blank"), (number("duplicate") + again).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"), F.sum(F.col("copies") - 1).alias("more"))
    ids = [F.col(f"{t}.conv_id") for t in ("faults", "plans", "audits")]
    conversations = (faults.alias("faults").join(plans.alias("plans"), ids[0].eqNullSafe(ids[1]))
                     .join(audits.alias("audits"), ids[0].eqNullSafe(ids[2]))
                     .select(ids[0], "gaps", "blank", "duplicate", "truncated",
                             (F.col("plans.illegal") + F.col("inside") + F.col("more")).alias("illegal"),
                             (F.col("cost") + DELETE * F.col("more")).alias("cost"), "audit"))
    edits = edited.select(F.inline(F.arrays_zip("at", "edits"))).join(rows.select("at", "row_key"), "at")
    return conversations, edits


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, at, number, role, text)``, in the order of ``at`` and ``number``.

    ``edits`` comes from :func:`repair` of the same ``turns``.
    """
    rows = _filled(turns).withColumn("row_key", _row_key()).dropDuplicates(["row_key"])
    letters = F.posexplode(F.split("edits", "")).alias("number", "edit")
    kept = edits.where("edits != 'D'").join(rows, "row_key").select("conv_id", "at", "role", "text", letters)
    role = (F.when(F.col("edit").isin("i", "r"), "user").when(F.col("edit").isin("I", "R"), "assistant").otherwise(F.col("role")))
    return kept.where("edit NOT IN ('D', '')").select(
        "conv_id", "at", "number", role.alias("role"), F.when(F.lower("edit") == "i", "").otherwise(F.col("text")).alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of the lines ``role:text``, joined by line breaks.

    Lines stream through the hash in order, so not even the longest conversation is held in memory.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, state = None, None
        for rows in batches:
            done = []
            for conversation, line in zip(rows["conversation"], rows["line"]):
                if state is None or conversation != of:
                    if state:
                        done.append((of, state.hexdigest()))
                    of, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
        if state:
            yield pd.DataFrame([(of, state.hexdigest())], columns=["conversation", "repaired_sha256"])

    lines = repaired.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), "at", "number",
                            F.concat_ws(":", "role", "text").alias("line"))
    found = (lines.repartition("conversation").sortWithinPartitions("conversation", "at", "number").drop("at", "number")
             .mapInPandas(hashed, "conversation string, repaired_sha256 string"))
    conv_id = F.when(F.col("conversation") != "", F.col("conversation")).cast(repaired.schema["conv_id"].dataType)
    return found.select(conv_id.alias("conv_id"), "repaired_sha256")


def repair_report(turns: DataFrame) -> DataFrame:
    """The row of each conversation from :func:`repair`, with the digest of its repaired turns."""
    conversations, edits = repair(turns)
    found = digests(repaired_turns(turns, edits)).withColumnRenamed("conv_id", "of")
    return conversations.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *conversations.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
