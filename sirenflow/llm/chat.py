"""Repair of the turn order of conversations at the least cost, and their rendering as chat text.

User and assistant turns alternate, from a user turn on; a system turn may stand
before any user turn. Each turn can join the turn before it or get an empty turn
before it, and a turn of unknown role can take one. No known speaker changes. Dynamic programming over the role of
the last turn finds the cheapest legal sequence. The costs of a stretch of
turns form a small matrix from role to role, so long conversations are worked
on in parts, which meet only through these matrices.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.session import checkpoint_dir

ROLES = ("system", "user", "assistant")
# States: no turn yet, or the role of the last turn.
_STATES = (None, *ROLES)
_NEXT = {None: ("user", "system"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "system")}
# Last states, the likelier ones first where costs are equal.
_ENDS = (0, 2, 3, 1)

MERGE, RELABEL, INSERT = 1, 2, 3
# Turn numbers in one part.
PART = 4096


class Step(NamedTuple):
    """One way to take a turn: its cost, the state after it, an empty turn put before it, or joined to the turn before."""

    cost: int
    state: int
    inserted: str | None
    merged: bool


def steps(state: int, role: str | None) -> list[Step]:
    """Ways to take a turn of `role` after `state`, the preferred ones first where costs are equal."""
    last, found = _STATES[state], []
    change = RELABEL * (role is None)

    def takes(new: str) -> bool:
        return role in (None, new)

    for new in filter(takes, _NEXT[last]):
        found.append(Step(change, _STATES.index(new), None, False))
    if last and takes(last):
        found.append(Step(MERGE + change, state, None, True))
    for between in _NEXT[last]:
        for new in filter(takes, _NEXT[between]):
            if between != "system":
                found.append(Step(INSERT + change, _STATES.index(new), between, False))
    return sorted(found, key=lambda s: s.cost)


_STEPS = {(s, r): steps(s, r) for s in range(4) for r in (*ROLES, None)}


def clean_role(role: str | None) -> str | None:
    """The role in lower case without blanks around it; null if it is none of ROLES."""
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def forward(roles: list[str | None], costs: np.ndarray) -> list[np.ndarray]:
    """Least cost of each state before the first turn and after every turn."""
    table = [costs]
    for role in roles:
        new = np.full(4, np.inf)
        for state in range(4):
            for step in _STEPS[state, role]:
                new[step.state] = min(new[step.state], table[-1][state] + step.cost)
        table.append(new)
    return table


def matrix(roles: list[str | None]) -> np.ndarray:
    """Least cost from each state before the turns to each one after them."""
    return np.stack([forward(roles, np.where(np.arange(4) == s, 0.0, np.inf))[-1] for s in range(4)])


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """States before the first part, between parts and after the last one, on the cheapest way through."""
    table = [np.where(np.arange(4) == 0, 0.0, np.inf)]
    for m in matrices:
        table.append((table[-1][:, None] + m).min(axis=0))
    states = [min(_ENDS, key=lambda s: table[-1][s])]
    for costs, m in zip(reversed(table[:-1]), reversed(matrices)):
        states.append(int((costs + m[:, states[-1]]).argmin()))
    return states[::-1]


def repair(roles: list[str | None], begin: int, end: int) -> list[Step]:
    """The cheapest steps that take the turns from state `begin` to state `end`."""
    # From the end: least cost of the turns still to come, for each state.
    left = [np.where(np.arange(4) == end, 0.0, np.inf)]
    for role in reversed(roles):
        left.append(np.array([min(s.cost + left[-1][s.state] for s in _STEPS[state, role]) for state in range(4)]))
    taken, state = [], begin
    for role, rest in zip(roles, left[-2::-1]):
        taken.append(min(_STEPS[state, role], key=lambda s: s.cost + rest[s.state]))
        state = taken[-1].state
    return taken


def _plain(text: str | None) -> str:
    """The text, where the marks of turns can't be mistaken for real ones."""
    return (text or "").replace("<|im_", "< |im_")


def render(turns: list[tuple[str | None, str | None]], begin: int, end: int, first: bool, last: bool) -> dict:
    """Chat text of a part of a conversation, given (role, text) of its turns; counts of what was repaired."""
    roles = [clean_role(role) for role, _ in turns]
    taken, out, n = repair(roles, begin, end), [], 0
    for (_, text), step in zip(turns, taken):
        if step.merged:
            out.append("\n" + _plain(text))
            continue
        for role, words in ((step.inserted, ""), (_STATES[step.state], _plain(text))):
            if role:
                out.append(("" if first and not n else "<|im_end|>\n") + f"<|im_start|>{role}\n{words}")
                n += 1
    if last and turns:
        out.append("<|im_end|>\n")
    relabelled = sum(_STATES[s.state] != r for s, r in zip(taken, roles))
    return {
        "text": "".join(out), "n_turns": n, "cost": sum(s.cost for s in taken), "n_merged": sum(s.merged for s in taken),
        "n_relabelled": relabelled, "n_inserted": sum(s.inserted is not None for s in taken),
    }


def chat_texts(turns: DataFrame) -> DataFrame:
    """Repaired conversations of `turns` (conv_id, turn, role, text) as chat text.

    One row per conversation and part: conv_id, part, text, n_turns, cost,
    n_merged, n_relabelled, n_inserted. Only conversations with turn numbers of
    4096 and more have several parts, so that none has to fit into one value;
    their texts are to be joined in order.
    Turns are ordered by turn, role and text, nulls first, and repeated rows are
    merged like other turns of one role. A role that is null or unknown takes
    whatever role fits, at the cost of a change. A null text is an empty one.
    """
    checkpoint_dir(turns.sparkSession)
    part = F.floor(F.coalesce(F.col("turn").cast("long"), F.lit(0)) / PART)
    parts = turns.select("conv_id", part.alias("part"), F.struct("turn", "role", F.col("text").cast("string").alias("text")).alias("t")).groupBy(
        "conv_id", "part"
    ).agg(F.sort_array(F.collect_list("t")).alias("turns"))

    @F.pandas_udf("array<double>")
    def costs(roles: pd.Series) -> pd.Series:
        return pd.Series([matrix([clean_role(r) for r in some]).ravel().tolist() for some in roles])

    @F.pandas_udf("array<struct<part: long, begin: int, end: int, first: boolean, last: boolean>>")
    def borders(parts: pd.Series) -> pd.Series:
        out = []
        for some in parts:
            states = best_states([np.array(p["costs"], float).reshape(4, 4) for p in some])
            out.append([
                {"part": p["part"], "begin": a, "end": b, "first": i == 0, "last": i == len(some) - 1}
                for i, (p, a, b) in enumerate(zip(some, states, states[1:]))
            ])
        return pd.Series(out)

    @F.pandas_udf("text string, n_turns int, cost int, n_merged int, n_relabelled int, n_inserted int")
    def rendered(turns: pd.Series, border: pd.DataFrame) -> pd.DataFrame:
        rows = zip(turns, border["begin"], border["end"], border["first"], border["last"])
        return pd.DataFrame([render([(t["role"], t["text"]) for t in some], *b) for some, *b in rows],
                            columns=["text", "n_turns", "cost", "n_merged", "n_relabelled", "n_inserted"])

    # Roles alone are enough to find the way through.
    roles = turns.select("conv_id", part.alias("part"), F.struct("turn", "role").alias("t")).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("t")).alias("turns")
    )
    known = roles.select("conv_id", F.struct("part", costs(F.col("turns.role")).alias("costs")).alias("p")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("p")).alias("parts")
    )
    known = known.select("conv_id", F.explode(borders("parts")).alias("border"))
    known = known.select(F.col("conv_id").alias("_conv"), F.col("border.part").alias("_part"), "border")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return parts.join(known, same).select("conv_id", "part", rendered("turns", "border").alias("r")).select("conv_id", "part", "r.*")
