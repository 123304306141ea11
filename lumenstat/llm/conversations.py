"""Repairs conversations at least cost, so that users and assistants take turns.

Every row is kept, given another role or deleted, and empty turns may be inserted. A conversation is a path
through nodes, each a row to come and the role before it. Costs are added up from the end. Of the edits that
keep a node at its least cost, the one with the least initial goes on the path, which makes the whole audit
least; pointers to the node one, two, four, eight ... edits on then read all paths of a task at once.

Conversations of usual length are repaired whole, many to a task. The rows of longer ones are sorted over the
cluster and cut into pieces of at most ``piece_rows``. A piece only needs to know what the rest of its last
conversation costs, and with which role its first one begins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.llm.common import SPACES
from lumenstat.sources.persist import stored

#: Roles before a node: none, system, user, assistant; which of user and assistant follows each.
NEXT = np.array([2, 2, 3, 2])
DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS = "DIKR"
FAR = 1 << 40
#: What a conversation costs from its end on, before turns are inserted there.
ENDED = np.array([0, FAR, FAR, 0])
#: Stands for a missing turn number, which comes first.
NO_TURN = -1 << 63
WHOLE = "conv string, piece bigint, step bigint, edit int, to_role int, fault int, at bigint, old_role string, old_text string"
EDITED = ("conv", "piece", "step", "edit", "to_role", "fault", "at", "old_role", "old_text")


def with_inserts(costs: np.ndarray, insert: int = 5) -> np.ndarray:
    """Costs by role when one or two turns may be inserted first."""
    one = np.minimum(costs, insert + costs[:, NEXT])
    return np.minimum(one, insert + one[:, NEXT])


class Paths:
    """Cheapest repairs of stretches of rows.

    ``role`` has each row's place among the roles, 0 for others; rows with ``gone`` must be deleted, and
    ``cut`` adds to the cost of a row that stays. A stretch has a first row and a length; ``after`` holds
    what follows it costs, by role. Turns are inserted behind the last row only where it is ``closed``.
    """

    def __init__(self, role, gone, cut, first, length, after, closed):
        self.base = np.cumsum(length + 1) - length - 1
        self.costs = np.full((int((length + 1).sum()), 4), FAR)
        self.edit = np.full(self.costs.shape, -1)
        self.to = np.arange(self.costs.size).reshape(-1, 4)
        self.row = np.full(len(self.costs), -1)
        for back in range(int(length.max(initial=0)) + 1):
            some = np.flatnonzero(length >= back)
            node = (self.base + length - back)[some]
            options = np.full((len(some), 4, 4), FAR)
            if back:
                row = (first + length - back)[some]
                self.row[node] = row
                then, stays = self.costs[node + 1], np.where(gone[row], FAR, 5 * cut[row])[:, None]
                options[:, :, DELETE] = 2 + then
                options[:, :, REROLE] = 1 + stays + then[:, NEXT]
                fits = (role[row][:, None] == NEXT) | (role[row][:, None] == 1) & (np.arange(4) == 0)
                goes = np.where(fits, role[row][:, None], 0)
                options[:, :, KEEP] = np.where(fits, stays + np.take_along_axis(then, goes, 1), FAR)
                best = with_inserts(options.min(axis=2))
                ends = best >= FAR
            else:
                best = np.where(closed[:, None], with_inserts(after), after)
                goes, ends = 0, (best >= FAR) | (best == after)
            options[:, :, INSERT] = 5 + best[:, NEXT]
            self.costs[node] = np.minimum(best, FAR)
            edit = np.argmax(options == best[:, :, None], axis=2)
            here, following = 4 * node[:, None], 4 * (node[:, None] + (back > 0))
            to = np.choose(edit, [following + np.arange(4), here + NEXT, following + goes, following + NEXT])
            self.edit[node] = np.where(ends, -1, edit)
            self.to[node] = np.where(ends, here + np.arange(4), to)

    def read(self, stretch: np.ndarray, role: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
        """The edits of some stretches, each begun after a role, and the node where each ends."""
        start = 4 * self.base[stretch] + role
        jumps, steps = [self.to.ravel()], (self.edit.ravel() >= 0).astype(np.int64)
        while (steps[jumps[-1]][start] > 0).any():
            steps = steps + steps[jumps[-1]]
            jumps.append(jumps[-1][jumps[-1]])
        length = steps[start]
        path = np.repeat(np.arange(len(start)), length)
        step = np.arange(len(path)) - np.repeat(np.cumsum(length) - length, length)
        node, end = start[path], start
        for k, jump in enumerate(jumps):
            node = np.where(step >> k & 1, jump[node], node)
            end = np.where(length >> k & 1, jump[end], end)
        edit = self.edit.ravel()[node]
        return pd.DataFrame({"path": path, "step": step, "edit": edit, "row": np.where(edit == INSERT, -1, self.row[node // 4]),
                             "to_role": self.to.ravel()[node] % 4}), end


def stretches(conv: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each conversation among sorted rows."""
    first = np.flatnonzero((conv != conv.shift()).to_numpy())
    return first, np.diff(np.append(first, len(conv)))


def rows_of(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fault = rows["fault"].to_numpy()
    return rows["who"].to_numpy(), (fault == 1) | (fault == 2), fault == 3


def edge_costs(rows: pd.DataFrame) -> pd.DataFrame:
    """For the first and last conversation of a piece: its cost from each role before it to each at its end."""
    rows = rows.sort_values("place")
    first, length = stretches(rows["conv"])
    edges = np.unique([0, len(first) - 1])
    after = np.tile(np.where(np.eye(4, dtype=bool), 0, FAR), (len(edges), 1))
    each = np.repeat(edges, 4)
    paths = Paths(*rows_of(rows), first[each], length[each], after, np.zeros(len(each), bool))
    costs = paths.costs[paths.base].reshape(len(edges), 4, 4)  # edge, role at the end, role before
    return pd.DataFrame({"piece": rows["piece"].iloc[0], "conv": rows["conv"].iloc[first[edges]].to_numpy(), "costs": [c.ravel() for c in costs]})


def costs_after(edges: pd.DataFrame) -> pd.DataFrame:
    """What follows each piece of one conversation costs, by role; nothing for one that lies in one piece."""
    edges, out = edges.sort_values("piece"), []
    after = None
    for n, e in reversed(list(enumerate(edges.itertuples()))):
        if len(edges) > 1:
            out.append((e.piece, e.conv, n > 0, after))
        rest = with_inserts(ENDED[None])[0] if after is None else after
        after = np.minimum((np.asarray(e.costs).reshape(4, 4) + rest[:, None]).min(axis=0), FAR)
        after = with_inserts(after[None])[0]
    return pd.DataFrame(out, columns=["piece", "conv", "begun", "after"])


def edits(rows: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """The least audit of every conversation in a piece; one begun earlier has one for each role before it."""
    rows = rows.sort_values("place")
    first, length = stretches(rows["conv"])
    after, closed, linked = np.tile(ENDED, (len(first), 1)), np.ones(len(first), bool), np.zeros(len(first), bool)
    stretch, role = np.arange(len(first)), np.zeros(len(first), int)
    for link in links.itertuples():
        i = 0 if rows["conv"].iloc[0] == link.conv else len(first) - 1
        linked[i] = True
        if link.after is not None:
            after[i], closed[i] = link.after, False
        if link.begun:
            stretch, role = np.append(stretch, [i] * 3), np.append(role, [1, 2, 3])
    found, end = Paths(*rows_of(rows), first, length, after, closed).read(stretch, role)
    path, place = found["path"].to_numpy(), rows["place"].to_numpy()
    return pd.DataFrame({
        "piece": rows["piece"].iloc[0], "conv": rows["conv"].to_numpy()[first[stretch[path]]], "linked": linked[stretch[path]],
        "before": role[path], "behind": end[path] % 4, "step": found["step"], "edit": found["edit"], "to_role": found["to_role"],
        "place": pd.array(np.where(found["row"] < 0, -1, place[found["row"]]), "Int64")})


def joined_path(ways: pd.DataFrame) -> pd.DataFrame:
    """The role before each piece of one conversation on its path."""
    behind = {(w.piece, w.before): w.behind for w in ways.itertuples()}
    out, role = [], 0
    for piece in sorted(set(ways["piece"])):
        out.append((piece, ways["conv"].iloc[0], role))
        role = behind[piece, role]
    return pd.DataFrame(out, columns=["piece", "conv", "before"])


def whole_edits(rows: pd.DataFrame) -> pd.DataFrame:
    """The least audit of conversations that lie wholly in a group of rows, with the rows it is about."""
    rows = rows.sort_values(["conv", "at", "old_role", "old_text"]).reset_index(drop=True)
    again = rows.duplicated(["conv", "old_role", "old_text"])
    rows["fault"] = np.select([rows["last"] == "", again, ~rows["last"].isin([*".!?"])], [1, 2, 3], 0)
    first, length = stretches(rows["conv"])
    paths = Paths(*rows_of(rows), first, length, np.tile(ENDED, (len(first), 1)), np.ones(len(first), bool))
    found, _ = paths.read(np.arange(len(first)), np.zeros(len(first), int))
    about = rows[["at", "old_role", "old_text", "fault"]].reindex(found["row"])
    about[["at", "fault"]] = about[["at", "fault"]].astype("Int64")
    return pd.concat([found[["step", "edit", "to_role"]].assign(conv=rows["conv"].to_numpy()[first[found["path"]]], piece=0), about.set_axis(found.index)], axis=1)


def long_edits(turns: DataFrame, piece_rows: int) -> DataFrame:
    """As ``whole_edits``, for conversations of any length."""
    order = ("conv", "at", "old_role", "old_text")
    bits = piece_rows.bit_length() - 1
    ordered = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = ordered.groupBy("conv", "old_role", F.md5("old_text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("last") == "", 1).when(F.col("first").isNull(), 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    rows = stored(ordered.select("conv", "place", F.shiftright("place", bits).alias("piece"), "last", "who")
                  .join(firsts, "place", "left").select("conv", "place", "piece", "who", fault.alias("fault")), "turn-faults")
    links = (rows.groupBy("piece").applyInPandas(edge_costs, "piece bigint, conv string, costs array<bigint>")
             .groupBy("conv").applyInPandas(costs_after, "piece bigint, conv string, begun boolean, after array<bigint>"))
    found = stored(rows.groupBy("piece").cogroup(links.groupBy("piece")).applyInPandas(
        edits, "piece bigint, conv string, linked boolean, before int, behind int, step bigint, edit int, to_role int, place bigint"), "turn-edits")
    ways = found.where("linked and step = 0").select("piece", "conv", "before", "behind")
    taken = ways.groupBy("conv").applyInPandas(joined_path, "piece bigint, conv string, before int")
    path = found.where("not linked").unionByName(found.where("linked").join(taken, ["piece", "conv", "before"]))
    about = ordered.select("place", "at", "old_role", "old_text").join(rows.select("place", "fault"), "place")
    return path.join(about, "place", "left").select(*EDITED)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         piece_rows: int = 4_096, piece_chars: int = 1 << 23) -> DataFrame:
    """The cheapest edits that leave an optional system turn, then users and assistants in turn.

    Keeping a row is free, making it a user's or assistant's costs 1, deleting it 2, inserting an empty turn 5.
    Blank rows, and rows whose role and text occur earlier in the conversation, must go. A row that stops
    without ``.``, ``!`` or ``?`` costs 5 more if it stays. Of equally cheap repairs the one counts whose
    initials (D, I, K, R) come first in the alphabet. A role is known by its first letter.

    Returns a row for each edit: ``key, piece, step`` (its order), ``edit, cost, fault`` (blank, duplicate,
    truncated or null), ``turn, old_role``, and the repaired ``role, text``, null for deleted rows. Rows come by
    turn, nulls first, then role and text. Null roles and texts count as one blank; a null key is a
    conversation of its own. Other columns are not read.
    """
    kind = turns.schema[key].dataType
    blank = F.lit(" ")
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("conv"), F.coalesce(F.col(turn).cast("long"), F.lit(NO_TURN)).alias("at"),
        F.coalesce(role, blank).alias("old_role"), F.coalesce(text, blank).alias("old_text"))
    who = F.when(F.col("old_role") != "", F.instr(F.lit("sua"), F.left("old_role", F.lit(1)))).otherwise(0)
    rows = rows.withColumns({"last": F.right(F.rtrim("old_text", F.lit(SPACES)), F.lit(1)), "who": who})
    sizes = stored(rows.groupBy("conv").agg(F.count("*").alias("rows"), F.sum(F.length("old_text")).alias("chars")), "conversation-sizes")
    load = F.greatest(F.col("rows") / piece_rows, F.col("chars") / piece_chars)
    groups = sizes.where(load <= 1).agg(F.ceil(F.sum(load))).first()[0] or 1
    long = sizes.where(load > 1).select("conv")
    some_long = not long.isEmpty()
    whole = rows.join(long, "conv", "left_anti") if some_long else rows
    found = whole.groupBy(F.pmod(F.xxhash64("conv"), F.lit(int(groups)))).applyInPandas(whole_edits, WHOLE).select(*EDITED)
    if some_long:
        found = found.unionByName(long_edits(rows.join(long, "conv", "left_semi"), piece_rows))
    edit, known = F.substring(F.lit(INITIALS), F.col("edit") + 1, F.lit(1)), F.when(F.col("to_role") == 2, "user").otherwise("assistant")
    stays = F.col("edit").isin(KEEP, REROLE)
    return found.select(
        F.when(F.col("conv") != "", F.expr("substring(conv, 2)")).cast(kind).alias(key), "piece", "step", edit.alias("edit"),
        (F.element_at(F.array(*map(F.lit, (2, 5, 0, 1))), F.col("edit") + 1) + F.when(stays & (F.col("fault") == 3), 5).otherwise(0)).alias("cost"),
        F.when(F.col("fault") == 1, "blank").when(F.col("fault") == 2, "duplicate").when(F.col("fault") == 3, "truncated").alias("fault"),
        F.nullif("at", F.lit(NO_TURN)).cast(turns.schema[turn].dataType).alias("turn"), "old_role",
        F.when(F.col("edit") == KEEP, F.col("old_role")).when(F.col("edit") != DELETE, known).alias("role"),
        F.when(F.col("edit") == INSERT, "").when(stays, F.col("old_text")).alias("text"))
