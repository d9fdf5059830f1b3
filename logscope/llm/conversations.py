"""Repair of conversations whose turns got lost, doubled, emptied or given to the wrong speaker.

A sound conversation may open with a system turn; after it the user and the
assistant alternate, and the assistant has the last word. The cheapest edits that make it
so are a shortest path through a lattice of turns and speakers. An auction finds
it: a path grows along the arc that is cheapest by arc cost and price of the next
node, and where it can't grow at the price of its last node, that price rises and
the path shrinks. Once the prices have settled, the tight arcs are exactly those of
the cheapest repairs, and the first of these by letter is read off them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_WHITE = " \t\n\x0b\x0c\r"

# Speakers by their initial, who may follow whom, and after whom a conversation may end.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_NAMES = {"u": "user", "a": "assistant"}


def mark_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by
    ``turn``, NULL first, then by role and text digest. ``fault`` is ``blank``
    (no visible character), ``duplicate`` (an earlier turn has the same role
    and text), ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``) or
    NULL. A null role or text counts as empty. Rows without ``conv_id`` are left out.
    """
    whole = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = whole.withColumn("_digest", F.unhex(F.sha2("text", 256)))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "_digest")
    same = Window.partitionBy("conv_id", "role", "_digest").orderBy("place")
    seen = F.rtrim("text", F.lit(_WHITE))
    fault = (
        F.when(seen == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return whole.withColumn("place", F.row_number().over(order)).withColumn("fault", fault).drop("_digest")


def plan_repairs(marked: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of ``mark_turns``: ``conv_id, illegal, cost, audit, edits``.

    ``illegal`` counts neighbouring turns whose speakers don't follow each
    other. ``audit`` has a letter for each edit: keep, rerole, delete or insert;
    of equally cheap repairs the alphabetically first is taken. ``edits`` lists
    them with the ``place`` of the turn (NULL for an inserted one) and the new
    ``role`` (NULL where it stays). Only one letter a turn goes to a task.
    """
    initial = F.left("role", F.lit(1))
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    # Upper case: truncated. A digit: must go, but still counts as the speaker that it is.
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(speaker, "sua-", "0123"))
        .when(F.col("fault") == "truncated", F.translate(speaker, "sua-", "SUA_"))
        .otherwise(speaker)
    )
    codes = marked.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x["code"]), "").alias("codes")
    )
    kind = marked.schema["conv_id"].dataType.simpleString()
    return codes.mapInArrow(
        _plans, f"conv_id {kind}, illegal long, cost long, audit string, edits array<struct<place:int,edit:string,role:string>>"
    )


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edit = pa.struct([("place", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
    for batch in batches:
        plans = [cheapest_repair(codes) for codes in batch.column("codes").to_pylist()]
        illegal, cost, audit, edits = zip(*plans) if plans else ((), (), (), ())
        yield pa.record_batch(
            [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
             pa.array(edits, pa.list_(edit))],
            ["conv_id", "illegal", "cost", "audit", "edits"],
        )


@lru_cache(maxsize=4096)
def cheapest_repair(codes: str) -> tuple[int, int, str, list[dict]]:
    """Illegal neighbours, cost, audit and edits for the turns that ``codes`` stands for, one letter each."""
    speakers = codes.translate(str.maketrans("0123SUA_", "sua-sua-"))
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(speakers, speakers[1:])))
    prices = auction_prices(codes, speakers)
    node, audit, edits = (0, ""), [], []
    while True:
        tight = [arc for arc in _arcs(codes, speakers, node) if prices[node] == arc[1] + prices[arc[2]]]
        letter, _, after = min(tight)
        if after is _END:
            return illegal, prices[0, ""], "".join(audit), edits
        audit.append(letter)
        place = None if letter == INSERT else node[0] + 1
        edits.append({"place": place, "edit": letter, "role": _NAMES[after[1]] if letter in (REROLE, INSERT) else None})
        node = after


_END = (-1, "")


def _arcs(codes: str, speakers: str, node: tuple[int, str]) -> list[tuple[str, int, tuple[int, str]]]:
    """Edits possible at a node (turns done, last speaker), each with its cost and the node it leads to."""
    done, last = node
    follows = _FOLLOWS[last]
    arcs = [(INSERT, INSERT_COST, (done, follows[-1]))]
    if done == len(codes):
        return arcs + [("", 0, _END)] * (last in _ENDS)
    arcs.append((DELETE, DELETE_COST, (done + 1, last)))
    if not codes[done].isdigit():
        extra = TRUNCATED_COST if codes[done] in "SUA_" else 0
        if speakers[done] in follows:
            arcs.append((KEEP, extra, (done + 1, speakers[done])))
        if speakers[done] != follows[-1]:
            arcs.append((REROLE, REROLE_COST + extra, (done + 1, follows[-1])))
    return arcs


def auction_prices(codes: str, speakers: str) -> dict[tuple[int, str], int]:
    """Settled node prices: what it costs from each node to the end of a sound conversation.

    The auction starts from each node in turn, the last turns first, and keeps
    all prices. A path is finished as soon as it reaches a node that an earlier
    path settled. New nodes start at the lowest price of the turn after them,
    which no repair can undercut, so the work grows with the number of turns.
    """
    prices, settled = {_END: 0}, {_END}
    for done in range(len(codes), -1, -1):
        low = min(prices[done + 1, last] for last in _FOLLOWS) if done < len(codes) else 0
        prices.update(((done, last), low) for last in _FOLLOWS)
        for last in _FOLLOWS:
            path = [(done, last)]
            while path[-1] not in settled:
                node = path[-1]
                cost, after = min((cost + prices[after], after) for _, cost, after in _arcs(codes, speakers, node))
                if prices[node] < cost:
                    prices[node] = cost
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(after)
            settled.update(path)
    return prices


def repair_conversations(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, step, role, text``, numbered from 1 in each conversation.

    ``marked`` comes from ``mark_turns`` and ``plans`` from ``plan_repairs``.
    Inserted turns have an empty text.
    """
    edits = plans.select("conv_id", F.posexplode("edits").alias("_at", "_edit")).select(
        "conv_id", "_at", "_edit.place", "_edit.edit", F.col("_edit.role").alias("_role")
    )
    kept = edits.where(F.col("edit") != DELETE)
    turns = kept.join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    step = F.row_number().over(Window.partitionBy("conv_id").orderBy("_at"))
    return turns.select(
        "conv_id", step.alias("step"), F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation in ``turns``, with a digest of the repaired text.

    Adds up the faults of ``mark_turns``, and gives ``gaps`` (numbers missing
    between the lowest and the highest ``turn``), ``illegal``, ``cost`` and
    ``audit`` of ``plan_repairs``. ``repaired_sha256`` is taken over the repaired
    turns as ``role:text``, joined by line breaks. A conversation is one record
    here, so its text has to fit into one row.
    """
    marked = stored(mark_turns(turns), "marked-turns")
    plans = stored(plan_repairs(marked), "repair-plans")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    lines = F.array_sort(F.collect_list(F.struct("step", F.concat_ws(":", "role", "text").alias("line"))))
    texts = repair_conversations(marked, plans).groupBy("conv_id").agg(
        F.array_join(F.transform(lines, lambda line: line["line"]), "\n").alias("_text")
    )
    digest = F.sha2(F.coalesce("_text", F.lit("")).cast("binary"), 256)
    return (
        faults.join(plans.drop("edits"), "conv_id")
        .join(texts, "conv_id", "left")
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest.alias("repaired_sha256"))
    )
