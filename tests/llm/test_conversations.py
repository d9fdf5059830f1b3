"""Conversation repair against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from logscope.llm.conversations import cheapest_repair, repair_report

SOUND = re.compile(r"(s?(ua)+)?\Z")


def _every_repair(turns):
    """All edits of ``(role, text, fault)`` turns with at most two inserted turns in a row: cost, audit, lines."""
    paths = [(0, "", ())]

    def inserted(paths):
        found = list(paths)
        for _ in range(2):
            paths = [(cost + 3, audit + "I", lines + (f"{role}:",)) for cost, audit, lines in paths for role in ("user", "assistant")]
            found += paths
        return found

    for role, text, fault in turns:
        after = []
        for cost, audit, lines in inserted(paths):
            after.append((cost + 4, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                after.append((cost + extra, audit + "K", lines + (f"{role}:{text}",)))
                after += [(cost + 3 + extra, audit + "R", lines + (f"{new}:{text}",)) for new in ("user", "assistant")]
        # What could still become sound, and of equal speakers only the cheapest and first.
        best = {}
        for path in sorted(after):
            speakers = "".join(line[:1] for line in path[2])
            if re.fullmatch(r"s?(ua)*u?", speakers):
                best.setdefault((speakers[-1:]), path)
        paths = list(best.values())
    return min((path for path in inserted(paths) if SOUND.match("".join(line[:1] for line in path[2]))), key=lambda p: p[:2])


def _expected(rows):
    """The report's columns for ``(turn, role, text)`` rows that are in order already."""
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        visible = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(fault == name for _, _, fault in turns) for name in ("blank", "duplicate", "truncated")]
    initials = [role[:1] for role, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, lines = _every_repair(turns)
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_matches_trying_every_edit(spark):
    rng = random.Random(6)
    talks = {n: [] for n in range(300)}
    for talk in talks.values():
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(("user", "assistant", "user", "assistant", "system", "tool", "", None, "ux"))
            text = rng.choice((f"words {turn}.", f"é {turn}?\n", f"cut {turn}", "Yes.", "", " \n", None, "no"))
            talk.append((turn * rng.choice((1, 1, 2)) if rng.random() < 0.95 else None, role, text))
    talks[400] = [(None, "user", "a."), (None, "user", "b.")]
    talks[401] = [(3, "assistant", "a."), (3, "assistant", "a."), (3, "user", "b.")]
    rows = [(conv, *row, "x") for conv, talk in talks.items() for row in talk] + [(None, 1, "user", "lost", "x")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {row["conv_id"]: tuple(row)[1:] for row in repair_report(frame).collect()}
    assert set(found) == set(talks)

    def order(row):
        turn, role, text = row
        return turn is not None, turn or 0, role or "", hashlib.sha256((text or "").encode()).digest()

    for conv, talk in talks.items():
        assert found[conv] == _expected(sorted(talk, key=order)), talk
    assert repair_report(frame.limit(0)).count() == 0


def test_long_conversations_cost_no_more_a_turn():
    assert cheapest_repair("u" * 20_000)[1] == 3 * 10_000
    assert cheapest_repair("")[:3] == (0, 0, "")
