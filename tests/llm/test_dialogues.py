"""Conversation repair against a search over all edits, on turns made up for the tests."""

import hashlib
import itertools
import random
import re

from meteoflow.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, name string, place long"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        core = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired turns) by trying every sequence of edits, cheapest first, with at most three insertions in a row."""
    faults, found = faults_of(rows), []

    def go(at, cost, audit, out):
        roles = "".join(role[:1] or "?" for role, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", roles) or (found and cost > found[0][0]):
            return
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, audit, out))
            found.sort(key=lambda f: f[:2])
        due = "assistant" if roles[-1:] == "u" else "user"
        if audit[-3:] != "III":
            go(at, cost + 3, audit + "I", [*out, (due, "")])
        if at < len(rows):
            _, role, text = rows[at]
            go(at + 1, cost + 4, audit + "D", out)
            if faults[at] not in ("blank", "duplicate"):
                more = 3 if faults[at] else 0
                go(at + 1, cost + more, audit + "K", [*out, (role, text)])
                go(at + 1, cost + 3 + more, audit + "R", [*out, (due, text)])

    go(0, 0, "", [])
    return found[0]


def made_up():
    """Invented conversations: every order of roles up to three turns, and random ones with faults."""
    roles = ["system", "user", "assistant", "tool"]
    out = [[(i, role, f"Turn {i}.") for i, role in enumerate(some)] for n in (1, 2, 3) for some in itertools.product(roles, repeat=n)]
    pick = random.Random(3)
    for _ in range(60):
        turns = [(pick.choice([None, *range(6)]), pick.choice(roles + [""]), pick.choice(["Yes.", "No", "", " \n", "So? ", "Hm ", "A!\x0b"]))
                 for _ in range(pick.randrange(1, 6))]
        out.append(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest())))
    return out


def test_repairs_equal_a_search_over_all_edits(spark):
    conversations = made_up()
    rows = [(i, *turn, "n", 7) for i, turns in enumerate(conversations) for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = dialogues.repair_plans(turns)
    found = {r["conv_id"]: r for r in plans.collect()}
    repaired = dialogues.repaired_turns(turns, plans)
    texts = {}
    for row in repaired.collect():
        assert row["place"] == len(texts.setdefault(row["conv_id"], []))
        texts[row["conv_id"]].append((row["role"], row["text"]))
    digests = {r["conv_id"]: r["sha256"] for r in dialogues.digests(repaired).collect()}
    for i, own in enumerate(conversations):
        cost, audit, out = cheapest(own)
        assert (found[i]["cost"], found[i]["audit"], texts.get(i, [])) == (cost, audit, out), own
        faults = faults_of(own)
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t[0] for t in own} - {None}
        assert found[i]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found[i]["illegal"] == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        if out:
            assert digests[i] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_nulls_copies_long_and_empty_conversations(spark):
    # Invented turns: null fields, exact copies, a long text and a long conversation.
    rows = [(1, 0, None, "Hi.", "n", 1), (1, 1, "user", None, "n", 1), (2, 0, "user", "Same.", "n", 1), (2, 0, "user", "Same.", "n", 1),
            (2, 1, "assistant", "long " * 50_000 + ".", "n", 1), (None, 0, "user", "Lost.", "n", 1)]
    rows += [(3, i, ("user", "assistant")[i % 2], f"Turn {i}.", "n", 1) for i in range(30_000)]
    plans = {r["conv_id"]: r for r in dialogues.repair_plans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert plans.keys() == {1, 2, 3}
    assert (plans[1]["cost"], plans[1]["audit"], plans[1]["blank"]) == (8, "DD", 1)
    assert (plans[2]["cost"], plans[2]["audit"], plans[2]["duplicate"]) == (4, "KDK", 1)
    assert (plans[3]["cost"], plans[3]["audit"]) == (0, "K" * 30_000)
    nothing = spark.createDataFrame([], SCHEMA)
    none = dialogues.repair_plans(nothing)
    assert none.count() == 0 and dialogues.digests(dialogues.repaired_turns(nothing, none)).count() == 0
